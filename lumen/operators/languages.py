"""The language a text is in, learned from texts whose stated language is mostly right."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.functions.draws import uniform

LANGUAGES = ("en", "fr", "de", "es")

#: The most texts of one origin that a model learns from.
LEARN_FROM = 10_000

# letters with and without their accents
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# runs of three of a space and the letters a to z
TRIPLES = 27**3


def plain_words(text: str | Column) -> Column:
    """The words of a text in letters a to z, each between single spaces.

    Case and accents go, and so do addresses and words with digits, which belong to no language.
    """
    words = F.regexp_replace(F.lower(text), r"(?<!\S)[^\s0-9@/]*+[0-9@/]\S*", " ")
    bare = F.translate(F.regexp_replace(words, r"\p{M}+", ""), ACCENTED, PLAIN)
    spelt = F.replace(F.replace(bare, F.lit("ß"), F.lit("ss")), F.lit("œ"), F.lit("oe"))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(spelt, "[^a-z]+", " ")), F.lit(" "))


def _triples(words: str) -> np.ndarray:
    """The number of each run of three letters, or two at the edge of a word."""
    v = np.frombuffer(words.encode("ascii"), np.uint8).astype(np.int32)
    v = np.where(v == 32, 0, v - 96)
    return (v[:-2] * 729 + v[1:-1] * 27 + v[2:])[v[1:-1] > 0]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for (origin, language), words in batch.groupby(["origin", "language"])["words"]:
            seen = np.bincount(_triples("".join(words)), minlength=TRIPLES)
            totals[origin, language] = totals.get((origin, language), 0) + seen
    for (origin, language), n in totals.items():
        held = np.flatnonzero(n)
        yield pd.DataFrame({"origin": origin, "language": language, "triple": held, "n": n[held]})


def _weights(texts: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """How likely each triple is in each language, as logarithms; every origin counts alike."""
    counts = texts.select("origin", "language", "words").mapInPandas(_count, "origin string, language string, triple int, n long")
    shares: dict[str, np.ndarray] = {}
    for r in counts.groupBy("origin", "language", "triple").agg(F.sum("n").alias("n")).toPandas().itertuples():
        shares.setdefault(r.origin, np.zeros((TRIPLES, len(languages))))[r.triple, languages.index(r.language)] = r.n
    mixed = sum((n / np.maximum(n.sum(axis=0), 1) for n in shares.values()), np.zeros((TRIPLES, len(languages))))
    return np.log(mixed / np.maximum(mixed.sum(axis=0), 1e-9) + 1e-6)  # an origin may lack a language


def _finder(weights: np.ndarray, languages: tuple[str, ...]) -> Callable[[Column], Column]:
    @F.pandas_udf("string")
    def found(words: pd.Series) -> pd.Series:
        return words.map(lambda w: languages[int(weights[_triples(w)].sum(axis=0).argmax())] if w and w.strip() else None)

    return found.asNondeterministic()  # else a filter on what it finds would run it twice


def learn_languages(texts: DataFrame, languages: tuple[str, ...] = LANGUAGES, most: int = LEARN_FROM, rounds: int = 3) -> Callable[[Column], Column]:
    """A function of :func:`plain_words` that names their language, NULL without any.

    ``texts`` has ``origin, id, text, stated``. The first round believes what is stated, each
    later one what the round before found, so wrong statements lose their weight even if all
    texts of a site have one. At most about ``most`` texts of each origin are learned from,
    drawn by a hash of their id.
    """
    sizes = {r["origin"]: r["count"] for r in texts.groupBy("origin").count().collect()}
    share = F.create_map(*[F.lit(x) for o, n in sizes.items() for x in (o, min(1.0, most / n))]) if sizes else F.create_map()
    drawn = texts.where(uniform(23, "origin", "id") < F.try_element_at(share, F.col("origin"))) if sizes else texts
    learn = drawn.select("origin", "stated", plain_words("text").alias("words")).persist()
    find, language = None, F.col("stated")
    for _ in range(rounds):
        find = _finder(_weights(learn.withColumn("language", language).where(F.col("language").isNotNull()), languages), languages)
        language = find(F.col("words"))
    learn.unpersist()
    return find


def language_mismatches(texts: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``origin, id, stated, found``: texts in another of ``languages`` than stated.

    ``texts`` has ``origin, id, text, lang``. Stated languages are trimmed and lower-cased; rows
    without a text, or with a language that isn't among ``languages``, are left out.
    """
    stated = texts.select("origin", "id", "text", F.lower(F.trim("lang")).alias("stated")).where(F.col("text").isNotNull() & F.col("stated").isin(*languages))
    find = learn_languages(stated, languages)
    return stated.select("origin", "id", "stated", find(plain_words("text")).alias("found")).where("found <> stated")

"""Quality rules: fixed limits on words and repetition, then robust outlier rejection.

What the limits let pass is described by a vector of transformed statistics. For each
language and source, a minimum-covariance-determinant estimate finds the centre and
spread of the bulk of its documents, and documents far from the centre by Mahalanobis
distance are rejected. Everything runs as DataFrame expressions: means and products are
ordinary aggregates, and the small matrices are solved in columns.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut, side
from lumen.session import work_path

#: Each statistic with the standard deviation below which its spread is not believed.
#: Without that floor, a statistic that is 0 for most documents would reject the first that isn't.
STATISTICS = {"word_length": 0.08, "symbols": 0.25, "capitals": 0.25, "repeats": 0.4, "line_repeats": 0.4}
#: The share of documents that the search is made with. Up to as many others may be outliers, however alike.
CORE = 0.5
#: Once the bulk is found, documents within this probability of its chi-squared distance make the final estimate.
BULK = 0.975
#: The search ends when no determinant's logarithm falls by more than this.
LEAST_FALL = 1e-3
#: Rejected beyond this probability of a chi-squared distance. Real statistics have longer tails than normal ones.
CONFIDENCE = 1 - 1e-9
#: A group's estimate counts as much as its language's when it has this many documents.
PRIOR_DOCUMENTS = 100


def _chi_squared_below(x: float, k: int) -> float:
    """The probability that a chi-squared variable with ``k`` degrees of freedom is below ``x``."""
    term = total = 1 / math.gamma(k / 2 + 1)
    n = 0
    while term > total * 1e-16:
        n += 1
        term *= x / 2 / (k / 2 + n)
        total += term
    return total * (x / 2) ** (k / 2) * math.exp(-x / 2)


def chi_squared_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_squared_below(middle, k) < p else (low, middle)
    return high


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``stats``, a struct of counts over each whole text; null counts as empty.

    n_words and word_chars (words end at ASCII white space), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words in three-word windows that
    the text holds twice or more), and n_capitals, words with two capitals in a row.

    Repeated windows are found by sorting numbers that hold a window's hash in their upper
    bits and its place in the lower ones, as many as the text needs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    moved = lambda direction, x: F.call_function(direction, x, F.col("_bits"))
    df = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("_bits", F.length(F.bin(F.size("_words"))).cast("int"))
    windows = F.transform("_words", lambda w, i: moved("shiftleft", F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))).bitwiseOR(i.cast("long")))
    df = df.withColumn("_windows", F.sort_array(F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
    same = lambda step: F.filter("_windows", lambda x, i: F.call_function("shiftrightunsigned", F.get("_windows", i + step).bitwiseXOR(x), F.col("_bits")) == 0)
    df = df.withColumn("_again", same(1))  # each but the last of equal windows; then each but the first
    df = df.withColumn("_twice", F.when(F.size("_again") > 0, F.array_union("_again", same(-1))).otherwise(F.col("_again")))
    place = moved("shiftleft", F.lit(1).cast("long")) - 1
    df = df.withColumn("_starts", F.sort_array(F.transform("_twice", lambda x: x.bitwiseAND(place))))
    new = F.transform("_starts", lambda x, i: F.coalesce(F.least(F.lit(3), x - F.get("_starts", i - 1)), F.lit(3)))
    stats = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
        count(r"\p{Lu}{2,}+").alias("n_capitals"),
    )
    return df.select(*docs.columns, stats.alias("stats"))


def _vector(s: str = "stats") -> list[Column]:
    """The transformed statistics, in the order of STATISTICS."""
    part = lambda name: F.col(f"{s}.{name}")
    words = F.greatest(part("n_words"), F.lit(1))
    share = lambda name: F.log1p(20 * part(name) / words)
    return [F.log(F.greatest(part("word_chars"), F.lit(1)) / words), share("n_symbols"), share("n_capitals"), share("n_repeat_words"), share("n_dup_lines")]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, and the vector and group columns that the estimates use."""
    df = with_statistics(docs)
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in ("lang", "source")]
    return df.select("*", failed.alias("base_failed"), F.array(*_vector()).alias("_vector"), *group)


def _moments(points: DataFrame, by: list[str], factor: float = 1.0) -> DataFrame:
    """Count, means and central products, times ``factor``, of ``_vector`` for each group."""
    p = range(len(STATISTICS))
    sums = [f"avg(_vector[{i}]) as m{i}" for i in p] + [f"covar_pop(_vector[{i}], _vector[{j}]) * {factor!r}D as s{i}{j}" for i in p for j in range(i + 1)]
    return points.groupBy(*by).agg(F.count("*").alias("n"), *map(F.expr, sums))


def _medians(points: DataFrame, by: list[str]) -> DataFrame:
    """The columns of ``_moments`` from medians and median deviations, without products of two statistics."""
    p = range(len(STATISTICS))
    middle = cut(points.groupBy(*by).agg(F.count("*").alias("n"), *[F.percentile_approx(F.col("_vector")[i], 0.5, 1000).alias(f"m{i}") for i in p]))
    away = [F.percentile_approx(F.abs(F.col("_vector")[i] - F.col(f"m{i}")), 0.5, 1000) for i in p]
    spread = [F.pow(1.4826 * away[i], F.lit(2.0)).alias(f"s{i}{i}") for i in p]
    found = points.join(side(middle), by).groupBy(*by, "n", *[f"m{i}" for i in p]).agg(*spread)
    return found.withColumns({f"s{i}{j}": F.lit(0.0) for i in p for j in range(i)})


def _solved(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance as columns ``l<row><column>``, and ``_size``, the logarithm of its determinant.

    Each column uses those before it. ``moments`` should come from ``cut``, since its columns are used many times.
    """
    steps = []
    for i, floor in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            rest = " - ".join([f"s{i}{j}", *[f"l{i}{k} * l{j}{k}" for k in range(j)]])
            steps.append(f"sqrt({rest} + {floor * floor!r}D) as l{i}{j}" if i == j else f"({rest}) / l{j}{j} as l{i}{j}")
    size = " + ".join(f"2 * ln(l{i}{i})" for i in range(len(STATISTICS)))
    return moments.selectExpr("*", *steps, f"{size} as _size")


def _distance() -> Column:
    """The squared Mahalanobis distance of ``_vector`` from its group's centre, by forward substitution."""
    solved: list[str] = []
    for i in range(len(STATISTICS)):
        done = "".join(f" - l{i}{k} * {solved[k]}" for k in range(i))
        solved.append(f"((_vector[{i}] - m{i}{done}) / l{i}{i})")
    return F.expr(" + ".join(f"power({x}, 2)" for x in solved))


def _concentrated(points: DataFrame, estimates: DataFrame, by: list[str], share: float = CORE) -> DataFrame:
    """Moments of each group's points that lie nearest to the estimate.

    These are the CORE share of them and, for a larger ``share``, all within that probability.
    """
    k = len(STATISTICS)
    near = points.join(side(estimates), [c for c in by if c in points.columns]).select(*by, "_vector", _distance().alias("_d"))
    limits = cut(near.groupBy(*by).agg(F.percentile_approx("_d", CORE, 1000).alias("_limit")))
    within = F.col("_limit") if share == CORE else F.greatest("_limit", F.lit(chi_squared_quantile(share, k)))
    # A core has a smaller spread than the whole; this factor makes up for it if the bulk is normal.
    factor = share / _chi_squared_below(chi_squared_quantile(share, k), k + 2)
    return _moments(near.join(side(limits), by).where(F.col("_d") <= within), by, factor)


def _densest(points: DataFrame, starts: list[DataFrame], by: list[str], blended: Callable[[DataFrame], DataFrame] = lambda x: x) -> DataFrame:
    """The estimate of each group's bulk: of all cores found from ``starts``, the one with the least determinant.

    Each start is concentrated until its determinant stops falling. ``blended`` is applied
    to the moments of every round.
    """
    keys = [*by, "_start"]
    found = reduce(DataFrame.unionByName, [x.withColumn("_start", F.lit(i)) for i, x in enumerate(starts)])
    found = cut(_solved(cut(found))).withColumn("_size", F.lit(math.inf))
    rest = [c for c in found.columns if c not in keys]
    falling = True
    while falling:
        closer = cut(_solved(cut(blended(_concentrated(points, found, keys)))))
        both = found.withColumn("_before", F.col("_size")).unionByName(closer, allowMissingColumns=True)
        both = both.groupBy(*keys).agg(F.min_by(F.struct(*rest), "_size").alias("_best"), F.max("_before").alias("_before"))
        both = cut(both.select(*keys, "_best.*", "_before"))
        falling = not both.where(F.col("_before") > F.col("_size") + LEAST_FALL).isEmpty()
        found = both.drop("_before")
    found = found.groupBy(*by).agg(F.min_by(F.struct(*rest), F.struct("_size", "_start")).alias("_best")).select(*by, "_best.*")
    return cut(_solved(cut(blended(_concentrated(points, cut(found), by, BULK)))))


def fit(points: DataFrame) -> DataFrame:
    """Robust centre and covariance factor for each ``_lang`` and ``_source`` of ``measured`` rows.

    Each language's estimate is searched from the mean and from the medians of all its
    documents that pass the fixed limits; each source's from its language's estimate and its
    own medians. A source's estimate is blended with its language's by its number of
    documents, so that one with few documents has a usable estimate too.
    """
    # Filtered only once it is written: a filter moved below the statistics would compute them again in each condition.
    points = cut(points.select("_lang", "_source", "_vector", "base_failed")).where("not base_failed")
    language = _densest(points, [_moments(points, ["_lang"]), _medians(points, ["_lang"])], ["_lang"])
    numbers = [c for c in language.columns if c[0] in "ms" and c[1:].isdigit()]
    prior = language.select("_lang", *[F.col(c).alias(f"p_{c}") for c in numbers])
    weight = PRIOR_DOCUMENTS / (F.col("n") + PRIOR_DOCUMENTS)

    def blended(moments: DataFrame) -> DataFrame:
        both = [(F.col(c) * (1 - weight) + F.col(f"p_{c}") * weight).alias(c) for c in numbers]
        return moments.join(side(prior), "_lang").select(*[c for c in moments.columns if c not in numbers], *both)

    by = ["_lang", "_source"]
    medians = cut(_medians(points, by))
    return _densest(points, [medians.select(*by).join(side(language.select("_lang", "n", *numbers)), "_lang"), medians], by, blended)


def judged(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``measured`` rows with ``distance`` and ``kept``.

    A language and source whose documents all failed the fixed limits has no estimate, and
    needs none.
    """
    limit = chi_squared_quantile(CONFIDENCE, len(STATISTICS))
    found = rows.join(side(estimates), ["_lang", "_source"], "left").withColumn("distance", F.sqrt(_distance()))
    return found.withColumn("kept", F.coalesce("distance", F.lit(0.0)) <= F.when(F.col("base_failed"), -1.0).otherwise(math.sqrt(limit)))


def document_quality(docs: DataFrame) -> DataFrame:
    """The verdict on each row of ``docs(doc_id, text, lang, source)``, with the statistics behind it."""
    rows = cut(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judged(rows, fit(rows)).select("doc_id", "stats.*", "base_failed", "distance", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject.

    The texts are measured once and written with their statistics to the shared folder, in
    Parquet. From there they are read once more to be judged, and never shuffled unless there
    are too many sources to broadcast their estimates.
    """
    spark = docs.sparkSession
    path = work_path(spark, "measured", uuid.uuid4().hex)
    whole = docs.select("text", "lang", "source", F.struct("*").alias("document"))  # its columns may have any names
    measured(whole).drop("text").write.parquet(path)
    rows = spark.read.parquet(path)
    return judged(rows, fit(rows)).where("kept").select("document.*")

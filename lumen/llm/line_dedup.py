"""Removal of boilerplate: lines that many sites print on otherwise different pages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm import tables
from lumen.llm.tables import cut, side, text_key, unused
from lumen.session import ship_package

#: A page is a copy if this share of its characters stands in so many widespread lines.
COPIED_SHARE = 0.8
COPIED_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """A hash of the trimmed line; null if it holds white space only."""
    return F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(F.trim(line)))


def _exploded(texts: DataFrame) -> DataFrame:
    """A row for each distinct line of ``text``: the other columns, ``line`` (its hash) and ``length``. White space is no line.

    The other columns are worked out before the lines are dealt out, not once for each.
    """
    others = [c for c in texts.columns if c != "text"]
    rows = texts.withColumn("lines", F.array_distinct(_lines(F.col("text")))).select(*others, F.explode("lines").alias("text"))
    return rows.select(*others, _line_hash(F.col("text")).alias("line"), F.length("text").alias("length")).where("line is not null")


def _spread(docs: DataFrame, site: str, min_sites: int, precision: int) -> DataFrame:
    """``line``: hashes of the lines that at least ``min_sites`` distinct sites hold, in at least as many different texts.

    Every task sketches the sites and the texts of each line with HyperLogLog (2^precision
    registers), and the sketches merge in one aggregation, so a line on every page moves one
    small row per task. Lines with an estimate within three standard errors of the threshold,
    or one, are counted exactly.
    """
    sites = F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit("\0")))
    lines = _exploded(docs.select(sites.alias("site"), text_key().alias("page"), "text")).select("site", "page", "line")
    margin = max(1.0, 3 * 1.04 / 2 ** (precision / 2) * min_sites)
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, precision))
    fewest = F.least(estimate("site"), estimate("page")).alias("fewest")
    spread = cut(lines.groupBy("line").agg(fewest).where(F.col("fewest") >= min_sites - margin))
    near = spread.where(F.col("fewest") <= min_sites + margin)
    exact = lines.join(side(near.select("line")), "line").groupBy("line").agg(F.count_distinct("site").alias("sites"), F.count_distinct("page").alias("pages"))
    exact = exact.where((F.col("sites") >= min_sites) & (F.col("pages") >= min_sites))
    return cut(spread.where(F.col("fewest") > min_sites + margin).select("line").unionByName(exact.select("line")))


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, precision: int = 8) -> DataFrame:
    """``line``: hashes of boilerplate, lines that ``min_sites`` sites print on as many pages that are not copies of each other.

    An article that many sites print has its lines on many sites too, even if every site
    changes a word or adds a line of its own. But wherever they stand, such lines make up
    most of the page. So pages with at least ``COPIED_SHARE`` of their characters in
    ``COPIED_LINES`` widespread lines or more are told apart by the longest of these alone,
    and all copies of an article count as one page. Exact copies of any page count once. A
    null site counts as one site of its own.
    """
    spread = _spread(docs, site, min_sites, precision)
    held = _exploded(docs.select(text_key().alias("page"), F.length("text").alias("total"), "text"))
    held = held.join(side(spread), "line").groupBy("page", "line").agg(F.max("length").alias("length"), F.max("total").alias("total"))
    pages = held.groupBy("page").agg(
        F.collect_list("line").alias("lines"), F.sum("length").alias("copied"), F.max("total").alias("total"), F.max_by("line", F.struct("length", "line")).alias("longest"))
    is_copy = (F.size("lines") >= COPIED_LINES) & (F.col("copied") >= COPIED_SHARE * F.col("total"))
    told = pages.select(F.when(is_copy, F.col("longest")).otherwise(F.col("page")).alias("page"), F.explode("lines").alias("line"))
    return cut(told.groupBy("line").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= min_sites).select("line"))


def _without(hashes: np.ndarray) -> Callable[[Column], Column]:
    """``text, removed`` of a text without the lines that have one of the hashes, which travel to the tasks."""

    @F.pandas_udf("text string, removed long")
    def rest(texts: pd.Series) -> pd.DataFrame:
        from xxhash import xxh64_intdigest

        tables.remembered(__name__)
        gone, known = set(hashes.tolist()), {}

        def kept(line: str) -> bool:
            if len(line) > 1000:
                return xxh64_intdigest(line.strip(" ").encode(), 42) not in gone or not line.strip(" \t\n\v\f\r")
            if line not in known:
                if len(known) > 100_000:
                    known.clear()
                known[line] = xxh64_intdigest(line.strip(" ").encode(), 42) not in gone or not line.strip(" \t\n\v\f\r")
            return known[line]

        rows = []
        for text in texts:
            lines = text.split("\n") if isinstance(text, str) else []
            left = [*filter(kept, lines)]
            rows.append(("\n".join(left) if len(left) < len(lines) else text, len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "removed"])

    return rest


def _cut_lines(docs: DataFrame, boilerplate: DataFrame, rest: str) -> DataFrame:
    """``docs`` with a column ``rest``: the ``text`` left without boilerplate, and the number of lines ``removed``."""
    if boilerplate.count() <= tables.BROADCAST_VALUES:
        ship_package(docs.sparkSession)
        hashes = boilerplate.toPandas()["line"].to_numpy(np.int64).view(np.uint64)
        return docs.withColumn(rest, _without(hashes)(F.col("text")))
    key, lines = unused(docs, "_key"), unused(docs, "_found")
    found = _exploded(docs.select(text_key().alias(key), "text")).join(boilerplate, "line")
    joined = docs.withColumn(key, text_key()).join(found.groupBy(key).agg(F.collect_set("line").alias(lines)), key, "left")
    left = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(lines, F.coalesce(_line_hash(x), F.lit(0))))
    changed = F.struct(F.array_join(left, "\n").alias("text"), (F.size(_lines(F.col("text"))) - F.size(left)).cast("long").alias("removed"))
    same = F.struct(F.col("text").alias("text"), F.lit(0).cast("long").alias("removed"))
    return joined.withColumn(rest, F.when(F.col(lines).isNotNull(), changed).otherwise(same)).drop(key, lines)


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``lines_removed`` (long), which replaces a column of that name.

    A line of any length goes from every document if ``min_sites`` sites print it on pages that
    are not copies of each other; a document with nothing else is left empty. The lines of an
    article that many sites print stay, for near-duplicate removal to judge. Null and empty
    texts stay as they are.
    """
    rest = unused(docs, "_rest")
    cut_down = _cut_lines(docs, widespread_lines(docs, site, min_sites), rest)
    columns = [F.col(f"{rest}.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c.lower() != "lines_removed"]
    return cut_down.select(*columns, F.col(f"{rest}.removed").alias("lines_removed"))


def clean_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with the same columns, without boilerplate lines; ``n_chars`` is counted anew where lines went."""
    rest = unused(docs, "_rest")
    cut_down = _cut_lines(docs, widespread_lines(docs, site, min_sites), rest)
    text, changed = F.col(f"{rest}.text"), F.col(f"{rest}.removed") > 0
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut_down.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])

"""Dealing documents to shards of bounded size by extendible hashing.

A shard is named by the first bits of its documents' hashes. A shard over the limit is split
on one more bit, and no other shard moves. The directory is built eight bits at a time from
sums over hash prefixes, and only rows of shards that are still too large go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut

SHARD_BYTES = 32 << 20
_STEP = 8


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of ``hash`` as a number."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), (64 - depth).cast("int")))


def _split(rows: DataFrame, limit: int, within: str) -> tuple[DataFrame, DataFrame]:
    """``rows(hash, n_bytes, ...)`` with their shard's ``bits``; and the rows whose hash too many bytes share.

    Rows that differ in ``within`` never share a shard.
    """
    done, stuck, depth, columns = [], [], 0, rows.columns
    while True:
        cells = rows.groupBy(within, _prefix(F.lit(depth + _STEP)).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        levels = F.explode(F.sequence(F.lit(depth), F.lit(depth + _STEP))).alias("depth")
        above = cells.select("*", levels).withColumn("prefix", F.call_function("shiftright", F.col("cell"), depth + _STEP - F.col("depth")))
        sums = above.groupBy(within, "depth", "prefix").agg(F.sum("n_bytes").alias("total"), F.sum("n").alias("rows"))
        fits = (F.col("total") <= limit) | (F.col("rows") == 1)
        found = above.join(sums, [within, "depth", "prefix"]).groupBy(within, "cell").agg(F.min(F.when(fits, F.col("depth"))).alias("depth"), F.first(F.col("low") == F.col("high")).alias("alike"))
        rows = cut(rows.withColumn("cell", _prefix(F.lit(depth + _STEP))).join(found, [within, "cell"]))
        done.append(rows.where("depth is not null").select(*columns, F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin(_prefix(F.col("depth"))), F.col("depth"), F.lit("0"))).alias("bits")))
        stuck.append(rows.where("depth is null and alike").select(*columns))
        rows = rows.where("depth is null and not alike").select(*columns)
        depth += _STEP
        if rows.isEmpty():
            break
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    return union(done), union(stuck)


def shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard`` of every row of ``docs(doc_id, text)``.

    ``shard`` holds the hash bits that its documents share, so a document's shard can be found
    from its id and the list of shards. No shard holds more than ``limit`` bytes of text,
    except that a longer document has a shard of its own. Rows that repeat an id can't be told
    apart by its hash: if there are too many for one shard, they overflow into further ones,
    named by the 64 bits of the hash, a plus sign and bits of their own. Null texts have no bytes.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    columns = ["doc_id", size.alias("n_bytes"), F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id").alias("hash"), F.lit("").alias("whole")]
    done, stuck = _split(cut(docs.select(*columns)), limit, "whole")
    if not stuck.isEmpty():
        pages, _ = _split(stuck.withColumns({"whole": F.lpad(F.bin("hash"), 64, "0"), "hash": F.xxhash64("row")}), limit, "whole")
        done = done.unionByName(pages.withColumn("bits", F.concat("whole", F.lit("+"), "bits")))
    return done.select("doc_id", "n_bytes", F.col("bits").alias("shard"))

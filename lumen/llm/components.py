"""Connected components of a table of links, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node it can see."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: the smallest node reachable from each linked node.

    ``a`` and ``b`` are long columns; direction, repeats, self-links and nulls don't matter.
    Nodes without links have no row. Alternating star operations halve the distance to the
    root in each turn, and every turn's links are written to the shared folder.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = cut(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        state = now
        if now[0]:
            pairs = cut(_small_star(_large_star(pairs).distinct()).distinct())

"""Global positions without a single-partition window.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task. Instead the rows are range-partitioned on the order, sorted inside each partition,
counted per partition, and each row's position is its partition's offset plus its rank
inside the partition. Only one small row per partition (and group) is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_positions(
    df: DataFrame,
    order: list[str | Column],
    by: list[str] | None = None,
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within its ``by`` group.

    ``order`` must be a total order (end it with a unique column) for positions to be
    repeatable. The range-partitioned table is checkpointed to the shared folder so that
    partition ids stay fixed if a task is re-run on another executor.
    """
    by = list(by or [])
    spark = df.sparkSession
    from lumen.session import shared_root

    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(c) for c in by] + order_cols
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid", *by).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *by, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    pos = (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long")
    apart = offsets.select(*[F.col(c).alias(f"_by_{c}" if c in by else f"_its{c}" if c == "_pid" else c) for c in offsets.columns])
    same = F.col("_pid") == F.col("_its_pid")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))  # a null group is a group too
    return ranged.join(apart, same).withColumn(name, pos).drop("_pid", "_its_pid", "_mid", "_first", "_off", *[f"_by_{c}" for c in by])


def previous_in_order(df: DataFrame, key: str, order: list, cols: list[str], pos: str = "_pos") -> DataFrame:
    """Add ``_prev_<col>`` for each of ``cols``: the values of the previous row of the same key
    in ``order`` (NULL for a key's first row), and ``pos``, the row's global position.

    Rows get global positions from range partitions, and each row meets its predecessor by
    an equi-join on position, a unique key. A key holding a large share of the rows is
    spread over many partitions instead of being sorted in one task.
    """
    placed = with_positions(df, [F.col(key), *order], name=pos)
    prev = placed.select(
        (F.col(pos) + 1).alias(pos), F.col(key).alias("_prev_key"), *[F.col(c).alias(f"_prev_{c}") for c in cols]
    )
    joined = placed.join(prev, pos, "left")
    same = F.col("_prev_key").eqNullSafe(F.col(key))
    return joined.select(
        *placed.columns, *[F.when(same, F.col(f"_prev_{c}")).alias(f"_prev_{c}") for c in cols]
    )


def with_runs(rows: DataFrame, starts: Column, name: str = "run", pos: str = "_pos") -> DataFrame:
    """Number the runs of rows in the order of ``pos``: a new one begins where ``starts`` holds.

    A row's run is the number of starts at or before it: its rank among rows and starts
    together, minus its rank among rows. No step needs a run, or a key, in one task.
    """
    first = rows.where(starts).select(pos, F.lit(0).alias("_row"))
    both = rows.select(pos, F.lit(1).alias("_row")).unionByName(first)
    ranked = with_positions(both, [F.col(pos), F.col("_row")], name="_upos").where(F.col("_row") == 1)
    return rows.join(ranked.select(pos, (F.col("_upos") - F.col(pos)).alias(name)), pos)


def top_n(df: DataFrame, by: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The ``n`` best rows per ``by`` group in ``order`` with a 1-based ``rank`` column.

    The rank filter lets Spark keep only n rows per group in each task before the shuffle
    (a partial group limit), so a group holding most rows costs no more than any other.
    With no group this is a plain sorted top-n.
    """
    if not by:
        return df.orderBy(*order).limit(n).withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)

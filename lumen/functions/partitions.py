"""Partition and batch helpers for CPU-heavy Python steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Rows whose results a Python worker holds at once.
ROWS_AT_ONCE = 64


def row_udf(returns: DataType) -> Callable[[Callable], Callable]:
    """Make a column function of one that takes a row's values, such as an image's bytes and size.

    Results leave the worker every ``ROWS_AT_ONCE`` rows. A whole Arrow batch of images or
    long vectors, thousands of them, would fill its memory.
    """

    def wrap(function: Callable) -> Callable:
        def run(batches: Iterator) -> Iterator[pd.Series]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for at in range(0, len(columns[0]), ROWS_AT_ONCE):
                    yield pd.Series([function(*row) for row in zip(*(c.iloc[at : at + ROWS_AT_ONCE] for c in columns))], dtype=object)

        return F.pandas_udf(run, returns, F.PandasUDFType.SCALAR_ITER)

    return wrap


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the table has fewer partitions.

    A small table stored as one row group is read as one partition, which would run a
    per-row numpy step on one core. Large inputs already have many partitions and are
    returned unchanged, so no shuffle is added where it does not pay.
    """
    want = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.isStreaming:
        return df
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(want)
    return df


def in_parts(df: DataFrame, rows: int) -> DataFrame:
    """Deal a stored table into partitions of about ``rows`` rows, unless it is read as so many anyway.

    Vectors of mostly zeros take little room in files, so one task would read very many of them
    and hold them at full length.
    """
    parts = -(-df.count() // rows)
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df

"""Small table helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.session import shared_root, ship_package

#: A table of at most this many values travels to every task; a larger one is shuffled.
BROADCAST_VALUES = 1_000_000
#: What the tasks of a step remember in a Python worker, by the step's module.
_REMEMBERED: dict[str, dict] = {}


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    Lost executors then cost a read, not a recomputation of everything before.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """The smaller side of a join: broadcast if it was counted to be small, else as it is.

    ``df`` should come from ``cut``, since it is counted here. ``values`` says how many
    values a row holds (1 if not given).
    """
    total = df.agg(F.sum(values if values is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_VALUES else df


def text_key(text: str = "text") -> Column:
    """A key for what a text says. Unlike an id it is never null, and copies share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def remembered(step: str) -> dict:
    """What tasks of ``step``, a module's name, have remembered in this Python worker.

    Workers outlive a step by far. What other steps remembered there is dropped, or it would
    take up the memory that this one needs.
    """
    for other in _REMEMBERED.keys() - {step}:
        del _REMEMBERED[other]
    return _REMEMBERED.setdefault(step, {})


def in_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers, which drop what earlier steps remembered."""
    ship_package(df.sparkSession)
    step = function.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered(step)
        return function(batches)

    return df.mapInArrow(run, schema)

"""Repeatable random draws from a seed and row keys.

``rand()`` and ``randomSplit`` depend on how rows fall into partitions. A draw made from
a hash of (seed, key) gives every row the same value on any cluster layout and on re-runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A value in [0, 1) from the seed and keys: 53 bits of xxhash64."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_TWO_53)


def keep_with_probability(p: float, seed: int, *keys: str | Column) -> Column:
    """True for about a share ``p`` of rows, the same rows for the same seed."""
    return uniform(seed, *keys) < F.lit(float(p))

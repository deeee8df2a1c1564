"""Seeded, partitioning-independent randomness.

Spark's ``rand`` depends on how rows are partitioned, so every random choice
here is a hash of a seed, a purpose and the row's key: the same input gives
the same draw on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def row_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """64-bit hash of (seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double uniform on [0, 1) derived from the row's key."""
    h = row_hash(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def random_day(start: str | dt.date, end: str | dt.date, seed: int, purpose: str,
               *keys: Column | str) -> Column:
    """A date drawn uniformly from [start, end), independently per row."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end_d - start_d).days
    if days <= 0:
        raise ValueError("the range must hold at least one day")
    offset = F.floor(uniform(seed, purpose, *keys) * F.lit(days)).cast("int")
    return F.date_add(F.lit(start_d), offset)

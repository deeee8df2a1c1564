"""Keep the newest version of each key.

The newest row is chosen in a grouped aggregate. It runs partially before the
shuffle, so a key holding a large share of the rows is collapsed on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED_WIDTH = {"bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "date", "timestamp"}


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | str,
                   columns: Sequence[str] | None = None, ties_are_copies: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values.

    Output columns are the keys, then ``order_by``, then the other ``columns``.
    Rows that tie are resolved by their other values, the same way on every run.
    Where the feed promises that such rows are copies (``ties_are_copies``), columns
    of fixed width are picked one by one, which needs no sorting.
    """
    keys = list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct()
    types = dict(df.select(*rest).dtypes)
    if ties_are_copies and len(order) == 1 and FIXED_WIDTH.issuperset(types.values()):
        return df.groupBy(*keys).agg(F.max(order[0]).alias(order[0]),
                                     *[F.max_by(c, order[0]).alias(c) for c in rest])
    packed = F.max(F.struct(*order, *rest)).alias("_newest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col("_newest").getField(c).alias(c) for c in order + rest]))

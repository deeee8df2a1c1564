"""The place of each row within its group, without putting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.keys import add_surrogate_key


def ranked_within(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 1, by ``order``) and ``group_rows`` to rows without NULL in ``groups``.

    All rows are ranked together by (groups, order), so a large group is spread over many
    tasks; a group's first place then turns these ranks into positions. End ``order`` with a
    key where equal values are frequent.
    """
    groups = list(groups)
    ranked = add_surrogate_key(df, "_rank", [*groups, *order])
    sizes = ranked.groupBy(*groups).agg(F.min("_rank").alias("_first"), F.count("*").alias("group_rows"))
    return ranked.join(sizes, groups).withColumn("position", F.col("_rank") - F.col("_first") + 1).drop("_rank", "_first")

"""Left joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the fact rows makes one task do a third of the work. Keys above a
share of the rows are found with one partial aggregate; there are at most
``1 / share`` of them, so they and their right-side rows are broadcast, and
only the remaining keys go through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Key values holding more than ``share`` of the non-null-key rows.

    At most ``1 / share`` rows come back, so the result can be broadcast.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie in (0, 1)")
    keys = list(keys)
    limit = int(1 / share) + 1
    present = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    # One job: the rollup's grand-total row (all keys NULL) carries the row count
    # and is always the largest, so the top limit + 1 rows hold it and every hot key.
    counts = present.rollup(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.grouping_id().alias("_g"))
    rows = counts.orderBy(F.col("_n").desc()).limit(limit + 1).collect()
    total = next((r["_n"] for r in rows if r["_g"] != 0), 0)
    hot = [tuple(r[k] for k in keys) for r in rows if r["_g"] == 0 and r["_n"] > share * total]
    spark: SparkSession = df.sparkSession
    schema = df.select(*keys).schema
    return spark.createDataFrame(hot, schema)


def split_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    hot: DataFrame | None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``, with ``hot`` keys broadcast.

    ``right`` must hold at most one row per key among the hot keys (a primary-key
    lookup), so its hot part has at most as many rows as ``hot``.
    """
    keys = list(keys)
    if hot is None or hot.isEmpty():
        return left.join(right, keys, "left")
    hot_b = F.broadcast(hot)
    cold_rows = left.join(hot_b, keys, "left_anti")
    hot_rows = left.join(hot_b, keys, "left_semi")
    hot_right = F.broadcast(right.join(hot_b, keys, "left_semi"))
    return cold_rows.join(right, keys, "left").unionByName(hot_rows.join(hot_right, keys, "left"))

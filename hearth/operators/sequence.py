"""The next row of the same key, without putting a key's rows in one task.

``lead()`` over a window partitioned by a key sends every row of that key to
one task, so a key holding a third of the rows makes one task sort a third of
the data. Here the rows are range-partitioned on (keys, order), which splits a
large key across tasks; each range partition takes the next row locally, and
the last row of a partition takes the first row of the next non-empty
partition. Only one row per partition (its first row) is combined across
partitions, in a window over those few rows and a broadcast of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that column of the next row with the same
    ``keys`` in ``order`` (NULL for a key's last row). ``(keys, order)`` must be unique."""
    keys, order, values = list(keys), list(order), list(values)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once: range bounds come from a sample, and the per-partition
    # firsts must describe the very same partitions as the rows.
    ranged = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_p", F.spark_partition_id()).checkpoint(eager=True))
    carried = list(dict.fromkeys(keys + order + values))
    # First row of every non-empty partition, then the first row of the partition after it.
    firsts = ranged.groupBy("_p").agg(F.min(F.struct(*carried)).alias("_first"))
    after = firsts.select("_p", F.lead("_first").over(Window.orderBy("_p")).alias("_after"))
    in_part = Window.partitionBy("_p").orderBy(*keys, *order)
    has_next = F.lead(F.lit(1)).over(in_part).isNotNull()
    same_key_next = F.lit(True)
    for k in keys:
        same_key_next = same_key_next & F.lead(k).over(in_part).eqNullSafe(F.col(k))
    same_key_after = F.lit(True)
    for k in keys:
        same_key_after = same_key_after & F.col("_after").getField(k).eqNullSafe(F.col(k))
    out = ranged.join(F.broadcast(after), "_p", "left")
    nexts = {}
    for v in values:
        nexts[prefix + v] = (F.when(has_next, F.when(same_key_next, F.lead(v).over(in_part)))
                             .otherwise(F.when(same_key_after, F.col("_after").getField(v))))
    return out.withColumns(nexts).drop("_p", "_after")

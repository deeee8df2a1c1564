"""Stored tables as folders of complete copies (snapshots).

A write adds a snapshot beside the earlier ones, and readers take the newest one
whose write has finished. So a write may read the table that it renews, a failed
write changes nothing, and queries that still read an earlier snapshot keep their
files. Earlier snapshots stay until whoever owns the storage clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: The snapshots written by this process, which are all that it may remove.
_WRITTEN: set[str] = set()


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as that system takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def file_names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in the folder ``path``, in order; nothing when there is no folder."""
    files, where = file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []


def newest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished snapshot of the table at ``path``, or None."""
    for name in reversed(file_names(spark, path)):
        files, marker = file_system(spark, f"{path}/{name}/_SUCCESS")
        if files.exists(marker):
            return f"{path}/{name}"
    return None


def write_snapshot(frame: DataFrame, path: str, partition_columns: Sequence[str] = ()) -> str:
    """Write ``frame`` as the newest snapshot of the table at ``path``; returns its folder."""
    last = (file_names(frame.sparkSession, path) or ["0"])[-1]
    snapshot = f"{path}/{int(last.partition('-')[0]) + 1:010d}-{uuid.uuid4().hex[:8]}"
    _WRITTEN.add(snapshot)
    frame.write.partitionBy(*partition_columns).parquet(snapshot)
    return snapshot


def remove_written_snapshots(spark: SparkSession, root: str) -> int:
    """Remove the snapshots below ``root`` that this process wrote; returns their number."""
    ours = [s for s in _WRITTEN if s.startswith(root.rstrip("/") + "/")]
    for snapshot in ours:
        files, where = file_system(spark, snapshot)
        files.delete(where, True)
        _WRITTEN.discard(snapshot)
    return len(ours)

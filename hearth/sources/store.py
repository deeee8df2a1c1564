"""Tables that change in part.

A store holds several tables. The rows of a table are dealt to buckets by their key, and a
snapshot lists the folders that hold each bucket. A change writes the buckets that it
touches into new folders and then publishes one new snapshot for all tables of the store,
so readers see all of a change or nothing, and the files of other buckets stay as they are.

A change that finds another writer's newer snapshot is worked out again from that one. A
stream gives the number of its micro-batch with each change; a batch that comes again after
a restart changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.latest import latest_per_key
from hearth.sources.snapshots import file_names, file_system

#: A table starts with so many buckets and gets four times as many when they grow beyond BUCKET_BYTES.
FIRST_BUCKETS = 8
BUCKET_BYTES = 256 << 20
#: A bucket that additions have spread over this many folders is written anew.
BUCKET_FOLDERS = 16

#: The folders written by this process, which are all that it may remove.
_WRITTEN: set[str] = set()


class TableStore:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    # -- snapshots ---------------------------------------------------------------------

    def _newest(self) -> tuple[int, dict]:
        names = [n for n in file_names(self.spark, f"{self.path}/snapshots") if n.isdigit()]
        if not names:
            return 0, {"batch": -1, "tables": {}}
        files, where = file_system(self.spark, f"{self.path}/snapshots/{names[-1]}")
        stream = files.open(where)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1]), json.loads(text)

    def _publish(self, number: int, snapshot: dict) -> bool:
        """Make ``snapshot`` the newest, unless another writer has taken its number."""
        files, draft = file_system(self.spark, f"{self.path}/snapshots/draft-{uuid.uuid4().hex}")
        _, final = file_system(self.spark, f"{self.path}/snapshots/{number:010d}")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(snapshot).encode()))
        finally:
            stream.close()
        if not files.exists(final) and files.rename(draft, final):
            return True
        files.delete(draft, False)
        return False

    def change(self, work: Callable[[dict], dict], batch: int | None = None) -> None:
        """Publish what ``work`` makes of the tables of the newest snapshot.

        ``work`` gets all tables and returns those that it changed, as given by ``merged``,
        ``added`` and ``without``.
        """
        while True:
            number, before = self._newest()
            if batch is not None and before["batch"] >= batch:
                return
            tables = before["tables"] | work(before["tables"])
            if self._publish(number + 1, {"batch": before["batch"] if batch is None else batch, "tables": tables}):
                return

    # -- rows --------------------------------------------------------------------------

    def read(self, name: str, schema: T.StructType, tables: dict | None = None,
             buckets: set[str] | None = None) -> DataFrame:
        """The rows of a table in the newest snapshot or in ``tables``, of all or some ``buckets``."""
        stored = (self._newest()[1]["tables"] if tables is None else tables).get(name, {"folders": {}})
        folders = [f"{self.path}/{folder}" for bucket, places in stored["folders"].items()
                   if buckets is None or bucket in buckets for folder in places]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, name: str, dealt: DataFrame) -> tuple[dict[str, list[str]], bool]:
        """Write rows dealt to buckets; returns each bucket's folder and whether buckets are too large."""
        folder = f"{name}/{uuid.uuid4().hex}"
        dealt.write.partitionBy("_bucket").parquet(
            f"{self.path}/{folder}")
        names = [n for n in file_names(self.spark, f"{self.path}/{folder}") if n.startswith("_bucket=")]
        _WRITTEN.update(f"{self.path}/{folder}/{n}" for n in names)
        files, where = file_system(self.spark, f"{self.path}/{folder}")
        large = files.getContentSummary(where).getLength() > BUCKET_BYTES * max(1, len(names))
        return {n.partition("=")[2]: [f"{folder}/{n}"] for n in names}, large

    @staticmethod
    def _dealt(rows: DataFrame, bucket: Column) -> DataFrame:
        return rows.withColumn("_bucket", bucket).repartition("_bucket")

    @staticmethod
    def _spread(rows: DataFrame, bucket: Column) -> DataFrame:
        """Rows with their bucket, of which a large one is written by several tasks, for rows that need not meet."""
        return rows.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket"))

    def _touched(self, tables: dict, name: str, keys: Sequence[str], rows: DataFrame) -> tuple[dict, set[str], Column]:
        """The table, the buckets that hold the keys of ``rows``, and each row's bucket.

        All buckets are touched when the table needs more of them.
        """
        table = tables.get(name, {"buckets": FIRST_BUCKETS, "large": False, "folders": {}})
        count = table["buckets"] * (4 if table["large"] else 1)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(count))
        touched = (set(table["folders"]) if table["large"] or not table["folders"] else
                   {str(r[0]) for r in rows.select(bucket).distinct().collect()})
        return table | {"buckets": count}, touched, bucket

    def nearby(self, tables: dict, name: str, schema: T.StructType, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The stored rows of the buckets that hold the keys of ``rows``."""
        return self.read(name, schema, tables, self._touched(tables, name, keys, rows)[1])

    def _replaced(self, table: dict, touched: set[str], written: tuple[dict, bool]) -> dict:
        kept = {b: places for b, places in table["folders"].items() if b not in touched}
        return {"buckets": table["buckets"], "large": written[1], "folders": kept | written[0]}

    def merged(self, tables: dict, name: str, rows: DataFrame, keys: Sequence[str],
               order_by: Sequence[str] | str) -> dict:
        """The table with ``rows`` merged in: of each key the row with the greatest ``order_by`` stays."""
        table, touched, bucket = self._touched(tables, name, keys, rows)
        stored = self.read(name, rows.schema, tables, touched)
        # Dealt before the newest are found: a key lies in one bucket, so rows move only once.
        newest = latest_per_key(self._dealt(stored.unionByName(rows), bucket), ["_bucket", *keys], order_by)
        return self._replaced(table, touched, self._write(name, newest.select(*rows.columns, "_bucket")))

    def added(self, tables: dict, name: str, rows: DataFrame, keys: Sequence[str], rewrite: bool = True) -> dict:
        """The table with ``rows`` added; nothing is written anew but buckets in many pieces.

        Without ``rewrite`` these stay as they are, too.
        """
        table = tables.get(name, {"buckets": FIRST_BUCKETS, "large": False, "folders": {}})
        scattered = {b for b, places in table["folders"].items()
                     if rewrite and (len(places) >= BUCKET_FOLDERS or table["large"])}
        if table["large"] and rewrite:
            table = table | {"buckets": 4 * table["buckets"]}
        if scattered:
            rows = self.read(name, rows.schema, tables, scattered).unionByName(rows)
        written, large = self._write(name, self._spread(rows, F.pmod(F.xxhash64(*keys), F.lit(table["buckets"]))))
        folders = {b: places for b, places in table["folders"].items() if b not in scattered}
        return {"buckets": table["buckets"], "large": large,
                "folders": folders | {b: folders.get(b, []) + places for b, places in written.items()}}

    def without(self, tables: dict, name: str, schema: T.StructType, keys: DataFrame, dealt_by: Sequence[str]) -> dict:
        """The table without the rows that have one of ``keys``, which include the columns ``dealt_by``."""
        table, touched, bucket = self._touched(tables, name, dealt_by, keys)
        kept = self.read(name, schema, tables, touched).join(keys, keys.columns, "left_anti")
        return self._replaced(table, touched, self._write(name, self._spread(kept.select(*schema.names), bucket)))

    def remove_unlisted(self) -> int:
        """Remove the folders that this process wrote here and that the newest snapshot no longer lists.

        Frames that were read from earlier snapshots lose their files.
        """
        listed = {f"{self.path}/{place}" for table in self._newest()[1]["tables"].values()
                  for places in table["folders"].values() for place in places}
        gone = {folder for folder in _WRITTEN if folder.startswith(self.path + "/")} - listed
        for folder in gone:
            files, where = file_system(self.spark, folder)
            files.delete(where, True)
        _WRITTEN.difference_update(gone)
        return len(gone)

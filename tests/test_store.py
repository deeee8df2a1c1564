"""Tables that change in part: newest wins, replays change nothing, other files stay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.plans.housing import Feeds
from hearth.plans.ingest import UPSERT_HOUSE_VERSIONS_SQL, upsert_house_versions
from hearth.sources import store as stores
from hearth.sources.store import TableStore
from tests.compare import assert_same, duck

SCHEMA = "k long, at timestamp, v double"


def t(h):
    return dt.datetime(2021, 1, 1, h)


def merge(store, rows, batch=None):
    rows = store.spark.createDataFrame(rows, SCHEMA)
    store.change(lambda tables: {"t": store.merged(tables, "t", rows, ["k"], "at")}, batch)


def table(store):
    schema = store.spark.createDataFrame([], SCHEMA).schema
    return sorted(tuple(r) for r in store.read("t", schema).collect())


def test_older_rows_never_replace_newer(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert table(store) == []
    merge(store, [(1, t(5), 5.0), (2, t(1), 1.0)])
    merge(store, [(1, t(3), 3.0), (3, t(2), 2.0), (None, t(2), 0.0)])
    merge(store, [(2, t(4), 4.0), (None, t(3), 9.0)])
    assert store.read("t", spark.createDataFrame([], SCHEMA).schema).where("k is null").collect()[0].v == 9.0
    assert store.read("t", spark.createDataFrame([], SCHEMA).schema).where("k is not null").orderBy("k").collect() == [
        (1, t(5), 5.0), (2, t(4), 4.0), (3, t(2), 2.0)]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch, value in ((0, 1.0), (1, 2.0), (0, 7.0), (1, 8.0)):
        rows = spark.createDataFrame([(batch, t(1), value)], SCHEMA)
        store.change(lambda tables: {"t": store.added(tables, "t", rows, ["k"])}, batch)
    assert table(store) == [(0, t(1), 1.0), (1, t(1), 2.0)]


def test_a_change_is_worked_out_again_when_another_writer_was_faster(spark, tmp_path):
    store, calls = TableStore(spark, str(tmp_path)), []

    def work(tables):
        calls.append(1)
        if len(calls) == 1:
            merge(TableStore(spark, str(tmp_path)), [(1, t(1), 1.0)])
        rows = spark.createDataFrame([(2, t(1), 2.0)], SCHEMA)
        return {"t": store.merged(tables, "t", rows, ["k"], "at")}

    store.change(work)
    assert len(calls) == 2 and table(store) == [(1, t(1), 1.0), (2, t(1), 2.0)]


def test_tables_grow_into_more_buckets_and_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(stores, "BUCKET_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    for batch in range(5):
        rows = spark.range(batch * 1000, batch * 1000 + 1000).select(
            F.col("id").alias("k"), F.lit(t(1)).alias("at"), F.rand().alias("v"))
        store.change(lambda tables: {"t": store.merged(tables, "t", rows, ["k"], "at"),
                                     "log": store.added(tables, "log", rows, ["k"])})
    tables = store._newest()[1]["tables"]
    assert tables["t"]["buckets"] > stores.FIRST_BUCKETS
    for name in ("t", "log"):
        assert store.read(name, spark.createDataFrame([], SCHEMA).schema).select("k").distinct().count() == 5000
        assert max(map(len, tables[name]["folders"].values())) <= 4


def test_houses_merged_in_pieces_and_twice_are_the_newest_versions(spark, sf01, tmp_path):
    houses = Feeds(spark, sf01).houses
    late, early = houses.randomSplit([0.5, 0.5], seed=3)  # any split and order of arrival
    workspace = str(tmp_path / "workspace")
    for number, piece in enumerate((late, early, houses)):
        piece.write.parquet(str(tmp_path / f"feed{number}" / "houses.parquet"))
        got = upsert_house_versions(spark, str(tmp_path / f"feed{number}"), workspace)
    assert_same(got, duck(sf01, UPSERT_HOUSE_VERSIONS_SQL), ["house_id"])


@pytest.mark.parametrize("houses", [1, 3])
def test_a_small_delivery_leaves_other_files_untouched(spark, sf001, tmp_path, houses):
    workspace = str(tmp_path / "workspace")
    before = set(upsert_house_versions(spark, sf001, workspace).inputFiles())
    feed = Feeds(spark, sf001).houses.limit(houses).withColumn("updated_at", F.lit(dt.datetime(2030, 1, 1)))
    feed.write.parquet(str(tmp_path / "feed" / "houses.parquet"))
    after = upsert_house_versions(spark, str(tmp_path / "feed"), workspace)
    assert after.where("updated_at > '2029-01-01'").count() == feed.select("house_id").distinct().count()
    assert len(before) == stores.FIRST_BUCKETS
    assert len(before & set(after.inputFiles())) >= stores.FIRST_BUCKETS - houses


def test_merged_rows_move_once(spark, tmp_path, monkeypatch):
    plans, write = [], TableStore._write

    def noted(self, name, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, name, rows)
    monkeypatch.setattr(TableStore, "_write", noted)
    store = TableStore(spark, str(tmp_path))
    merge(store, [(1, t(5), 5.0), (2, t(1), 1.0)])
    merge(store, [(1, t(6), 3.0)])
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert table(store) == [(1, t(6), 3.0), (2, t(1), 1.0)]


def test_rows_added_under_one_key_are_written_by_several_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 200_000, 1, 4).selectExpr("1L AS k", "TIMESTAMP'2021-01-01' AS at", "rand(0) AS v")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        store.change(lambda tables: {"t": store.added(tables, "t", rows, ["k"])})
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    stored = store.read("t", rows.schema)
    assert len(stored.inputFiles()) > 1 and stored.count() == 200_000

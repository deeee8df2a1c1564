"""House features as of each sale, and how fresh the feature tables are."""

import datetime as dt

import pytest

from hearth.plans import features
from hearth.sources.feeds import SCHEMAS
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_features_as_of_the_sale(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same(features.point_in_time_training_set(spark, folder),
                duck(folder, features.POINT_IN_TIME_TRAINING_SET_SQL), ["sale_id"])


def test_freshness(spark, sf01):
    assert_same(features.feature_table_freshness(spark, sf01),
                duck(sf01, features.FEATURE_TABLE_FRESHNESS_SQL), ["feature_table"])


def write_houses(spark, folder, rows):
    """Write (house_id, med_inc, updated_at) as a house feed."""
    fields = SCHEMAS["houses"].fieldNames()
    rows = [dict(zip(("house_id", "med_inc", "updated_at"), row)) for row in rows]
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["houses"]).write.parquet(
        f"{folder}/houses.parquet")


def copy_feeds(spark, source, folder, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_stored_tables_are_measured_as_they_stand(spark, sf001, tmp_path):
    workspace, feed = str(tmp_path / "workspace"), str(tmp_path / "feed")
    first = {r.feature_table: r for r in features.feature_table_freshness(spark, sf001, workspace).collect()}
    copy_feeds(spark, sf001, feed, ["house_sales", "vacations"])
    write_houses(spark, feed, [(1, 1.0, dt.datetime(2031, 1, 1))])  # delivered after the tables were published
    again = {r.feature_table: r for r in features.feature_table_freshness(spark, feed, workspace).collect()}
    assert again == first
    fresh = {r.feature_table: r for r in features.feature_table_freshness(spark, feed).collect()}
    assert (fresh["house_features"].rows, fresh["house_features"].lag_seconds < 0) == (1, True)


def test_features_come_from_the_stored_history(spark, sf001, tmp_path):
    workspace, feed = str(tmp_path / "workspace"), str(tmp_path / "feed")
    first = features.point_in_time_training_set(spark, sf001, workspace=workspace).collect()
    copy_feeds(spark, sf001, feed, ["house_sales"])
    write_houses(spark, feed, [(1, 1.0, dt.datetime(2031, 1, 1))])  # the old versions are not delivered again
    again = features.point_in_time_training_set(spark, feed, workspace=workspace).collect()
    assert sorted(again) == sorted(first) and any(r.med_inc for r in first)


def test_later_correction_reaches_no_older_sale(spark, tmp_path):
    at = dt.datetime(2021, 2, 1)

    def write(name, rows):
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet"))

    write("houses", [{"house_id": 1, "med_inc": inc, "updated_at": at + dt.timedelta(days=d)}
                     for inc, d in ((1.0, 0), (2.0, 10))])
    write("house_sales", [{"sale_id": i, "house_id": 1, "sale_date": at.date(), "price": 1.0, "channel": "a",
                           "recorded_at": at + dt.timedelta(days=d)} for i, d in ((1, -1), (2, 0), (3, 10))])
    got = features.point_in_time_training_set(spark, str(tmp_path)).collect()
    assert {r.sale_id: r.med_inc for r in got} == {1: None, 2: 1.0, 3: 2.0}

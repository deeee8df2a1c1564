"""Streaming jobs end in the same tables as their batch definitions."""

import datetime as dt

import pytest

from hearth.plans import features, ingest
from hearth.plans.housing import Feeds
from hearth.sources.store import TableStore
from hearth.streaming import sales
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_stream_equals_batch_ingest(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same(sales.stream_ingest_sales(spark, folder), duck(folder, ingest.INGEST_SALES_FEED_SQL),
                ["sale_id"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_house_feature_stream_equals_published_table(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same(sales.stream_house_feature_updates(spark, folder),
                duck(folder, features.HOUSE_FEATURES_SQL), ["house_id"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_stream_matches_reference(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same(sales.stream_daily_sales(spark, folder), duck(folder, sales.DAILY_SALES_SQL),
                ["sale_date"], rel=1e-9)


def test_hourly_volume_matches_reference(spark, sf01):
    assert_same(sales.stream_feed_volume_hourly(spark, sf01),
                duck(sf01, sales.FEED_VOLUME_HOURLY_SQL), ["window_start"])


class Stopped(Exception):
    """Stands for a job that dies."""


def stop_at(monkeypatch, nth):
    """Let the ``nth`` step that stores something die before it begins; later ones work."""
    calls = []
    for name in ("_write", "_publish"):
        def dying(self, *args, step=getattr(TableStore, name)):
            calls.append(step)
            if len(calls) == nth:
                raise Stopped()
            return step(self, *args)
        monkeypatch.setattr(TableStore, name, dying)


@pytest.mark.parametrize("job, sql, key, writes", [
    (sales.stream_ingest_sales, ingest.INGEST_SALES_FEED_SQL, "sale_id", 4),
    (sales.stream_daily_sales, sales.DAILY_SALES_SQL, "sale_date", 5)])
def test_stream_survives_a_stop_between_any_writes(spark, data_root, tmp_path, monkeypatch, job, sql, key, writes):
    folder = f"{data_root}/sf0.001"
    rows = Feeds(spark, folder).house_sales.repartitionByRange(3, "recorded_at")
    rows.write.parquet(str(tmp_path / "house_sales.parquet"))  # a feed of part files
    for nth in range(1, writes + 1):
        state = str(tmp_path / f"state{nth}")
        with monkeypatch.context() as patch:
            stop_at(patch, nth)
            with pytest.raises(Exception, match="Stopped"):
                job(spark, str(tmp_path), state, 1)
        assert_same(job(spark, str(tmp_path), state, 1), duck(folder, sql), [key], rel=1e-9)


def test_day_without_sales_disappears(spark, tmp_path):
    daily = sales.DailySales(spark, str(tmp_path))
    day, at = dt.date(2021, 3, 1), dt.datetime(2021, 3, 2)

    def batch(price, hours):
        return spark.createDataFrame([(1, 5, day, price, at + dt.timedelta(hours=hours))], sales.SALE_SCHEMA)

    daily.apply(batch(2.0, 0), 0)
    assert [tuple(r) for r in daily.daily().collect()] == [(day, 1, 2.0, 0)]
    daily.apply(batch(None, 5), 1)  # the sale is withdrawn
    daily.apply(batch(None, 5), 1)  # and the batch repeated after a restart
    assert daily.daily().count() == 0

"""Expressions and operators on small hand-built rows with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.dates import calendar_parts, date_spine, to_epoch_seconds
from hearth.functions.hashing import random_day
from hearth.functions.labels import age_band, location_label
from hearth.operators.latest import latest_per_key
from hearth.operators.lookup import FeatureLookup, lookup_features
from hearth.operators.relational import exclude, filter_date_range, star_join
from hearth.operators.scaling import apply_scaler, fit_scaler
from hearth.operators.skew import split_left_join
from hearth.plans.housing import holiday_flags
from hearth.plans.star import flag_random_dates, split_dimension_fact
from hearth.sources.catalog import (
    PrimaryKeyViolation, create_feature_table, primary_key_violations, table_properties)

NAN = float("nan")


def test_age_bands_follow_lower_bounds(spark):
    ages = [None, -1.0, 0.0, 4.99, 5.0, 19.99, 20.0, 39.99, 40.0, NAN]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, a double")
    got = [r.b for r in df.select("i", age_band("a").alias("b")).orderBy("i").collect()]
    assert got == ["Unknown", "Unknown", "0-5", "0-5", "5-20", "5-20", "20-40", "20-40", "40+", "40+"]


def test_location_bounds_inclusive(spark):
    lats = [36.99, 37.0, 38.0, 38.01, None, NAN]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(lats)], "i int, a double")
    got = [r.b for r in df.select("i", location_label("a").alias("b")).orderBy("i").collect()]
    assert got == ["Metro", "Downtown", "Downtown", "Metro", "Metro", "Metro"]


def test_calendar_parts_monday_zero(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2021, 1, 4), dt.date(2020, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(*calendar_parts("d")).collect()
    assert [r.day_of_week for r in rows] == [4, 6, 0, 3]
    assert [r.day_of_year for r in rows] == [1, 3, 4, 366]
    assert dict(df.select(*calendar_parts("d")).dtypes)["month"] == "bigint"


def test_date_spine_includes_both_ends(spark):
    assert date_spine(spark, "2021-01-01", "2021-12-31").count() == 365
    assert date_spine(spark, "2020-01-01", "2020-12-31").count() == 366


def test_random_day_excludes_end_and_ignores_partitioning(spark):
    df = spark.range(2000)
    one = df.select("id", random_day("2021-01-01", "2021-01-02", 7, "t", "id").alias("d"))
    assert {r.d for r in one.collect()} == {dt.date(2021, 1, 1)}
    year = lambda d: d.select("id", random_day("2021-01-01", "2021-12-31", 7, "t", "id").alias("d"))
    a = sorted(year(df.repartition(1)).collect())
    b = sorted(year(df.repartition(7)).collect())
    assert a == b
    assert max(r.d for r in a) <= dt.date(2021, 12, 30)
    holidays = flag_random_dates(spark, "2021-01-01", "2021-12-31", 15)
    assert holidays.count() == 15 and holidays.where(~F.col("is_vacation")).count() == 0


def test_epoch_seconds_floor(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1, 900000),)], "t timestamp")
    assert df.select(to_epoch_seconds("t").alias("s")).first().s == 1


def test_filter_date_range_closed(spark):
    days = [dt.date(2021, 1, 5), dt.date(2021, 1, 6), dt.date(2021, 6, 30), dt.date(2021, 7, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = sorted(r.d for r in filter_date_range(df, "d", "2021-01-06", "2021-06-30").collect())
    assert got == [dt.date(2021, 1, 6), dt.date(2021, 6, 30)]
    ts = spark.createDataFrame([(dt.datetime(2021, 6, 30, 23, 59),)], "d timestamp")
    assert filter_date_range(ts, "d", "2021-01-06", "2021-06-30").count() == 1


def test_holiday_join_fans_out_but_flags_collapse(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (1, 2, 3)], "cal_date date")
    vac = spark.createDataFrame([(dt.date(2021, 1, 2), True, "a"), (dt.date(2021, 1, 2), True, "A ")],
                                "vacation_date date, is_vacation boolean, label string")
    joined = days.join(vac, days.cal_date == vac.vacation_date, "left")
    assert joined.count() == 4
    flags = days.join(holiday_flags(vac).withColumnRenamed("vacation_date", "cal_date"), "cal_date", "left")
    got = [bool(r.is_vacation) for r in flags.orderBy("cal_date").collect()]
    assert got == [False, True, False]


def test_star_join_keeps_unsold_house(spark):
    houses = spark.createDataFrame([(1,), (2,)], "house_id long")
    sales = spark.createDataFrame([(1, dt.date(2021, 3, 1), 2.0)], "h long, d date, price double")
    flags = spark.createDataFrame([(dt.date(2021, 3, 1), True)], "vd date, flag boolean")
    out = star_join(houses, [(sales, houses.house_id == sales.h), (flags, sales.d == flags.vd)],
                    {"flag": False})
    row = out.where(F.col("house_id") == 2).first()
    assert row.d is None and row.price is None and row.flag is False


def test_lookup_keeps_every_fact_row(spark):
    facts = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    table = spark.createDataFrame([(1, 10.0)], "k long, f double")
    out = lookup_features(facts, [FeatureLookup(table, ["f"], ["k"])])
    rows = sorted(out.collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [r.f for r in rows] == [10.0, 10.0, None, None]
    with pytest.raises(ValueError):
        lookup_features(facts, [FeatureLookup(table, ["missing"], ["k"])])


def test_split_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, i % 3 if i % 5 else 0) for i in range(300)], "id long, k long")
    right = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, v string")
    hot = spark.createDataFrame([(0,)], "k long")
    a = sorted(split_left_join(left, right, ["k"], hot).collect())
    b = sorted(left.join(right, ["k"], "left").select("k", "id", "v").collect())
    assert [tuple(r) for r in a] == [(r.k, r.id, r.v) for r in b] or sorted(map(tuple, a)) == sorted(
        (r.k, r.id, r.v) for r in b)


def test_primary_key_check_and_table_metadata(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pk_test LOCATION '{tmp_path}/db'")
    bad = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (None, 4.0)], "k long, v double")
    found = sorted((r.k is None, r.k, r.rows) for r in primary_key_violations(bad, ["k"]).collect())
    assert found == [(False, 1, 2), (True, None, 1)]
    with pytest.raises(PrimaryKeyViolation):
        create_feature_table(bad, "pk_test.t", f"{tmp_path}/t", ["k"], "d")
    assert not spark.catalog.tableExists("pk_test.t")
    good = bad.where(F.col("k") == 2)
    create_feature_table(good, "pk_test.t", f"{tmp_path}/t", ["k"], "keyed by k")
    create_feature_table(good, "pk_test.t", f"{tmp_path}/t", ["k"], "keyed by k")
    props = table_properties(spark, "pk_test.t")
    assert props["hearth.primary_key"] == "k" and props["hearth.description"] == "keyed by k"


def test_latest_per_key_picks_newest_and_collapses_copies(spark):
    rows = [(1, 1, 5.0), (1, 2, 6.0), (1, 2, 6.0), (2, 1, None)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(1, 2, 6.0), (2, 1, None)]


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    sc = fit_scaler(df, ["a", "c"])
    assert math.isclose(sc.scale[0], 0.816497, rel_tol=1e-6) and sc.scale[1] == 1.0
    vals = [r.a for r in apply_scaler(df, sc).orderBy("a").collect()]
    assert [round(v, 6) for v in vals] == [-1.224745, 0.0, 1.224745]


def test_exclude_rejects_unknown(spark):
    with pytest.raises(ValueError):
        exclude(spark.range(1), ["nope"])


def test_split_dimension_fact(spark):
    flat = spark.createDataFrame([(1, 3.0, 10, 2.0), (1, 3.0, 11, 2.5), (2, 4.0, None, None)],
                                 "house_id long, med_inc double, sale_id long, price double")
    dim, fact = split_dimension_fact(flat, "house_id", ["med_inc"], ["sale_id", "price"])
    assert sorted(tuple(r) for r in dim.collect()) == [(1, 3.0), (2, 4.0)]
    assert fact.count() == 2 and fact.columns == ["sale_id", "house_id", "price"]


def test_schema_mismatch_fails_before_reading(spark, tmp_path):
    from hearth.sources.feeds import SchemaMismatch, read_feed
    # A made-up delivery whose date column has the wrong type.
    bad = spark.createDataFrame([(1, "x")], T.StructType([
        T.StructField("vacation_date", T.LongType()), T.StructField("label", T.StringType())]))
    bad.write.parquet(f"{tmp_path}/vacations.parquet")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, str(tmp_path), "vacations")


def test_with_next_matches_lead_with_a_hot_key(spark):
    from pyspark.sql import Window
    from hearth.operators.sequence import with_next
    # One key holds most rows, so it spans several range partitions.
    rows = [(0, i, float(i)) for i in range(400)] + [(k, j, float(k * 10 + j)) for k in range(1, 40)
                                                     for j in range(3)] + [(None, 1, 1.0), (None, 2, 2.0)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    def key(r):
        return tuple((v is None, v or 0) for v in r)
    got = sorted((tuple(r) for r in with_next(df, ["k"], ["o"], ["v", "o"], partitions=7).select(
        "k", "o", "next_v", "next_o").collect()), key=key)
    w = Window.partitionBy("k").orderBy("o")
    want = sorted((tuple(r) for r in df.select("k", "o", F.lead("v").over(w), F.lead("o").over(w))
                   .collect()), key=key)
    assert got == want

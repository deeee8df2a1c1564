"""Physical plans: filters reach the scan, columns are pruned, bounded sides are broadcast."""

import re


from hearth.operators.relational import filter_date_range
from hearth.plans import features, ingest
from hearth.plans.housing import (
    Feeds, current_houses, sales_hot_houses, training_rows, valid_current_sales)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_is_pushed_to_the_fact_scan(spark, sf01):
    ws = features.open_workspace(spark, "plan_test")
    fact, _ = ingest.write_clean_sales(spark, ws, Feeds(spark, sf01).house_sales)
    plan = plan_of(filter_date_range(spark.table(fact), "sale_date", "2021-12-01", "2021-12-31")
                   .select("sale_id", "price"))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan
    assert "ReadSchema: struct<sale_id:bigint,sale_date:date,price:double>" in plan


def test_training_set_reads_only_needed_feature_columns(spark, sf01):
    feeds = Feeds(spark, sf01)
    ws = features.open_workspace(spark, "plan_test")
    house = features.publish_house_feature_table(spark, ws, feeds.houses)
    dates = features.publish_date_feature_table(spark, ws, feeds.vacations)
    plan = plan_of(training_rows(feeds.house_sales, house, dates, hot=sales_hot_houses(feeds.house_sales)))
    schemas = re.findall(r"ReadSchema: [^\n]*", plan)
    house_scans = [s for s in schemas if s.startswith("ReadSchema: struct<house_id:bigint,med_inc")]
    assert house_scans and not any("location" in s or "house_age" in s for s in house_scans)
    assert "ReadSchema: struct<cal_date:date,month:bigint,day_of_year:bigint>" in plan
    # The calendar lookup is a broadcast (one year of days); hot house ids split off by broadcast.
    assert plan.count("BroadcastHashJoin") >= 3
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_sales_scan_prunes_remarks(spark, sf01):
    plan = plan_of(features.training_set(spark, Feeds(spark, sf01)))
    assert "remarks" not in plan
    assert "ReadSchema: struct<sale_id:bigint,house_id:bigint,sale_date:date,price:double,recorded_at:timestamp>" in plan


def test_dedup_aggregates_before_the_shuffle(spark, sf01):
    plan = plan_of(ingest.quarantine_sales_rows(spark, sf01))
    assert "partial_max(struct(recorded_at" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(sale_id")


def test_newest_row_needs_no_sort(spark, sf01):
    feeds = Feeds(spark, sf01)
    for frame in (valid_current_sales(feeds.house_sales), current_houses(feeds.houses)):
        plan = plan_of(frame)
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHash" not in plan


def test_nearby_sales_meet_without_a_row_for_each_pair_of_places(spark):
    import datetime as dt
    import math
    import numpy as np
    from pyspark.sql import functions as F
    from hearth.plans.neighbourhood import local_prices
    # Made-up sales around a point where cubes meet.
    rng = np.random.default_rng(0)
    day = dt.date(2021, 1, 20)
    rows = [(float(a), float(b), day + dt.timedelta(int(d)), dt.datetime.combine(day, dt.time(12)) + dt.timedelta(int(d + e)), float(p))
            for a, b, d, e, p in zip(rng.normal(34, 0.1, 80), rng.normal(-118, 0.1, 80), rng.integers(0, 150, 80),
                                     rng.integers(0, 9, 80), rng.integers(1, 9, 80))]
    sales = spark.createDataFrame(rows, "latitude double, longitude double, sale_date date, recorded_at timestamp, price double")
    prices = local_prices(sales, F.lit(True), 90, 10.0)
    assert "Inner" not in plan_of(prices)

    def near(a, b):
        (p, q), (r, s) = [map(math.radians, row[:2]) for row in (a, b)]
        turn = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(turn)) <= 10
    got = {(r.latitude, r.longitude, r.sale_date): r for r in prices.collect()}
    for a in rows:
        known = [b[4] for b in rows if near(a, b) and 1 <= (a[2] - b[2]).days <= 90 and b[3].date() < a[2]]
        r = got[a[:3]]
        assert r.comparables == len(known)
        assert r.local_price is None if not known else math.isclose(r.local_price, sum(known) / len(known))

"""Feature tables and the training and scoring sets built from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.asof import asof_join
from hearth.operators.ranking import ranked_within
from hearth.plans.housing import (
    HOUSE_FEATURES, SALE_YEAR, SCORE_END, SCORE_START, TRAIN_END, TRAIN_START, Feeds, current_houses,
    date_feature_rows, house_feature_rows, scoring_rows, training_rows, valid_current_sales)
from hearth.plans import sql as ref
from hearth.session import new_run_folder
from hearth.sources.catalog import (
    PrimaryKeyViolation, Workspace, create_database, create_feature_table, is_stored_below, set_properties,
    table_properties)
from hearth.sources.store import TableStore

HOUSE_FEATURE_TABLE = "house_features"
DATE_FEATURE_TABLE = "date_features"
#: On a feature table: the newest issue time among the source rows that it was made from.
NEWEST_SOURCE_PROP = "hearth.newest_source_at"
HISTORY_COLUMNS = ["house_id", "updated_at", *HOUSE_FEATURES]


def open_workspace(spark: SparkSession, job: str, folder: str | None = None) -> Workspace:
    """The workspace in ``folder``, or a fresh one for this run of ``job``, with its namespaces.

    Jobs that are given the same folder share its tables, run records and models.
    """
    ws = Workspace(folder or new_run_folder(spark, job))
    for db in ws.namespaces():
        create_database(spark, db, ws.path(f"{db}.db"))
    return ws


def checked_current_houses(houses: DataFrame) -> tuple[DataFrame, DataFrame, dt.datetime | None]:
    """Current houses, failing when two different rows share a house's newest updated_at.

    One aggregate finds both the newest row (greatest values after updated_at)
    and the least row at the same updated_at; they differ only on such a tie. NULL
    sorts below and NaN above all numbers, so the least row is found by turning
    that order round for each measure.
    Returns the current houses, the cached aggregate behind them, which the caller
    unpersists once it has written them, and the newest updated_at.
    """
    measures = list(current_houses(houses).columns[2:])
    newest = F.max(F.struct("updated_at", *measures))
    least = F.max(F.struct("updated_at", *[F.struct(
        F.col(m).isNull(), ~F.isnan(m), (-F.col(m)).alias("v")).alias(m) for m in measures]))
    agg = houses.groupBy("house_id").agg(newest.alias("_n"), least.alias("_l")).persist()
    tie = ~F.struct(F.col("_n.updated_at"), *[F.col(f"_n.{m}") for m in measures]).eqNullSafe(
        F.struct(F.col("_l.updated_at"), *[(-F.col(f"_l.{m}.v")).alias(m) for m in measures]))
    clash = tie | F.col("house_id").isNull()
    clashes, example, newest_at = agg.agg(F.count_if(clash), F.min(F.when(clash, F.col("house_id"))),
                                          F.max("_n.updated_at")).first()
    if clashes:
        agg.unpersist()
        raise PrimaryKeyViolation(f"{clashes} house ids, such as {example}, are NULL or have two different rows "
                                  "at their newest updated_at")
    current = agg.select("house_id", *[F.col(f"_n.{m}").alias(m) for m in ["updated_at", *measures]])
    return current, agg, newest_at


def publish_house_feature_table(spark: SparkSession, ws: Workspace, houses: DataFrame) -> str:
    name = f"{ws.features}.{HOUSE_FEATURE_TABLE}"
    current, cached, newest_at = checked_current_houses(houses)
    # The check above already rejected NULL and repeated keys in the same aggregate.
    try:
        create_feature_table(house_feature_rows(current), name, ws.table_path(name), ["house_id"],
                             "Current house versions: age band, location label and five measures",
                             keys_checked=True)
        if newest_at is not None:
            set_properties(spark, name, {NEWEST_SOURCE_PROP: newest_at.isoformat()})
    finally:
        cached.unpersist()
    return name


def publish_date_feature_table(spark: SparkSession, ws: Workspace, vacations: DataFrame,
                               year: int = SALE_YEAR) -> str:
    name = f"{ws.features}.{DATE_FEATURE_TABLE}"
    rows = date_feature_rows(spark, vacations, year)
    create_feature_table(rows, name, ws.table_path(name), ["cal_date"],
                         f"Calendar parts of every day of {year} with a holiday flag")
    return name


def publish_house_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the house feature table from current versions and publish it keyed by house_id."""
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "publish_house_features")
    return spark.table(publish_house_feature_table(spark, ws, feeds.houses))


def publish_date_features(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Publish the calendar feature table of ``year`` keyed by cal_date."""
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "publish_date_features")
    return spark.table(publish_date_feature_table(spark, ws, feeds.vacations, year))


def middle_values(rows: DataFrame, columns: tuple[str, ...], key: str) -> dict[str, float | None]:
    """Each column's exact median over the values that are neither NULL nor NaN (None without any)."""
    long = rows.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                               for c in columns]))).where("NOT isnan(value) AND value IS NOT NULL")
    half = (F.col("group_rows") + 1) / 2
    middle = ranked_within(long, ["column"], ["value", key]).where(
        F.col("position").isin(F.floor(half), F.ceil(half))).groupBy("column").agg(F.avg("value").alias("value"))
    return dict.fromkeys(columns) | {r["column"]: r["value"] for r in middle.collect()}


def fill_missing_house_features(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Publish the current houses' measures with their gaps filled.

    A missing measure takes its newest known value of the same house, else the median of the
    current houses. The last columns count the measures filled in either way.
    """
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "fill_missing_house_features", workspace)

    def present(measure: str):
        return F.when(~F.isnan(measure), F.col(measure))

    houses = feeds.houses.groupBy("house_id").agg(
        *[F.max_by(present(m), "updated_at").alias(m) for m in HOUSE_FEATURES],
        *[F.max_by(present(m), F.when(present(m).isNotNull(), F.col("updated_at"))).alias(f"_known_{m}")
          for m in HOUSE_FEATURES]).checkpoint(eager=True)
    medians = middle_values(houses, HOUSE_FEATURES, "house_id")
    known = {m: F.coalesce(m, f"_known_{m}") for m in HOUSE_FEATURES}
    median = {m: F.lit(medians[m]).cast("double") for m in HOUSE_FEATURES}
    from_history = [(F.col(m).isNull() & known[m].isNotNull()).cast("bigint") for m in HOUSE_FEATURES]
    from_median = [(known[m].isNull() & median[m].isNotNull()).cast("bigint") for m in HOUSE_FEATURES]
    filled = houses.select(
        "house_id", *[F.coalesce(known[m], median[m]).alias(m) for m in HOUSE_FEATURES],
        reduce(Column.__add__, from_history).alias("from_history"), reduce(Column.__add__, from_median).alias("from_median"))
    name = f"{ws.features}.house_features_filled"
    return create_feature_table(filled, name, ws.table_path(name), ["house_id"],
                                "Current house measures with gaps filled from older versions and medians")


def feature_frames(spark: SparkSession, feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    """House and date feature rows as DataFrames, for jobs that need not publish them."""
    return (house_feature_rows(current_houses(feeds.houses)),
            date_feature_rows(spark, feeds.vacations))


def build_training_set(spark: SparkSession, folder: str, start: str = TRAIN_START,
                       end: str = TRAIN_END) -> DataFrame:
    """Publish both feature tables, then look the training rows' features up from them."""
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "build_training_set")
    house_tbl = publish_house_feature_table(spark, ws, feeds.houses)
    date_tbl = publish_date_feature_table(spark, ws, feeds.vacations)
    return training_rows(feeds.house_sales, house_tbl, date_tbl, start, end,
                         feeds.hot_houses())


def training_set(spark: SparkSession, feeds: Feeds, start: str = TRAIN_START,
                 end: str = TRAIN_END) -> DataFrame:
    """The training rows from feature frames (no tables written).

    Only the five looked-up measures enter the newest-version aggregate, so the
    house scan reads six columns instead of ten.
    """
    house_rows = current_houses(feeds.houses, HOUSE_FEATURES).drop("updated_at")
    date_rows = date_feature_rows(spark, feeds.vacations)
    return training_rows(feeds.house_sales, house_rows, date_rows, start, end,
                         feeds.hot_houses())


def build_scoring_set(spark: SparkSession, folder: str, start: str = SCORE_START,
                      end: str = SCORE_END) -> DataFrame:
    """Sales with a house and a date in the window, keys kept, features and label (may be invalid)."""
    feeds = Feeds(spark, folder)
    house_rows, date_rows = feature_frames(spark, feeds)
    return scoring_rows(feeds.house_sales, house_rows, date_rows, start, end, valid_only=False,
                        hot=feeds.hot_houses())


def stored_house_history(spark: SparkSession, ws: Workspace, houses: DataFrame) -> DataFrame:
    """All versions of the house features that were ever delivered, after adding those of ``houses``.

    The history is stored in the workspace; versions that it holds already change nothing.
    """
    store = TableStore(spark, ws.path("history"))
    versions = houses.select(*HISTORY_COLUMNS)
    store.change(lambda tables: {
        "houses": store.merged(tables, "houses", versions, ["house_id", "updated_at"], [])})
    return store.read("houses", versions.schema)


def point_in_time_training_set(spark: SparkSession, folder: str, start: str = TRAIN_START,
                               end: str = TRAIN_END, workspace: str | None = None) -> DataFrame:
    """The training set with each sale's house features as known when the sale was recorded.

    The features come from the stored history of a ``workspace``, or of a new one.
    """
    ws = open_workspace(spark, "point_in_time_training_set", workspace)
    return point_in_time_rows(Feeds(spark, folder), start, end, ws).drop("sale_date", "recorded_at")


def point_in_time_rows(feeds: Feeds, start: str, end: str, ws: Workspace) -> DataFrame:
    """The rows of :func:`point_in_time_training_set` with the sale's date and arrival beside them."""
    history = stored_house_history(feeds.spark, ws, feeds.houses)
    sales = valid_current_sales(feeds.house_sales).where(
        F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
            "sale_id", "house_id", "sale_date", "recorded_at", "price")
    return asof_join(sales, history, ["house_id"], "recorded_at", "updated_at", HOUSE_FEATURES).select(
        "sale_id", *HOUSE_FEATURES, F.month("sale_date").cast("bigint").alias("month"),
        F.dayofyear("sale_date").cast("bigint").alias("day_of_year"), "price", "sale_date", "recorded_at")


def feature_table_freshness(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Rows, newest source time and lag behind the sales feed of both feature tables.

    Tables that the ``workspace`` holds are measured as they stand; others are published
    first. The lag is in whole seconds, rounded down, and NULL for the calendar, whose source
    carries no times.
    """
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "feature_table_freshness", workspace)
    house_table, date_table = f"{ws.features}.{HOUSE_FEATURE_TABLE}", f"{ws.features}.{DATE_FEATURE_TABLE}"
    if not is_stored_below(spark, house_table, ws.root):
        publish_house_feature_table(spark, ws, feeds.houses)
    if not is_stored_below(spark, date_table, ws.root):
        publish_date_feature_table(spark, ws, feeds.vacations)
    fed = feeds.house_sales.agg(F.max("recorded_at")).scalar()
    sizes = [spark.table(table).agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("feature_table"), "rows",
        F.lit(table_properties(spark, table).get(NEWEST_SOURCE_PROP)).cast("timestamp").alias("newest_source_at"))
        for name, table in ((HOUSE_FEATURE_TABLE, house_table), (DATE_FEATURE_TABLE, date_table))]
    lag = F.unix_micros(fed) - F.unix_micros("newest_source_at")
    return sizes[0].unionByName(sizes[1]).withColumn(
        "lag_seconds", F.floor(lag / 1_000_000).cast("bigint"))


POINT_IN_TIME_TRAINING_SET_SQL = "WITH " + ref.CURRENT_SALES + """,
known AS (SELECT s.sale_id, h.* FROM current_sales s JOIN houses h
          ON h.house_id = s.house_id AND h.updated_at <= s.recorded_at
          QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY h.updated_at DESC) = 1)
SELECT s.sale_id, k.med_inc, k.ave_rooms, k.ave_bedrms, k.population, k.ave_occup,
       CAST(month(s.sale_date) AS BIGINT) AS month,
       CAST(dayofyear(s.sale_date) AS BIGINT) AS day_of_year, s.price
FROM current_sales s LEFT JOIN known k USING (sale_id)
WHERE s.house_id IS NOT NULL AND s.price > 0 AND CAST(s.price AS VARCHAR) NOT IN ('nan', '-nan')
      AND s.sale_date BETWEEN DATE '2021-01-06' AND DATE '2021-06-30'"""

FEATURE_TABLE_FRESHNESS_SQL = """
WITH fed AS (SELECT max(recorded_at) AS at FROM house_sales),
newest AS (SELECT max(updated_at) AS at, count(DISTINCT house_id) AS n FROM houses)
SELECT 'house_features' AS feature_table, n AS rows, newest.at AS newest_source_at,
       CAST(floor((epoch_us(fed.at) - epoch_us(newest.at)) / 1000000) AS BIGINT) AS lag_seconds
FROM newest, fed
UNION ALL SELECT 'date_features', 365, NULL, NULL"""

_PRESENT = "CAST({0} AS VARCHAR) NOT IN ('nan', '-nan')"

FILL_MISSING_HOUSE_FEATURES_SQL = "WITH " + ref.CURRENT_HOUSES + ",\nknown AS (SELECT house_id, " + ", ".join(
    f"arg_max({m}, updated_at) FILTER (WHERE {_PRESENT.format(m)}) AS {m}" for m in HOUSE_FEATURES) + """
  FROM houses GROUP BY house_id),
middle AS (SELECT """ + ", ".join(
    f"median({m}) FILTER (WHERE {_PRESENT.format(m)}) AS {m}" for m in HOUSE_FEATURES) + """ FROM current_houses),
measures AS (SELECT house_id, """ + ", ".join(
    f"CASE WHEN {_PRESENT.format(m)} THEN {m} END AS {m}" for m in HOUSE_FEATURES) + """ FROM current_houses)
SELECT h.house_id, """ + ", ".join(f"coalesce(h.{m}, k.{m}, m.{m}) AS {m}" for m in HOUSE_FEATURES) + ",\n" + " + ".join(
    f"CAST(h.{m} IS NULL AND k.{m} IS NOT NULL AS BIGINT)" for m in HOUSE_FEATURES) + " AS from_history,\n" + " + ".join(
    f"CAST(k.{m} IS NULL AND m.{m} IS NOT NULL AS BIGINT)" for m in HOUSE_FEATURES) + """ AS from_median
FROM measures h JOIN known k USING (house_id) CROSS JOIN middle m"""

TRAINING_SET_SQL = "WITH " + ref.TRAINING_ROWS + "\nSELECT * FROM training_rows"

SCORING_SET_SQL = "WITH " + ref.CURRENT_SALES + ",\n" + ref.CURRENT_HOUSES + """
SELECT s.sale_id, s.house_id, s.sale_date, h.med_inc, h.ave_rooms, h.ave_bedrms, h.population,
       h.ave_occup, CAST(month(s.sale_date) AS BIGINT) AS month,
       CAST(dayofyear(s.sale_date) AS BIGINT) AS day_of_year, s.price
FROM current_sales s LEFT JOIN current_houses h USING (house_id)
WHERE s.house_id IS NOT NULL AND s.sale_date BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'"""

HOUSE_FEATURES_SQL = "WITH " + ref.CURRENT_HOUSES + f"""
SELECT house_id, med_inc, {ref.AGE_BAND} AS house_age, ave_rooms, ave_bedrms, population,
       ave_occup, {ref.LOCATION} AS location
FROM current_houses"""

DATE_FEATURES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS cal_date
              FROM range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 DAY) t(d)),
flags AS (SELECT vacation_date, bool_or(coalesce(is_vacation, false)) AS f
          FROM vacations GROUP BY vacation_date)
SELECT cal_date, CAST(year(cal_date) AS BIGINT) AS year, CAST(month(cal_date) AS BIGINT) AS month,
       CAST(day(cal_date) AS BIGINT) AS day, CAST(isodow(cal_date) - 1 AS BIGINT) AS day_of_week,
       CAST(dayofyear(cal_date) AS BIGINT) AS day_of_year, coalesce(f, false) AS is_vacation
FROM days LEFT JOIN flags ON vacation_date = cal_date"""

"""Streaming jobs over the feeds.

The feeds are read with Structured Streaming's file source (new Parquet files in a
folder are new rows). What a stream has taken in is kept in tables that each micro-batch
changes in part: it reads and writes only the files that hold its own keys. All changes of
a batch appear at once together with its number, so a job may stop at any point and lose
or repeat nothing. Rows per hour use Spark's own stateful streaming aggregation.

Each job takes the folder that holds its state. Called again with the same folder, it
goes on where it stopped; without one, it starts from the beginning in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.dates import in_year
from hearth.ml.predict import predict_column
from hearth.ml.registry import load_model
from hearth.operators.latest import latest_per_key
from hearth.operators.skew import split_left_join
from hearth.plans.housing import (
    HOUSE_FEATURES, MODEL_NAME, SALE_YEAR, Feeds, current_houses, date_feature_rows,
    house_feature_rows, valid_sale)
from hearth.plans.ingest import CLEAN_SALES_COLUMNS, rejection_reason
from hearth.plans.reports import invalid_row
from hearth.session import new_run_folder
from hearth.sources.feeds import SCHEMAS
from hearth.sources.snapshots import file_system, newest_snapshot, write_snapshot
from hearth.sources.store import TableStore

_US_PER_DAY = 86_400 * 1_000_000


def feed_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of feed ``name`` under ``folder`` as an unbounded table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files, where = file_system(spark, path)
    if files.isFile(where):  # the source reads folders, so pick the file out of its own
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        batch: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    writer.trigger(availableNow=True).start().awaitTermination()


# -- sales ingest -------------------------------------------------------------------------

def sales_state_rows(rows: DataFrame, year: int = SALE_YEAR) -> DataFrame:
    """Feed rows reduced to the columns the clean table needs, with a rejection reason."""
    return rows.select("sale_id", "house_id", "sale_date", "price", "recorded_at",
                       F.lower(F.trim("channel")).alias("channel"),
                       rejection_reason(year).alias("reason"))


STATE_SCHEMA = T.StructType([
    *[SCHEMAS["house_sales"][c] for c in ("sale_id", "house_id", "sale_date", "price", "recorded_at", "channel")],
    T.StructField("reason", T.StringType())])


class SalesIngest:
    """Takes sales in batch by batch; the newest row of a sale is in the clean table or in quarantine."""

    def __init__(self, spark: SparkSession, root: str, year: int = SALE_YEAR):
        self.root, self.year = root.rstrip("/"), year
        self.store = TableStore(spark, f"{self.root}/tables")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = sales_state_rows(batch, self.year)
        self.store.change(lambda tables: {
            "sales": self.store.merged(tables, "sales", rows, ["sale_id"], "recorded_at")}, batch_id)

    def clean(self) -> DataFrame:
        return self.store.read("sales", STATE_SCHEMA).where("reason is null").select(*CLEAN_SALES_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.store.read("sales", STATE_SCHEMA).where("reason is not null").select(
            "sale_id", "recorded_at", "reason")


def stream_ingest_sales(spark: SparkSession, folder: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean sales table maintained from the sales feed read as a stream."""
    Feeds(spark, folder)
    ingest = SalesIngest(spark, state or new_run_folder(spark, "stream_ingest_sales"))
    run_until_caught_up(feed_stream(spark, folder, "house_sales", max_files_per_trigger),
                        f"{ingest.root}/_checkpoint", ingest.apply)
    return ingest.clean()


# -- house features -----------------------------------------------------------------------

def stream_house_feature_updates(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The house feature table kept current from the house feed read as a stream."""
    Feeds(spark, folder)
    root = state or new_run_folder(spark, "stream_house_feature_updates")
    store = TableStore(spark, f"{root}/tables")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.change(lambda tables: {
            "houses": store.merged(tables, "houses", batch, ["house_id"], "updated_at")}, batch_id)

    run_until_caught_up(feed_stream(spark, folder, "houses"), f"{root}/_checkpoint", apply)
    return house_feature_rows(store.read("houses", SCHEMAS["houses"]))


# -- daily totals with late rows ------------------------------------------------------------

DAILY_COLUMNS = ["sale_date", "sales", "total_price", "late_sales"]


def contribution(prefix: str, sign: int) -> list[Column]:
    """A current sale's contribution to its day, signed (+1 add, -1 retract)."""
    p = F.col(f"{prefix}price")
    ok = (F.col(f"{prefix}house_id").isNotNull() & F.col(f"{prefix}sale_date").isNotNull()
          & p.isNotNull() & ~F.isnan(p) & (p > 0))
    late = (F.unix_micros(f"{prefix}recorded_at")
            - F.unix_micros(F.col(f"{prefix}sale_date").cast("timestamp"))) > F.lit(7 * _US_PER_DAY)
    s = F.lit(sign)
    return [F.col(f"{prefix}sale_date").alias("sale_date"),
            F.when(ok, s).otherwise(0).cast("bigint").alias("sales"),
            F.when(ok, s * p).otherwise(0.0).alias("total_price"),
            F.when(ok & late, s).otherwise(0).cast("bigint").alias("late_sales"),
            ok.alias("_ok")]


SALE_COLUMNS = ["sale_id", "house_id", "sale_date", "price", "recorded_at"]
SALE_SCHEMA = T.StructType([SCHEMAS["house_sales"][c] for c in SALE_COLUMNS])
DAILY_SCHEMA = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("sales", T.LongType()),
                             T.StructField("total_price", T.DoubleType()),
                             T.StructField("late_sales", T.LongType())])


class DailySales:
    """Per-day totals of valid current sales, kept as the changes that each batch brings."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new = latest_per_key(batch.select(*SALE_COLUMNS), ["sale_id"], "recorded_at",
                             SALE_COLUMNS, ties_are_copies=True)

        def work(tables: dict) -> dict:
            old = self.store.nearby(tables, "sales", SALE_SCHEMA, batch, ["sale_id"]).select(
                *[F.col(c).alias(f"o_{c}") for c in SALE_COLUMNS])
            changed = new.join(old, new.sale_id == old.o_sale_id, "left").where(
                F.col("o_sale_id").isNull() | (F.col("recorded_at") > F.col("o_recorded_at"))).persist()
            try:
                plus = changed.select(*contribution("", 1))
                minus = changed.where(F.col("o_sale_id").isNotNull()).select(*contribution("o_", -1))
                days = plus.unionByName(minus).where(F.col("_ok")).groupBy("sale_date").agg(
                    *[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]])
                return {"days": self.store.added(tables, "days", days, ["sale_date"]),
                        "sales": self.store.merged(tables, "sales", changed.select(*SALE_COLUMNS), ["sale_id"],
                                                   "recorded_at")}
            finally:
                changed.unpersist()

        self.store.change(work, batch_id)

    def daily(self) -> DataFrame:
        """The sum of all changes; a day whose last sale was withdrawn has no row."""
        return (self.store.read("days", DAILY_SCHEMA).groupBy("sale_date")
                .agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]]).where(F.col("sales") > 0))


def stream_daily_sales(spark: SparkSession, folder: str, state: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day counts, price totals and late counts of valid current sales, from the stream."""
    Feeds(spark, folder)
    daily = DailySales(spark, state or new_run_folder(spark, "stream_daily_sales"))
    run_until_caught_up(feed_stream(spark, folder, "house_sales", max_files_per_trigger),
                        f"{daily.root}/_checkpoint", daily.apply)
    return daily.daily()


# -- hourly feed volume -------------------------------------------------------------------

def stream_feed_volume_hourly(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Rows, invalid rows and the longest delivery delay per hour of arrival.

    A stateful streaming aggregation over one-hour tumbling windows; every row
    counts, so there is no watermark and the complete result is written each trigger.
    """
    Feeds(spark, folder)
    root = state or new_run_folder(spark, "stream_feed_volume_hourly")
    out = f"{root}/hourly"
    rows = feed_stream(spark, folder, "house_sales")
    delay_days = F.floor((F.unix_micros("recorded_at")
                          - F.unix_micros(F.col("sale_date").cast("timestamp")))
                         / F.lit(_US_PER_DAY)).cast("bigint")
    hourly = rows.groupBy(F.window("recorded_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(invalid_row(), 1).otherwise(0)).alias("invalid"),
        F.max(delay_days).alias("max_delay_days"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select(F.col("window.start").alias("window_start"), "rows",
                                    F.col("invalid").cast("bigint").alias("invalid"), "max_delay_days"), out)

    run_until_caught_up(hourly, f"{root}/_checkpoint", write, output_mode="complete")
    return spark.read.parquet(newest_snapshot(spark, out))


# -- scoring as sales arrive ----------------------------------------------------------------

SCORED_SCHEMA = T.StructType([
    *[SCHEMAS["house_sales"][c] for c in ("sale_id", "recorded_at", "sale_date")],
    T.StructField("scored", T.BooleanType()), T.StructField("predicted_price", T.DoubleType())])


def stream_score_sales(spark: SparkSession, folder: str, stage: str = "Production",
                       name: str = MODEL_NAME, state: str | None = None) -> DataFrame:
    """One prediction per valid current sale of the year, kept current as the feed arrives."""
    feeds = Feeds(spark, folder)
    root = state or new_run_folder(spark, "stream_score_sales")
    store = TableStore(spark, f"{root}/tables")
    _, net = load_model(feeds.model_versions, name, stage)
    # Worked out once for all batches, like a published feature table.
    houses = current_houses(feeds.houses, HOUSE_FEATURES).drop("updated_at").checkpoint()
    dates = date_feature_rows(spark, feeds.vacations).select(
        F.col("cal_date").alias("sale_date"), "month", "day_of_year")
    predicted = predict_column(spark, net)
    hot = feeds.hot_houses()

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = latest_per_key(batch.select(*SALE_COLUMNS), ["sale_id"], "recorded_at",
                             SALE_COLUMNS, ties_are_copies=True)
        keep = valid_sale() & in_year("sale_date", SALE_YEAR)
        # Hot house ids (a parcel with a large share of the feed) join by broadcast.
        scored = (split_left_join(new, houses, ["house_id"], hot)
                  .join(F.broadcast(dates), "sale_date", "left")
                  .select("sale_id", "recorded_at", "sale_date", keep.alias("scored"),
                          F.when(keep, predicted).alias("predicted_price")))
        store.change(lambda tables: {
            "scored": store.merged(tables, "scored", scored, ["sale_id"], "recorded_at")}, batch_id)

    run_until_caught_up(feed_stream(spark, folder, "house_sales"), f"{root}/_checkpoint", apply)
    return (store.read("scored", SCORED_SCHEMA).where(F.coalesce("scored", F.lit(False)))
            .select("sale_id", "sale_date", "predicted_price"))


DAILY_SALES_SQL = """
WITH current_sales AS (
  SELECT * FROM house_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1),
valid AS (SELECT * FROM current_sales WHERE house_id IS NOT NULL AND sale_date IS NOT NULL
          AND price IS NOT NULL AND CAST(price AS VARCHAR) NOT IN ('nan', '-nan') AND price > 0)
SELECT sale_date, count(*) AS sales, sum(price) AS total_price,
       count(*) FILTER (WHERE epoch_us(recorded_at)
                              - epoch_us(sale_date::TIMESTAMP AT TIME ZONE 'UTC')
                              > 7 * 86400000000) AS late_sales
FROM valid GROUP BY sale_date"""

FEED_VOLUME_HOURLY_SQL = """
SELECT date_trunc('hour', recorded_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE house_id IS NULL OR sale_date IS NULL OR price IS NULL
                        OR CAST(price AS VARCHAR) IN ('nan', '-nan') OR price <= 0) AS invalid,
       CAST(floor(max(epoch_us(recorded_at) - epoch_us(sale_date::TIMESTAMP AT TIME ZONE 'UTC'))
                  / 86400000000) AS BIGINT) AS max_delay_days
FROM house_sales GROUP BY 1"""

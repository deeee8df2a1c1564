"""Building blocks shared by the house-price jobs.

The raw feeds are uncleaned: sales are re-sent with a later ``recorded_at``
and repeated identically, houses are delivered in several versions. Every job
starts from the *current* rows (newest per key) and, for sales, the *valid*
ones (house, date and a positive price present).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import calendar_parts, date_spine, in_year
from hearth.functions.labels import age_band, location_label
from hearth.operators.latest import latest_per_key
from hearth.operators.lookup import FeatureLookup, create_scoring_set, create_training_set
from hearth.operators.skew import hot_keys
from hearth.session import configure
from hearth.sources.feeds import read_feed

HOUSE_FEATURES = ("med_inc", "ave_rooms", "ave_bedrms", "population", "ave_occup")
DATE_FEATURES = ("month", "day_of_year")
MODEL_FEATURES = HOUSE_FEATURES + DATE_FEATURES
RAW_FEATURES = ("med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
                "latitude", "longitude")
HOUSE_MEASURES = RAW_FEATURES
SALE_YEAR = 2021
TRAIN_START, TRAIN_END = "2021-01-06", "2021-06-30"
SCORE_START, SCORE_END = "2021-12-01", "2021-12-31"
LABEL = "price"
MODEL_NAME = "house_price"
RAW_MODEL_NAME = "house_price_raw"
# Keys holding more than this share of the sales are joined by broadcast.
HOT_KEY_SHARE = 0.01


@dataclass(frozen=True)
class Feeds:
    """The raw tables of one delivery folder, read lazily with declared schemas."""

    spark: SparkSession
    folder: str
    _read: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self):
        # Every job starts here: pin the session settings the jobs rely on.
        configure(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:  # the schema check reads the footer once per feed
            self._read[name] = read_feed(self.spark, self.folder, name)
        return self._read[name]

    def hot_houses(self) -> DataFrame:
        """House ids with a large share of the sales feed (see :func:`sales_hot_houses`)."""
        return sales_hot_houses(self.house_sales, self.folder)


def valid_sale(price: str = "price") -> Column:
    """House, date and price present, and the price a number above 0."""
    p = F.col(price)
    return (F.col("house_id").isNotNull() & F.col("sale_date").isNotNull() & p.isNotNull()
            & ~F.isnan(p) & (p > F.lit(0.0)))


def current_sales(sales: DataFrame,
                  columns: Sequence[str] = ("house_id", "sale_date", "price", "channel")) -> DataFrame:
    """Per sale_id the row with the greatest recorded_at (copies collapse)."""
    return latest_per_key(sales, ["sale_id"], "recorded_at", list(columns), ties_are_copies=True)


def valid_current_sales(sales: DataFrame, year: int | None = None,
                        columns: Sequence[str] = ("house_id", "sale_date", "price")) -> DataFrame:
    cur = current_sales(sales, columns).where(valid_sale())
    return cur.where(in_year("sale_date", year)) if year is not None else cur


def current_houses(houses: DataFrame, columns: Sequence[str] = HOUSE_MEASURES) -> DataFrame:
    """Per house_id the version with the greatest updated_at."""
    return latest_per_key(houses, ["house_id"], "updated_at", list(columns), ties_are_copies=True)


def house_feature_rows(current: DataFrame) -> DataFrame:
    """The house feature table's rows: age band, location label, five measures."""
    return current.select(
        "house_id", "med_inc", age_band("house_age").alias("house_age"), "ave_rooms",
        "ave_bedrms", "population", "ave_occup", location_label("latitude").alias("location"))


def holiday_flags(vacations: DataFrame) -> DataFrame:
    """One row per listed date: true when some row of that date is flagged true."""
    return (vacations.groupBy("vacation_date")
            .agg(F.bool_or(F.coalesce(F.col("is_vacation"), F.lit(False))).alias("is_vacation")))


def calendar(spark: SparkSession, year: int = SALE_YEAR, name: str = "cal_date") -> DataFrame:
    """Every day of ``year`` with its calendar parts (Monday = 0)."""
    return date_spine(spark, f"{year}-01-01", f"{year}-12-31", name).select(
        name, *calendar_parts(name))


def date_feature_rows(spark: SparkSession, vacations: DataFrame, year: int = SALE_YEAR) -> DataFrame:
    """The calendar feature table: a year of days with a non-null holiday flag."""
    flags = holiday_flags(vacations).withColumnRenamed("vacation_date", "cal_date")
    # The calendar has one row per day of one year: a proven bound for a broadcast.
    return (F.broadcast(calendar(spark, year)).join(flags, "cal_date", "left")
            .withColumn("is_vacation", F.coalesce("is_vacation", F.lit(False))))


_HOT_HOUSES: dict[tuple[str, str], list] = {}


def sales_hot_houses(sales: DataFrame, folder: str | None = None) -> DataFrame:
    """House ids holding more than HOT_KEY_SHARE of the raw sales rows.

    Counted on the raw feed's house_id column alone (one pruned scan with a
    partial aggregate), which bounds the share of every derived sales frame.
    The set only decides which keys are joined by broadcast (any set gives the
    same rows), so it is kept per session and feed folder when ``folder`` is given.
    """
    spark = sales.sparkSession
    memo = (spark.sparkContext.applicationId, folder) if folder else None
    if memo is not None and memo in _HOT_HOUSES:
        return spark.createDataFrame([(k,) for k in _HOT_HOUSES[memo]], "house_id bigint")
    hot = hot_keys(sales.select("house_id"), ["house_id"], HOT_KEY_SHARE)
    if memo is not None:
        _HOT_HOUSES[memo] = [r.house_id for r in hot.collect()]
    return hot


def feature_lookups(house_table: str | DataFrame, date_table: str | DataFrame,
                    hot: DataFrame | None = None,
                    house_columns: Sequence[str] = HOUSE_FEATURES) -> list[FeatureLookup]:
    return [
        FeatureLookup(house_table, house_columns, ["house_id"], ["house_id"], hot_keys=hot),
        FeatureLookup(date_table, DATE_FEATURES, ["sale_date"], ["cal_date"], broadcast=True),
    ]


def training_rows(sales: DataFrame, house_table: str | DataFrame, date_table: str | DataFrame,
                  start: str = TRAIN_START, end: str = TRAIN_END,
                  hot: DataFrame | None = None,
                  windows: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Valid current sales in [start, end] with five house and two calendar features.

    Columns: sale_id, the seven features, price. One row per such sale.
    ``windows`` replaces [start, end] by a union of closed date ranges.
    """
    ranges = windows or [(start, end)]
    in_range = F.lit(False)
    for lo, hi in ranges:
        in_range = in_range | F.col("sale_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    facts = (valid_current_sales(sales).where(in_range)
             .select("sale_id", "house_id", "sale_date", "price"))
    return create_training_set(facts, feature_lookups(house_table, date_table, hot), LABEL,
                               exclude_columns=["house_id", "sale_date"])


def scoring_rows(sales: DataFrame, house_table: str | DataFrame, date_table: str | DataFrame,
                 start: str = SCORE_START, end: str = SCORE_END, valid_only: bool = True,
                 hot: DataFrame | None = None,
                 house_columns: Sequence[str] = HOUSE_FEATURES) -> DataFrame:
    """Sales in [start, end] with keys kept, the same lookups, and the label when present.

    ``valid_only`` keeps valid sales; otherwise sales with a house and a date,
    whatever their price.
    """
    cur = current_sales(sales, ("house_id", "sale_date", "price"))
    cur = cur.where(valid_sale()) if valid_only else cur.where(
        F.col("house_id").isNotNull() & F.col("sale_date").isNotNull())
    facts = (cur.where(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .select("sale_id", "house_id", "sale_date", "price"))
    return create_scoring_set(facts, feature_lookups(house_table, date_table, hot, house_columns), LABEL)

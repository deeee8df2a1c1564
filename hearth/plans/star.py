"""The star schema: house, calendar and holiday dimensions around the sales facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.hashing import random_day
from hearth.operators.keys import add_surrogate_key
from hearth.operators.latest import latest_per_key
from hearth.operators.skew import split_left_join
from hearth.plans import sql as ref
from hearth.plans.features import open_workspace
from hearth.plans.housing import (
    HOUSE_MEASURES, SALE_YEAR, Feeds, calendar, current_houses,
    valid_current_sales)
from hearth.sources.catalog import Workspace, create_database, save_table

SALE_COLUMNS = ["sale_id", "house_id", "sale_date", "price"]


def write_star_schema(spark: SparkSession, ws: Workspace, feeds: Feeds,
                      year: int = SALE_YEAR) -> dict[str, str]:
    """Write the four star-schema tables (each a full replace); returns their names."""
    for db in (ws.silver, ws.gold):
        create_database(spark, db, ws.path(f"{db}.db"))
    names = {k: f"{ws.silver}.{k}" for k in ("house_data", "dates", "vacations", "house_sales")}
    save_table(current_houses(feeds.houses).select("house_id", *HOUSE_MEASURES),
               names["house_data"], ws.table_path(names["house_data"]))
    save_table(calendar(spark, year), names["dates"], ws.table_path(names["dates"]))
    save_table(feeds.vacations, names["vacations"], ws.table_path(names["vacations"]))
    save_table(valid_current_sales(feeds.house_sales).select(*SALE_COLUMNS),
               names["house_sales"], ws.table_path(names["house_sales"]))
    return names


def build_star_schema(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Build the star schema from the raw feeds and return the written sales fact table."""
    ws = open_workspace(spark, "build_star_schema")
    names = write_star_schema(spark, ws, Feeds(spark, folder), year)
    return spark.table(names["house_sales"])


BUILD_STAR_SCHEMA_SQL = "WITH " + ref.VALID_SALES + """
SELECT sale_id, house_id, sale_date, price FROM valid_sales"""


def houses_with_sales(houses: DataFrame, sales: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``houses`` left-joined to ``sales`` on house_id, balanced when one house has many sales.

    Matched pairs come from a skew-aware join of sales to houses (hot house ids
    broadcast); houses without a sale are added by an anti-join against the
    distinct sold house ids, which a partial aggregate shrinks before the shuffle.
    """
    sold = split_left_join(sales, houses.withColumn("_h", F.lit(True)), ["house_id"], hot)
    matched = sold.where(F.col("_h")).drop("_h")
    sold_ids = sales.select("house_id").distinct()
    unsold = houses.join(sold_ids, "house_id", "left_anti")
    return matched.unionByName(unsold, allowMissingColumns=True)


def denormalise(houses: DataFrame, sales: DataFrame, dates: DataFrame, vacations: DataFrame,
                hot: DataFrame | None) -> DataFrame:
    """Houses left-joined to sales, calendar and holiday rows (SQL fan-out kept)."""
    pairs = houses_with_sales(houses, sales, hot)
    # The calendar covers one year (at most 366 rows): a bounded broadcast. The
    # holiday rows of that year are bounded the same way per date, but a date may
    # repeat, so they stay an ordinary join.
    out = pairs.join(F.broadcast(dates), pairs.sale_date == dates.cal_date, "left").drop("cal_date")
    v = vacations.select(F.col("vacation_date"), F.col("is_vacation").alias("_v"))
    out = out.join(v, out.sale_date == v.vacation_date, "left")
    return out.withColumn("is_vacation", F.coalesce(F.col("_v"), F.lit(False))).drop(
        "_v", "vacation_date")


def star_join_check(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Every current house with its valid sales, their calendar parts and holiday flag."""
    feeds = Feeds(spark, folder)
    houses = current_houses(feeds.houses).select("house_id", *HOUSE_MEASURES)
    sales = valid_current_sales(feeds.house_sales).select(*SALE_COLUMNS)
    out = denormalise(houses, sales, calendar(spark, year), feeds.vacations,
                      feeds.hot_houses())
    return out.select("house_id", *HOUSE_MEASURES, "sale_id", "sale_date", "year", "month", "day",
                      "day_of_week", "day_of_year", "is_vacation", "price")


STAR_JOIN_CHECK_SQL = "WITH " + ref.VALID_SALES + ",\n" + ref.CURRENT_HOUSES + """
SELECT h.house_id, h.med_inc, h.house_age, h.ave_rooms, h.ave_bedrms, h.population, h.ave_occup,
       h.latitude, h.longitude, s.sale_id, s.sale_date,
       CASE WHEN year(s.sale_date) = 2021 THEN CAST(year(s.sale_date) AS BIGINT) END AS year,
       CASE WHEN year(s.sale_date) = 2021 THEN CAST(month(s.sale_date) AS BIGINT) END AS month,
       CASE WHEN year(s.sale_date) = 2021 THEN CAST(day(s.sale_date) AS BIGINT) END AS day,
       CASE WHEN year(s.sale_date) = 2021 THEN CAST(isodow(s.sale_date) - 1 AS BIGINT) END
         AS day_of_week,
       CASE WHEN year(s.sale_date) = 2021 THEN CAST(dayofyear(s.sale_date) AS BIGINT) END
         AS day_of_year,
       coalesce(v.is_vacation, false) AS is_vacation, s.price
FROM current_houses h LEFT JOIN valid_sales s USING (house_id)
LEFT JOIN vacations v ON v.vacation_date = s.sale_date"""


def split_dimension_fact(flat: DataFrame, key: str, attributes: Sequence[str],
                         fact_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a flat table into an entity dimension (one row per key) and facts sharing the key.

    Fact rows are those with any fact column present; attribute values of a key
    are taken from one row deterministically (they are equal in a proper flat table).
    """
    dim = latest_per_key(flat, [key], list(attributes)[:1], list(attributes))
    present = F.lit(False)
    for c in fact_columns:
        present = present | F.col(c).isNotNull()
    fact = flat.where(present).select(*fact_columns[:1], key, *fact_columns[1:])
    return dim.select(key, *attributes), fact


def split_flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """Split the flat houses-with-sales table into the house dimension and the sales facts.

    Both parts are written; the fact part is returned.
    """
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "split_flat_table")
    houses = current_houses(feeds.houses).select("house_id", *HOUSE_MEASURES)
    sales = valid_current_sales(feeds.house_sales).select(*SALE_COLUMNS)
    flat = houses_with_sales(houses, sales, feeds.hot_houses())
    dim, fact = split_dimension_fact(flat, "house_id", HOUSE_MEASURES,
                                     ["sale_id", "sale_date", "price"])
    dim_name, fact_name = f"{ws.silver}.house_dimension", f"{ws.silver}.sales_facts"
    save_table(dim, dim_name, ws.table_path(dim_name))
    save_table(fact, fact_name, ws.table_path(fact_name))
    return spark.table(fact_name)


def assign_random_sale_dates(spark: SparkSession, folder: str, start: str = "2021-01-01",
                             end: str = "2021-12-31", seed: int = 42) -> DataFrame:
    """A seeded uniform date in [start, end) for each current house."""
    houses = current_houses(Feeds(spark, folder).houses, [])
    return houses.select("house_id", random_day(start, end, seed, "sale_date", "house_id")
                         .alias("sale_date"))


def add_house_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 0-based key over current houses in house_id order."""
    houses = current_houses(Feeds(spark, folder).houses, []).select("house_id")
    return add_surrogate_key(houses, "row_key", ["house_id"]).select("house_id", "row_key")


ADD_HOUSE_SURROGATE_KEY_SQL = """
SELECT house_id, CAST(row_number() OVER (ORDER BY house_id) - 1 AS BIGINT) AS row_key
FROM (SELECT DISTINCT house_id FROM houses)"""



def flag_random_dates(spark: SparkSession, start: str, end: str, n: int, flag: str = "is_vacation",
                      seed: int = 42, name: str = "vacation_date") -> DataFrame:
    """``n`` dates drawn uniformly with replacement from [start, end), each with a true flag."""
    return spark.range(n).select(random_day(start, end, seed, "flag_dates", "id").alias(name),
                                 F.lit(True).alias(flag))

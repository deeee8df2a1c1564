"""Ingest of the sales and house feeds into clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import in_year
from hearth.plans import sql as ref
from hearth.plans.features import open_workspace
from hearth.plans.housing import SALE_YEAR, Feeds, current_sales
from hearth.sources.catalog import Workspace, save_table
from hearth.sources.feeds import SCHEMAS
from hearth.sources.store import TableStore

CLEAN_SALES_COLUMNS = ["sale_id", "house_id", "sale_date", "price", "recorded_at", "channel"]
HOUSE_COLUMNS = [f.name for f in SCHEMAS["houses"].fields]


def rejection_reason(year: int = SALE_YEAR) -> Column:
    """The first rule a current sale breaks, or NULL when it is accepted."""
    p = F.col("price")
    return (F.when(F.col("house_id").isNull(), F.lit("missing_house"))
            .when(F.col("sale_date").isNull(), F.lit("missing_date"))
            .when(~in_year("sale_date", year), F.lit("date_out_of_range"))
            .when(p.isNull() | F.isnan(p), F.lit("missing_price"))
            .when(p <= F.lit(0.0), F.lit("bad_price")))


def classified_sales(sales: DataFrame, year: int = SALE_YEAR) -> DataFrame:
    """Current sales with the channel normalised and a rejection reason (NULL = accepted)."""
    cur = current_sales(sales, ("house_id", "sale_date", "price", "channel"))
    return cur.select("sale_id", "house_id", "sale_date", "price", "recorded_at",
                      F.lower(F.trim("channel")).alias("channel"),
                      rejection_reason(year).alias("reason"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CLEAN_SALES_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("sale_id", "recorded_at", "reason")


def write_clean_sales(spark: SparkSession, ws: Workspace, sales: DataFrame,
                      year: int = SALE_YEAR) -> tuple[str, str]:
    """Write accepted sales to the fact table and rejected ones to quarantine (full replace)."""
    fact, quarantine = f"{ws.silver}.house_sales_clean", f"{ws.silver}.sales_quarantine"
    classified = classified_sales(sales, year).persist()
    try:
        save_table(rejected(classified), quarantine, ws.table_path(quarantine))
        save_table(accepted(classified), fact, ws.table_path(fact))
    finally:
        classified.unpersist()
    return fact, quarantine


def ingest_sales_feed(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Read the sales feed with its declared schema, resolve resubmissions, validate, write."""
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "ingest_sales_feed")
    fact, _ = write_clean_sales(spark, ws, feeds.house_sales, year)
    return spark.table(fact)


INGEST_SALES_FEED_SQL = "WITH " + ref.CURRENT_SALES + f"""
SELECT sale_id, house_id, sale_date, price, recorded_at, lower(trim(channel)) AS channel
FROM current_sales
WHERE house_id IS NOT NULL AND sale_date IS NOT NULL AND price IS NOT NULL AND NOT (CAST(price AS VARCHAR) IN ('nan', '-nan'))
  AND price > 0 AND {ref.IN_2021}"""


def quarantine_sales_rows(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Every current sale the ingest rejects, with the first rule it breaks."""
    return rejected(classified_sales(Feeds(spark, folder).house_sales, year))


QUARANTINE_SALES_ROWS_SQL = "WITH " + ref.CURRENT_SALES + f"""
SELECT sale_id, recorded_at,
       CASE WHEN house_id IS NULL THEN 'missing_house' WHEN sale_date IS NULL THEN 'missing_date'
            WHEN NOT ({ref.IN_2021}) THEN 'date_out_of_range'
            WHEN price IS NULL OR (CAST(price AS VARCHAR) IN ('nan', '-nan')) THEN 'missing_price'
            WHEN price <= 0 THEN 'bad_price' END AS reason
FROM current_sales
WHERE house_id IS NULL OR sale_date IS NULL OR NOT ({ref.IN_2021}) OR price IS NULL
   OR (CAST(price AS VARCHAR) IN ('nan', '-nan')) OR price <= 0"""


def upsert_house_versions(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Merge the house feed into the house dimension: newest version per house wins.

    With a ``workspace``, its stored dimension is updated; otherwise a new one begins. Only the
    files that hold a delivered house are written anew.
    """
    feeds = Feeds(spark, folder)
    store = TableStore(spark, open_workspace(spark, "upsert_house_versions", workspace).path("dimensions"))
    store.change(lambda tables: {
        "houses": store.merged(tables, "houses", feeds.houses.select(*HOUSE_COLUMNS), ["house_id"], "updated_at")})
    return store.read("houses", SCHEMAS["houses"])


UPSERT_HOUSE_VERSIONS_SQL = "WITH " + ref.CURRENT_HOUSES + "\nSELECT * FROM current_houses"

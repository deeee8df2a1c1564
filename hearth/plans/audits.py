"""Whether a logged training run could be repeated on today's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.asof import asof_join
from hearth.operators.sequence import with_next
from hearth.plans import sql as ref
from hearth.plans.housing import TRAIN_END, TRAIN_START, Feeds, current_sales, valid_sale

SALE = ["house_id", "sale_date", "price"]


def training_changes(sales: DataFrame, starts: DataFrame) -> DataFrame:
    """Numbers of valid sales that appear and disappear between the run starts, by date.

    Each version of a sale counts from its arrival until the next one's. Columns: day (the
    version's date), today (the sale's present date, NULL if it is no longer valid), corrected
    (whether it differs from the present version), since (the last run start before the
    change, NULL before the first) and n, which is negative for versions that were replaced.
    """
    versions = with_next(sales.select("sale_id", "recorded_at", *SALE).distinct(), ["sale_id"], ["recorded_at"],
                         ["recorded_at"]).where(valid_sale())
    today = current_sales(sales, SALE).select(
        "sale_id", F.when(valid_sale(), F.col("sale_date")).alias("today"), F.struct(*SALE).alias("_now"))
    changes = versions.join(today, "sale_id").select(
        F.col("sale_date").alias("day"), "today", (~F.struct(*SALE).eqNullSafe(F.col("_now"))).alias("corrected"),
        F.inline(F.array(F.struct(F.col("recorded_at").alias("at"), F.lit(1).alias("n")),
                         F.struct(F.col("next_recorded_at").alias("at"), F.lit(-1).alias("n"))))).where("at IS NOT NULL")
    # A run sees what arrived up to its start, so a change at that very time belongs before it.
    earlier = changes.withColumn("at", F.col("at") - F.expr("INTERVAL 1 MICROSECOND"))
    slotted = asof_join(earlier, starts, [], "at", "started_at", ["started_at"])
    return slotted.groupBy("day", "today", "corrected", F.col("started_at").alias("since")).agg(F.sum("n").alias("n"))


def audit_run_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: its training sales when it started, and those added and corrected since.

    The sales are counted once for all runs: first by date and time between run starts, then
    by training window, and last summed up over time.
    """
    feeds = Feeds(spark, folder)
    window = [F.coalesce(F.col("params")[name].try_cast("date"), F.lit(default).cast("date")).alias(side)
              for name, default, side in (("train_start", TRAIN_START, "first"), ("train_end", TRAIN_END, "last"))]
    runs = feeds.runs.select("run_id", "started_at", *window)
    changes = training_changes(feeds.house_sales, runs.select("started_at").distinct()).checkpoint(eager=True)
    oldest, newest = changes.agg(F.min("day"), F.max("day")).first()
    spans = runs.select("first", "last", F.greatest("first", F.lit(oldest)).alias("_from"),
                        F.least("last", F.lit(newest)).alias("_to")).distinct().where("_from <= _to")
    days = spans.select("first", "last", F.explode(F.sequence("_from", "_to")).alias("day"))
    still = F.col("today").between(F.col("first"), F.col("last"))
    seen = changes.join(days, "day").groupBy("first", "last", "since").agg(
        F.sum("n").alias("rows"), F.sum(F.when(still, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("corrected"), F.col("n")).otherwise(0)).alias("corrected"))
    # Runs stand before the changes that follow their start. A window holds two rows per run at most.
    order = Window.partitionBy("first", "last").orderBy(F.col("at").asc_nulls_first(), F.col("run_id").isNull())
    counted = runs.withColumnRenamed("started_at", "at").unionByName(
        seen.withColumnRenamed("since", "at"), allowMissingColumns=True).select(
            "run_id", "first", "last", *[F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                                    F.lit(0)).alias(c) for c in ("rows", "kept", "corrected")])
    present = current_sales(feeds.house_sales, SALE).where(valid_sale()).groupBy(
        F.col("sale_date").alias("day")).agg(F.count("*").alias("n"))
    totals = present.join(days, "day").groupBy("first", "last").agg(F.sum("n").alias("present"))
    return counted.where("run_id IS NOT NULL").join(totals, ["first", "last"], "left").select(
        "run_id", F.col("rows").alias("training_rows"),
        (F.coalesce("present", F.lit(0)) - F.col("kept")).alias("added_since"),
        F.col("corrected").alias("corrected_since"))


_VALID = "{0}.house_id IS NOT NULL AND {0}.price > 0 AND CAST({0}.price AS VARCHAR) NOT IN ('nan', '-nan') " \
         "AND {0}.sale_date BETWEEN r.first AND r.last"

AUDIT_RUN_TRAINING_DATA_SQL = "WITH " + ref.CURRENT_SALES + f""",
r AS (SELECT run_id, started_at,
             coalesce(TRY_CAST(params['train_start'] AS DATE), DATE '{TRAIN_START}') AS first,
             coalesce(TRY_CAST(params['train_end'] AS DATE), DATE '{TRAIN_END}') AS last FROM runs),
known AS (SELECT r.run_id, s.sale_id, arg_max(s, recorded_at) AS v
          FROM r JOIN house_sales s ON s.recorded_at <= r.started_at GROUP BY ALL),
compared AS (
  SELECT r.run_id, v IS NOT NULL AND coalesce({_VALID.format('v')}, false) AS trained,
         coalesce({_VALID.format('c')}, false) AS present,
         v.house_id IS DISTINCT FROM c.house_id OR v.sale_date IS DISTINCT FROM c.sale_date
           OR v.price IS DISTINCT FROM c.price AS differs
  FROM r CROSS JOIN current_sales c LEFT JOIN known k ON k.run_id = r.run_id AND k.sale_id = c.sale_id)
SELECT run_id, count(*) FILTER (WHERE trained) AS training_rows,
       count(*) FILTER (WHERE present AND NOT trained) AS added_since,
       count(*) FILTER (WHERE trained AND differs) AS corrected_since
FROM compared GROUP BY run_id"""

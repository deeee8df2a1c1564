"""Reports over the sales and house feeds: prices, volumes, quality of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.dates import date_spine_between, in_year
from hearth.functions.labels import age_band, location_label
from hearth.operators.latest import latest_per_key
from hearth.operators.sequence import with_next
from hearth.operators.skew import split_left_join
from hearth.plans import sql as ref
from hearth.plans.features import feature_frames
from hearth.plans.housing import (
    HOUSE_FEATURES, MODEL_FEATURES, SALE_YEAR, SCORE_END, SCORE_START, TRAIN_END, TRAIN_START,
    Feeds, calendar, current_houses, current_sales, holiday_flags, training_rows,
    valid_current_sales, valid_sale)

_US_PER_DAY = 86_400 * 1_000_000


def with_house(sales: DataFrame, houses: DataFrame, hot: DataFrame | None,
               inner: bool = False) -> DataFrame:
    """Attach current-house columns to sales; ``inner`` drops sales without a house.

    Hot house ids go through a broadcast so one parcel's sales do not land in one task.
    """
    right = houses.withColumn("_has_house", F.lit(True))
    out = split_left_join(sales, right, ["house_id"], hot)
    if inner:
        out = out.where(F.col("_has_house"))
    return out.withColumn("_has_house", F.coalesce("_has_house", F.lit(False)))


def price_by_band_and_location(spark: SparkSession, folder: str) -> DataFrame:
    """Sale count and price statistics per age band and location of the sold house."""
    feeds = Feeds(spark, folder)
    houses = current_houses(feeds.houses, ["house_age", "latitude"]).select(
        "house_id", age_band("house_age").alias("house_age"),
        location_label("latitude").alias("location"))
    sales = valid_current_sales(feeds.house_sales)
    joined = with_house(sales, houses, feeds.hot_houses(), inner=True)
    return joined.groupBy("house_age", "location").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


PRICE_BY_BAND_AND_LOCATION_SQL = "WITH " + ref.VALID_SALES + ",\n" + ref.CURRENT_HOUSES + f"""
SELECT {ref.AGE_BAND} AS house_age, {ref.LOCATION} AS location, count(*) AS sales,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM valid_sales JOIN current_houses USING (house_id)
GROUP BY ALL"""


def monthly_sales_summary(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Per month of ``year``: sales, distinct houses and price statistics of valid sales."""
    sales = valid_current_sales(Feeds(spark, folder).house_sales, year)
    return (sales.groupBy(F.month("sale_date").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("house_id").alias("houses"),
        F.avg("price").alias("avg_price"), F.stddev_pop("price").alias("stddev_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price")))


MONTHLY_SALES_SUMMARY_SQL = "WITH " + ref.VALID_SALES + f"""
SELECT CAST(month(sale_date) AS BIGINT) AS month, count(*) AS sales,
       count(DISTINCT house_id) AS houses, avg(price) AS avg_price,
       stddev_pop(price) AS stddev_price, min(price) AS min_price, max(price) AS max_price
FROM valid_sales WHERE {ref.IN_2021} GROUP BY 1"""


def _profile_row(df: DataFrame, columns, rows: Column | None = None) -> DataFrame:
    """Per column: rows, nulls, NaNs and statistics of the remaining values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c)
        keep = F.when(x.isNotNull() & ~F.isnan(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"nl{i}"), F.count_if(F.isnan(x)).alias(f"nn{i}"),
                 F.avg(keep).alias(f"m{i}"), F.stddev_pop(keep).alias(f"s{i}"),
                 F.min(keep).alias(f"lo{i}"), F.max(keep).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col("_rows").alias("rows"),
                        F.col(f"nl{i}").cast("bigint").alias("nulls"),
                        F.col(f"nn{i}").cast("bigint").alias("nans"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return row.select(F.inline(F.array(*entries)))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and statistics of each numeric house feature (one pass)."""
    house_rows, _ = feature_frames(spark, Feeds(spark, folder))
    return _profile_row(house_rows, HOUSE_FEATURES)


FEATURE_PROFILE_SQL = "WITH " + ref.CURRENT_HOUSES + ",\n" + """
long AS (
  SELECT 'med_inc' AS feature, med_inc AS v FROM current_houses UNION ALL
  SELECT 'ave_rooms', ave_rooms FROM current_houses UNION ALL
  SELECT 'ave_bedrms', ave_bedrms FROM current_houses UNION ALL
  SELECT 'population', population FROM current_houses UNION ALL
  SELECT 'ave_occup', ave_occup FROM current_houses)
SELECT feature, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE (CAST(v AS VARCHAR) IN ('nan', '-nan'))) AS nans,
       avg(v) FILTER (WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))) AS mean,
       stddev_pop(v) FILTER (WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))) AS stddev,
       min(v) FILTER (WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))) AS min, max(v) FILTER (WHERE NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))) AS max
FROM long GROUP BY feature"""


def feature_drift_train_vs_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of each model feature in the training and scoring windows, and the shift."""
    feeds = Feeds(spark, folder)
    house_rows, date_rows = feature_frames(spark, feeds)
    # One pass over both windows: training rows of both date ranges, tagged by window.
    rows = training_rows(feeds.house_sales, house_rows, date_rows, TRAIN_START, SCORE_END,
                         feeds.hot_houses(),
                         windows=[(TRAIN_START, TRAIN_END), (SCORE_START, SCORE_END)])
    in_train = F.col("day_of_year") <= F.dayofyear(F.lit(TRAIN_END).cast("date"))
    in_score = F.col("day_of_year") >= F.dayofyear(F.lit(SCORE_START).cast("date"))
    aggs = []
    for i, c in enumerate(MODEL_FEATURES):
        x = F.col(c).cast("double")
        ok = x.isNotNull() & ~F.isnan(x)
        aggs += [F.avg(F.when(in_train & ok, x)).alias(f"tm{i}"),
                 F.stddev_pop(F.when(in_train & ok, x)).alias(f"ts{i}"),
                 F.avg(F.when(in_score & ok, x)).alias(f"sm{i}"),
                 F.stddev_pop(F.when(in_score & ok, x)).alias(f"ss{i}")]
    row = rows.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"tm{i}").alias("train_mean"),
                        F.col(f"ts{i}").alias("train_std"), F.col(f"sm{i}").alias("score_mean"),
                        F.col(f"ss{i}").alias("score_std"),
                        F.when(F.col(f"ts{i}") != 0,
                               (F.col(f"sm{i}") - F.col(f"tm{i}")) / F.col(f"ts{i}")).alias("shift"))
               for i, c in enumerate(MODEL_FEATURES)]
    return row.select(F.inline(F.array(*entries)))


def missing_feature_lookups(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Valid sales of ``year`` per month and lookup outcome: no_house, null_feature, complete."""
    feeds = Feeds(spark, folder)
    houses = current_houses(feeds.houses, HOUSE_FEATURES)
    incomplete = F.lit(False)
    for c in HOUSE_FEATURES:
        incomplete = incomplete | F.col(c).isNull() | F.isnan(c)
    joined = with_house(valid_current_sales(feeds.house_sales, year), houses,
                        feeds.hot_houses())
    cause = (F.when(~F.col("_has_house"), F.lit("no_house"))
             .when(incomplete, F.lit("null_feature")).otherwise(F.lit("complete")))
    return joined.groupBy(F.month("sale_date").cast("bigint").alias("month"),
                          cause.alias("cause")).agg(F.count(F.lit(1)).alias("sales"))


MISSING_FEATURE_LOOKUPS_SQL = "WITH " + ref.VALID_SALES + ",\n" + ref.CURRENT_HOUSES + f"""
SELECT CAST(month(s.sale_date) AS BIGINT) AS month,
       CASE WHEN h.house_id IS NULL THEN 'no_house'
            WHEN h.med_inc IS NULL OR (CAST(h.med_inc AS VARCHAR) IN ('nan', '-nan')) OR h.ave_rooms IS NULL OR (CAST(h.ave_rooms AS VARCHAR) IN ('nan', '-nan'))
              OR h.ave_bedrms IS NULL OR (CAST(h.ave_bedrms AS VARCHAR) IN ('nan', '-nan')) OR h.population IS NULL
              OR (CAST(h.population AS VARCHAR) IN ('nan', '-nan')) OR h.ave_occup IS NULL OR (CAST(h.ave_occup AS VARCHAR) IN ('nan', '-nan'))
            THEN 'null_feature' ELSE 'complete' END AS cause,
       count(*) AS sales
FROM valid_sales s LEFT JOIN current_houses h USING (house_id)
WHERE {ref.IN_2021.replace('sale_date', 's.sale_date')} GROUP BY ALL"""


def top_selling_houses(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` houses by valid sales, with their share of all valid sales."""
    sales = valid_current_sales(Feeds(spark, folder).house_sales)
    counts = sales.groupBy("house_id").agg(F.count(F.lit(1)).alias("sales"))
    total = counts.agg(F.sum("sales")).scalar()
    best = counts.orderBy(F.col("sales").desc(), F.col("house_id").asc()).limit(top)
    w = Window.orderBy(F.col("sales").desc(), F.col("house_id").asc())
    return best.select(F.row_number().over(w).cast("bigint").alias("rank"), "house_id", "sales",
                       (F.col("sales") / total).alias("share"))


TOP_SELLING_HOUSES_SQL = "WITH " + ref.VALID_SALES + """,
counts AS (SELECT house_id, count(*) AS sales FROM valid_sales GROUP BY house_id)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, house_id) AS BIGINT) AS rank, house_id, sales,
       sales / (SELECT sum(sales) FROM counts) AS share
FROM counts ORDER BY sales DESC, house_id LIMIT 20"""


def repeat_sale_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """First and last valid sale of houses sold at least twice, and the relative price change."""
    sales = current_sales(Feeds(spark, folder).house_sales,
                          ("house_id", "sale_date", "price")).where(valid_sale())
    order = F.struct("sale_date", "recorded_at", "sale_id", "price")
    per_house = sales.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("sales"), F.min(order).alias("f"), F.max(order).alias("l"))
    return per_house.where(F.col("sales") >= 2).select(
        "house_id", "sales", F.col("f.sale_date").alias("first_date"),
        F.col("l.sale_date").alias("last_date"), F.col("f.price").alias("first_price"),
        F.col("l.price").alias("last_price"),
        (F.col("l.price") / F.col("f.price") - 1).alias("change"))


REPEAT_SALE_PRICE_CHANGE_SQL = "WITH " + ref.VALID_SALES + """
SELECT house_id, count(*) AS sales,
       arg_min(sale_date, (sale_date, recorded_at, sale_id)) AS first_date,
       arg_max(sale_date, (sale_date, recorded_at, sale_id)) AS last_date,
       arg_min(price, (sale_date, recorded_at, sale_id)) AS first_price,
       arg_max(price, (sale_date, recorded_at, sale_id)) AS last_price,
       arg_max(price, (sale_date, recorded_at, sale_id))
         / arg_min(price, (sale_date, recorded_at, sale_id)) - 1 AS change
FROM valid_sales GROUP BY house_id HAVING count(*) >= 2"""


def normalized_channel(col: str = "channel") -> Column:
    return F.lower(F.trim(F.col(col)))


def invalid_row() -> Column:
    p = F.col("price")
    return (F.col("house_id").isNull() | F.col("sale_date").isNull() | p.isNull() | F.isnan(p)
            | (p <= F.lit(0.0)))


def channel_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised channel: rows, exact repeats, superseded resubmissions and invalid rows."""
    sales = Feeds(spark, folder).house_sales
    channel = normalized_channel().alias("channel")
    all_rows = sales.groupBy(channel).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(invalid_row()).alias("invalid"))
    # Rows equal in (sale_id, recorded_at) are copies of one delivered row, so the
    # distinct rows are those pairs: the shuffle carries two keys and the channel,
    # never the free-text remarks. The newest time per sale is a partial aggregate.
    distinct = sales.groupBy("sale_id", "recorded_at").agg(F.max("channel").alias("channel"))
    newest = distinct.groupBy("sale_id").agg(F.max("recorded_at").alias("_newest"))
    flagged = distinct.join(newest, "sale_id")
    per_distinct = flagged.groupBy(channel).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("recorded_at") < F.col("_newest")).alias("resubmissions"))
    return all_rows.join(per_distinct, "channel").select(
        "channel", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats"),
        F.col("resubmissions").cast("bigint").alias("resubmissions"),
        F.col("invalid").cast("bigint").alias("invalid"))


CHANNEL_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM house_sales),
newest AS (SELECT sale_id, max(recorded_at) AS m FROM house_sales GROUP BY sale_id),
a AS (SELECT lower(trim(channel)) AS channel, count(*) AS rows,
             count(*) FILTER (WHERE house_id IS NULL OR sale_date IS NULL OR price IS NULL
                              OR (CAST(price AS VARCHAR) IN ('nan', '-nan')) OR price <= 0) AS invalid
      FROM house_sales GROUP BY 1),
b AS (SELECT lower(trim(channel)) AS channel, count(*) AS n,
             count(*) FILTER (WHERE recorded_at < m) AS resubmissions
      FROM d JOIN newest USING (sale_id) GROUP BY 1)
SELECT channel, rows, rows - n AS repeats, resubmissions, invalid FROM a JOIN b USING (channel)"""


def approx_price_quantiles(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Per month: exact sale count and approximate 10th, 50th and 90th price percentiles."""
    sales = valid_current_sales(Feeds(spark, folder).house_sales, year)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], 10_000)
    return (sales.groupBy(F.month("sale_date").cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
            .select("month", "sales", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_distinct_houses(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Per month: exact sale count and a HyperLogLog++ estimate of distinct houses sold."""
    sales = valid_current_sales(Feeds(spark, folder).house_sales, year)
    return sales.groupBy(F.month("sale_date").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("house_id", 0.01).cast("bigint").alias("houses_estimate"))


def sales_date_spine(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Every day from the first to the last valid sale date of ``year``, with its sale count."""
    sales = valid_current_sales(Feeds(spark, folder).house_sales, year)
    per_day = sales.groupBy(F.col("sale_date").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("sales"))
    bounds = per_day.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    # The spine spans at most one year of days: a bounded broadcast.
    spine = F.broadcast(date_spine_between(spark, bounds, "lo", "hi"))
    return spine.join(per_day, "cal_date", "left").select(
        "cal_date", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))


SALES_DATE_SPINE_SQL = "WITH " + ref.VALID_SALES + f""",
per_day AS (SELECT sale_date AS cal_date, count(*) AS sales FROM valid_sales
            WHERE {ref.IN_2021} GROUP BY 1),
spine AS (SELECT CAST(d AS DATE) AS cal_date
          FROM range((SELECT min(cal_date) FROM per_day),
                     (SELECT max(cal_date) FROM per_day) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT cal_date, coalesce(sales, 0) AS sales FROM spine LEFT JOIN per_day USING (cal_date)"""


def sales_on_holidays(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Per month and holiday flag: valid sales of ``year`` and their average price."""
    feeds = Feeds(spark, folder)
    sales = valid_current_sales(feeds.house_sales, year)
    # Restricted to one year the flags hold at most 366 rows: a bounded broadcast.
    flags = holiday_flags(feeds.vacations.where(in_year("vacation_date", year)))
    joined = sales.join(F.broadcast(flags), sales.sale_date == flags.vacation_date, "left")
    return joined.groupBy(
        F.month("sale_date").cast("bigint").alias("month"),
        F.coalesce(flags.is_vacation, F.lit(False)).alias("is_vacation")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"))


SALES_ON_HOLIDAYS_SQL = "WITH " + ref.VALID_SALES + f""",
flags AS (SELECT vacation_date, bool_or(coalesce(is_vacation, false)) AS f
          FROM vacations GROUP BY 1)
SELECT CAST(month(sale_date) AS BIGINT) AS month, coalesce(f, false) AS is_vacation,
       count(*) AS sales, avg(price) AS avg_price
FROM valid_sales LEFT JOIN flags ON vacation_date = sale_date
WHERE {ref.IN_2021} GROUP BY ALL"""


def houses_by_band_and_location(spark: SparkSession, folder: str) -> DataFrame:
    """Current houses per age band and location, with their average income."""
    houses = current_houses(Feeds(spark, folder).houses, ["med_inc", "house_age", "latitude"])
    return houses.groupBy(age_band("house_age").alias("house_age"),
                          location_label("latitude").alias("location")).agg(
        F.count(F.lit(1)).alias("houses"), F.avg("med_inc").alias("avg_med_inc"))


HOUSES_BY_BAND_AND_LOCATION_SQL = "WITH " + ref.CURRENT_HOUSES + f"""
SELECT {ref.AGE_BAND} AS house_age, {ref.LOCATION} AS location, count(*) AS houses,
       avg(med_inc) AS avg_med_inc
FROM current_houses GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month: rows by delivery delay (recorded_at after the sale day's midnight)."""
    sales = Feeds(spark, folder).house_sales.where(F.col("sale_date").isNotNull())
    delay = F.unix_micros("recorded_at") - F.unix_micros(F.col("sale_date").cast("timestamp"))
    day = F.lit(_US_PER_DAY)
    return sales.groupBy(F.trunc("sale_date", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay <= day * 3).cast("bigint").alias("within_3_days"),
        F.count_if(delay > day * 7).cast("bigint").alias("after_7_days"),
        F.count_if(delay > day * 30).cast("bigint").alias("after_30_days"),
        F.floor(F.max(delay) / day).cast("bigint").alias("max_delay_days"))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT date_trunc('month', sale_date)::DATE AS sale_month,
                  epoch_us(recorded_at) - epoch_us(sale_date::TIMESTAMP AT TIME ZONE 'UTC') AS us
           FROM house_sales WHERE sale_date IS NOT NULL)
SELECT sale_month, count(*) AS rows,
       count(*) FILTER (WHERE us <= 3 * 86400000000) AS within_3_days,
       count(*) FILTER (WHERE us > 7 * 86400000000) AS after_7_days,
       count(*) FILTER (WHERE us > 30 * 86400000000) AS after_30_days,
       CAST(floor(max(us) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1"""


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales delivered more than once: rows, versions, exact repeats and whether the price changed.

    Two levels of partial aggregation: per delivered version (sale_id, recorded_at),
    then per sale. A price change is two versions with different prices, a NULL
    price counting as a value (Spark compares NaN equal to NaN).
    """
    sales = Feeds(spark, folder).house_sales
    per_version = sales.groupBy("sale_id", "recorded_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.count("price").alias("priced"))
    per_sale = per_version.groupBy("sale_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sum(F.when(F.col("priced") > 0, 1).otherwise(0)).alias("priced"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"))
    changed = ((F.col("priced") > 0) & (F.col("priced") < F.col("versions"))) | (
        F.col("lo") != F.col("hi"))
    return per_sale.where(F.col("rows") > 1).select(
        "sale_id", F.col("rows").cast("bigint").alias("rows"), "versions",
        (F.col("rows") - F.col("versions")).cast("bigint").alias("exact_repeats"),
        F.coalesce(changed, F.lit(False)).alias("price_changed"), "first_recorded_at",
        "last_recorded_at")


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT sale_id, count(*) AS rows, count(DISTINCT recorded_at) AS versions,
       count(*) - count(DISTINCT recorded_at) AS exact_repeats,
       count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) > 1 AS price_changed,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM house_sales GROUP BY sale_id HAVING count(*) > 1"""


def house_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Houses with two or more versions: count, first and last time, change of income."""
    houses = Feeds(spark, folder).houses
    per_house = houses.groupBy("house_id").agg(
        F.count_distinct("updated_at").alias("versions"),
        F.min(F.struct("updated_at", "med_inc")).alias("f"),
        F.max(F.struct("updated_at", "med_inc")).alias("l"))
    return per_house.where(F.col("versions") >= 2).select(
        "house_id", "versions", F.col("f.updated_at").alias("first_updated_at"),
        F.col("l.updated_at").alias("last_updated_at"),
        (F.col("l.med_inc") - F.col("f.med_inc")).alias("med_inc_change"))


HOUSE_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (house_id, updated_at) house_id, updated_at, med_inc FROM houses)
SELECT house_id, count(*) AS versions, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at,
       list(med_inc ORDER BY updated_at DESC)[1] - list(med_inc ORDER BY updated_at)[1]
         AS med_inc_change
FROM v GROUP BY house_id HAVING count(*) >= 2"""


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """house_id values of the raw house feed that are NULL or repeated, with row counts."""
    houses = Feeds(spark, folder).houses
    per_row = houses.groupBy(*houses.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("house_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("house_id").isNull() | (F.col("rows") > 1))


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT house_id, count(*) AS n FROM houses GROUP BY ALL)
SELECT house_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
  SELECT house_id, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude,
         longitude, updated_at, count(*) AS n FROM houses GROUP BY ALL) GROUP BY house_id
HAVING house_id IS NULL OR sum(n) > 1"""


def house_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered house version with its validity interval (a slowly changing dimension).

    One row per distinct (house_id, updated_at): the banded features of that version,
    valid_from = its updated_at, valid_to = the next version's updated_at (NULL for the
    current one) and is_current. Copies of a version collapse first (partial aggregate);
    the next version comes from a range-partitioned pass, so a house with very many
    versions is still spread over several tasks.
    """
    houses = Feeds(spark, folder).houses
    versions = with_next(latest_per_version(houses), ["house_id"], ["updated_at"], ["updated_at"])
    nxt = F.col("next_updated_at")
    return versions.select(
        "house_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), "med_inc", age_band("house_age").alias("house_age"),
        "ave_rooms", "ave_bedrms", "population", "ave_occup",
        location_label("latitude").alias("location"))


def latest_per_version(houses: DataFrame) -> DataFrame:
    """One row per delivered version (house_id, updated_at); copies collapse."""
    return latest_per_key(houses, ["house_id", "updated_at"], [],
                          ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population",
                           "ave_occup", "latitude"])


HOUSE_FEATURE_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (house_id, updated_at) * FROM houses)
SELECT house_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY house_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY house_id ORDER BY updated_at) IS NULL AS is_current,
       med_inc, {ref.AGE_BAND} AS house_age, ave_rooms, ave_bedrms, population, ave_occup,
       {ref.LOCATION} AS location
FROM v"""


FEATURE_DRIFT_TRAIN_VS_SCORE_SQL = "WITH " + ref.VALID_SALES + ",\n" + ref.CURRENT_HOUSES + """,
rows AS (
  SELECT CASE WHEN s.sale_date <= DATE '2021-06-30' THEN 'train' ELSE 'score' END AS w,
         h.med_inc, h.ave_rooms, h.ave_bedrms, h.population, h.ave_occup,
         CAST(month(s.sale_date) AS DOUBLE) AS month, CAST(dayofyear(s.sale_date) AS DOUBLE) AS day_of_year
  FROM valid_sales s LEFT JOIN current_houses h USING (house_id)
  WHERE s.sale_date BETWEEN DATE '2021-01-06' AND DATE '2021-06-30'
     OR s.sale_date BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'),
long AS (""" + " UNION ALL\n".join(
    f"  SELECT w, '{c}' AS feature, {c} AS v FROM rows" for c in MODEL_FEATURES) + """),
ok AS (SELECT * FROM long WHERE v IS NOT NULL AND CAST(v AS VARCHAR) NOT IN ('nan', '-nan')),
stats AS (
  SELECT feature, avg(v) FILTER (WHERE w = 'train') AS train_mean,
         stddev_pop(v) FILTER (WHERE w = 'train') AS train_std,
         avg(v) FILTER (WHERE w = 'score') AS score_mean,
         stddev_pop(v) FILTER (WHERE w = 'score') AS score_std
  FROM ok GROUP BY feature)
SELECT feature, train_mean, train_std, score_mean, score_std,
       CASE WHEN train_std <> 0 THEN (score_mean - train_mean) / train_std END AS shift
FROM stats"""


def sales_by_day_of_week(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """Valid sales of ``year`` per weekday (Monday = 0): count, share of all and average price,
    with the weekday looked up from the calendar (one year of days, broadcast)."""
    feeds = Feeds(spark, folder)
    cal = calendar(spark, year).select(F.col("cal_date").alias("sale_date"), "day_of_week")
    sales = valid_current_sales(feeds.house_sales, year)
    total = sales.agg(F.count(F.lit(1))).scalar()
    return sales.join(F.broadcast(cal), "sale_date").groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("sales"), (F.count(F.lit(1)) / total).alias("share"),
        F.avg("price").alias("avg_price"))


SALES_BY_DAY_OF_WEEK_SQL = "WITH " + ref.VALID_SALES + f""",
v AS (SELECT * FROM valid_sales WHERE {ref.IN_2021})
SELECT CAST(isodow(sale_date) - 1 AS BIGINT) AS day_of_week, count(*) AS sales,
       count(*) / (SELECT count(*) FROM v) AS share, avg(price) AS avg_price
FROM v GROUP BY 1"""

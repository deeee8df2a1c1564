"""Prices around a sale, as far as they were known on its date."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import in_year
from hearth.plans import sql as ref
from hearth.plans.features import open_workspace
from hearth.plans.housing import SALE_YEAR, Feeds, current_houses, valid_current_sales
from hearth.plans.reports import with_house
from hearth.sources.catalog import create_feature_table

EARTH_KM = 6371.0
PLACE = ("latitude", "longitude")
AXES = ("x", "y", "z")
#: So many distances are worked out at once.
PAIRS = 1_000_000


def in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """A point on the globe in kilometres from its centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM,
            "z": F.sin(lat) * EARTH_KM}


def nearby_totals(km: float):
    """Answers the places and days of a cube and month from the changes in and around the cube."""
    chord = 2 * EARTH_KM * np.sin(km / EARTH_KM / 2)  # the straight line between points that far apart

    def places(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        _, first, place = np.unique(rows["latitude"].to_numpy() + 1j * rows["longitude"].to_numpy(),
                                    return_index=True, return_inverse=True)
        return rows[list(AXES)].to_numpy()[first], place

    def answer(asked: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        points, place = places(asked)
        sources, source = places(changes)
        known = np.zeros((len(sources), 2, 32))
        known[source, 0, changes["day"]], known[source, 1, changes["day"]] = changes["n"], changes["total"]
        known = known.cumsum(axis=2).reshape(len(sources), 64)
        sums = np.zeros((len(points), 64))
        size = max(1, PAIRS // max(1, len(sources)))
        for i in range(0, len(points), size):
            apart = sum((points[i:i + size, None, axis] - sources[None, :, axis]) ** 2 for axis in range(3))
            sums[i:i + size] = (apart <= chord * chord).astype(float) @ known
        day = asked["day"].to_numpy()
        return asked[[*PLACE, "sale_date"]].assign(
            comparables=sums[place, day].round().astype("int64"), total=sums[place, 32 + day])
    return answer


def local_prices(sales: DataFrame, asked: Column, days: int, km: float) -> DataFrame:
    """Number and mean price of the known sales around each place and day that is ``asked``.

    A sale counts from the day after it took place and was recorded until ``days`` after
    it. It is therefore two changes of a running total, which starts anew each month.
    Changes are summed by place and day, and dealt with their month to the cubes in space
    that they can reach. There, places meet as arrays of days, so that what is shuffled
    grows with the changes and not with pairs of places. ``sales`` has latitude,
    longitude, sale_date, recorded_at and price.
    """
    begin = F.date_add(F.greatest("sale_date", F.to_date("recorded_at")), 1)
    end = F.date_add("sale_date", days + 1)
    one = F.lit(1).cast("bigint")
    months = F.sequence(F.trunc(begin, "month"), F.date_sub(end, 1), F.expr("INTERVAL 1 MONTH"))
    changes = (sales.where(begin < end)
               .select(*PLACE, "price", begin.alias("begin"), end.alias("end"), F.explode(months).alias("month"))
               .select(*PLACE, "month", F.inline(F.array(
                   F.struct(F.greatest("begin", "month").alias("date"), one.alias("n"), F.col("price").alias("total")),
                   F.struct(F.col("end").alias("date"), (-one).alias("n"), (-F.col("price")).alias("total")))))
               .where(F.col("date") < F.add_months("month", 1))
               .groupBy(*PLACE, "month", F.dayofmonth("date").alias("day"))
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    at = in_space(*map(F.col, PLACE))
    edge, reach = 3 * km, km + 1e-6  # a little more than km, for rounding
    questions = sales.where(asked).select(*PLACE, "sale_date").distinct().select(
        *[F.col(c).alias(c) for c in PLACE], "sale_date", F.trunc("sale_date", "month").alias("month"), F.dayofmonth("sale_date").alias("day")).withColumns(
            at | {f"cube_{a}": F.floor(c / edge) for a, c in at.items()})
    cube = ["month", *[f"cube_{a}" for a in AXES]]
    changes = changes.withColumns(at)
    for a in AXES:
        changes = changes.withColumn(f"cube_{a}", F.explode(F.array_distinct(F.array(
            F.floor((F.col(a) - reach) / edge), F.floor((F.col(a) + reach) / edge)))))
    near = changes.join(questions.select(*cube).distinct(), cube, "left_semi")
    answers = questions.groupBy(*cube).cogroup(near.groupBy(*cube)).applyInPandas(
        nearby_totals(km), "latitude double, longitude double, sale_date date, comparables bigint, total double")
    return answers.select(*PLACE, "sale_date", "comparables", F.when(
        F.col("comparables") > 0, F.col("total") / F.col("comparables")).alias("local_price"))


def local_price_feature(spark: SparkSession, folder: str, year: int = SALE_YEAR, days: int = 90,
                        km: float = 10.0) -> DataFrame:
    """Per sale of ``year``: how many sales nearby were known on its date, and their mean price.

    They took place 1 to ``days`` days before, were recorded before the sale's date began
    and lie within ``km``. Written as a feature table keyed by sale_id. Sales of houses
    without usable coordinates have none.
    """
    feeds = Feeds(spark, folder)
    ws = open_workspace(spark, "local_price_feature")
    lat, lon = map(F.col, PLACE)
    usable = ~F.isnan(lat) & ~F.isnan(lon) & ((lat != 0) | (lon != 0))
    houses = current_houses(feeds.houses, PLACE).where(usable).select("house_id", *PLACE)
    sales = with_house(valid_current_sales(feeds.house_sales), houses, feeds.hot_houses()).select(
        "sale_id", "sale_date", "recorded_at", "price", *PLACE).checkpoint(eager=True)
    asked = in_year("sale_date", year)
    prices = local_prices(sales.where(lat.isNotNull()), asked, days, km)
    rows = sales.where(asked).join(prices, [*PLACE, "sale_date"], "left").select(
        "sale_id", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"), "local_price")
    table = f"{ws.features}.local_prices"
    # Current sales have one row per sale_id already.
    return create_feature_table(rows, table, ws.table_path(table), ["sale_id"],
                                "Number and mean price of recent sales nearby", keys_checked=True)


LOCAL_PRICE_FEATURE_SQL = "WITH " + ref.VALID_SALES + ",\n" + ref.CURRENT_HOUSES + """,
placed AS (SELECT s.*, h.latitude AS lat, h.longitude AS lon
           FROM valid_sales s JOIN current_houses h USING (house_id)
           WHERE CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan')
             AND CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan') AND (latitude <> 0 OR longitude <> 0)),
found AS (SELECT a.sale_id, count(*) AS comparables, avg(b.price) AS local_price
          FROM placed a JOIN placed b
            ON b.sale_date BETWEEN a.sale_date - 90 AND a.sale_date - 1
           AND b.recorded_at < CAST(a.sale_date AS TIMESTAMP)
           AND 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 10
          GROUP BY a.sale_id)
SELECT sale_id, coalesce(comparables, 0) AS comparables, local_price
FROM valid_sales LEFT JOIN found USING (sale_id) WHERE """ + ref.IN_2021

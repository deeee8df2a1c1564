"""The monthly price level from houses that were sold more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.labels import is_finite
from hearth.operators.sequence import with_next
from hearth.plans.housing import SALE_YEAR, Feeds, valid_current_sales


def price_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """Each month's level: least squares of the price changes between the months of each pair.

    ``pairs`` holds earlier month, later month, number of pairs and the sum of their changes.
    The first month has level 0; months that no chain of pairs links to it have none.
    """
    if not pairs:
        return {}
    linked = [min(min(a, b) for a, b, _, _ in pairs)]
    for month in linked:
        linked += {m for a, b, _, _ in pairs if month in (a, b) for m in (a, b)} - set(linked)
    place = {month: i for i, month in enumerate(linked)}
    normal, change = np.zeros((len(linked), len(linked))), np.zeros(len(linked))
    for a, b, count, total in pairs:
        if a in place and a != b:
            i, j = place[a], place[b]
            normal[[i, j], [i, j]] += count
            normal[[i, j], [j, i]] -= count
            change[j] += total
            change[i] -= total
    levels = [0.0, *np.linalg.solve(normal[1:, 1:], change[1:]).tolist()]
    return dict(zip(linked, levels))


def repeat_sales_price_index(spark: SparkSession, folder: str, year: int = SALE_YEAR) -> DataFrame:
    """The price level of each month of ``year``, from each house compared only with itself.

    The index is 100 in the first month of a repeated sale. Only sums per pair of months, 78
    at most, leave the executors.
    """
    sales = valid_current_sales(Feeds(spark, folder).house_sales, year).where(is_finite("price")).select(
        "house_id", "sale_date", "recorded_at", "sale_id", F.month("sale_date").cast("bigint").alias("month"),
        F.log("price").alias("level"))
    pairs = with_next(sales, ["house_id"], ["sale_date", "recorded_at", "sale_id"], ["month", "level"])
    sums = pairs.groupBy("month", "next_month").agg(
        F.count("*").alias("n"), F.sum(F.col("next_level") - F.col("level")).alias("change")).collect()
    repeated = [tuple(r) for r in sums if r.next_month is not None]
    levels = price_levels(repeated)
    return spark.createDataFrame(
        [(month, sum(n for _, later, n, _ in repeated if later == month),
          100.0 * float(np.exp(levels[month])) if month in levels else None) for month in sorted({r.month for r in sums})],
        "month bigint, pairs bigint, price_index double")

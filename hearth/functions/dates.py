"""Calendar expressions and generated date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(col: Column | str) -> Column:
    """ISO text or a timestamp truncated to its date."""
    return F.col(col).cast("date") if isinstance(col, str) else col.cast("date")


def calendar_parts(col: Column | str, names: dict[str, str] | None = None) -> list[Column]:
    """Year, month, day, weekday (Monday = 0) and day of year as bigint columns."""
    d = as_date(col)
    parts = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
    }
    names = names or {}
    return [expr.cast("bigint").alias(names.get(key, key)) for key, expr in parts.items()]


def date_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "cal_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def date_spine_between(spark: SparkSession, bounds: DataFrame, lo: str, hi: str,
                       name: str = "cal_date") -> DataFrame:
    """Daily spine spanning the dates of a one-row frame of bounds, computed by Spark."""
    return bounds.where(F.col(lo).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))


def to_epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, floored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c.cast("timestamp"))


def in_year(col: Column | str, year: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def between_dates(col: Column | str, start: DateLike, end: DateLike) -> Column:
    """Closed interval on the date of ``col``; a timestamp counts for its whole day."""
    return as_date(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))

"""Projections, filters and joins by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.dates import DateLike, between_dates


def exclude(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, failing on a name the frame does not have."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns {missing}")
    return df.drop(*columns)


def filter_date_range(df: DataFrame, col: str, start: DateLike | Column,
                      end: DateLike | Column) -> DataFrame:
    """Rows whose date in ``col`` lies in [start, end]; a timestamp counts for its whole day."""
    if isinstance(start, Column) or isinstance(end, Column):
        lo = start if isinstance(start, Column) else F.lit(start).cast("date")
        hi = end if isinstance(end, Column) else F.lit(end).cast("date")
        return df.where(F.col(col).cast("date").between(lo, hi))
    return df.where(between_dates(col, start, end))


def star_join(base: DataFrame, joins: Sequence[tuple[DataFrame, Column]],
              defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Chain of left joins; later conditions may use columns from earlier joins.

    Unmatched rows stay, and ``defaults`` fills the listed columns after the joins.
    """
    out = base
    for right, cond in joins:
        out = out.join(right, cond, "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out

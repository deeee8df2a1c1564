"""Banding and labelling expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(col: Column | str, lower_bounds: Sequence[float], labels: Sequence[str],
              default: str, nan_label: str | None = None) -> Column:
    """Label by the highest inclusive lower bound reached.

    Bounds are tested highest first. NULL and values below the lowest bound get
    ``default``; NaN gets ``nan_label`` (Spark orders NaN above every number, so
    by default it falls in the top band).
    """
    c = _col(col)
    pairs = sorted(zip(lower_bounds, labels), key=lambda p: p[0], reverse=True)
    expr = None
    if nan_label is not None:
        expr = F.when(F.isnan(c), F.lit(nan_label))
    for bound, label in pairs:
        cond = c >= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def label_range(col: Column | str, lo: float, hi: float, inside: str, outside: str) -> Column:
    """``inside`` for values in [lo, hi]; NULL and NaN count as outside."""
    c = _col(col)
    return F.when(c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c), F.lit(inside)).otherwise(F.lit(outside))


def is_finite(col: Column | str) -> Column:
    """True for numbers that are neither NULL, NaN nor infinite."""
    c = _col(col)
    return (c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf")))
            & (c != F.lit(float("-inf"))))


# Age bands of the house feature table: lower bounds in years and their labels.
AGE_BOUNDS = (0.0, 5.0, 20.0, 40.0)
AGE_LABELS = ("0-5", "5-20", "20-40", "40+")


def age_band(col: Column | str) -> Column:
    """'Unknown' for NULL or negative ages, else 0-5, 5-20, 20-40, 40+ (NaN is 40+)."""
    return bucketize(col, AGE_BOUNDS, AGE_LABELS, "Unknown", nan_label="40+")


def location_label(col: Column | str) -> Column:
    """'Downtown' for a latitude within [37, 38], otherwise 'Metro'."""
    return label_range(col, 37.0, 38.0, "Downtown", "Metro")

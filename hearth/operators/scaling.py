"""Standardisation fitted on training rows and model-input assembly.

MLlib's StandardScaler divides by the sample deviation and does not centre by
default; here the scale is the population deviation (1 for a constant
column), fitted in one aggregate pass over all columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

def scaler_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: position, feature, n (non-null), mean, scale."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        sd = F.stddev_pop(x)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"s{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(c).alias("feature"),
                        F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("scale"))
               for i, c in enumerate(columns)]
    return row.select(F.inline(F.array(*entries)))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Means and population deviations of ``columns`` (one pass; a handful of numbers return)."""
    rows = sorted(scaler_stats(df, columns).collect(), key=lambda r: r["position"])
    return Scaler(tuple(columns), tuple(r["mean"] for r in rows), tuple(r["scale"] for r in rows))


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each scaler column by (x - mean) / scale; NULL stays NULL."""
    exprs = {f: (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
             for f, m, s in zip(scaler.features, scaler.mean, scaler.scale)}
    return df.withColumns(exprs)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack ``columns`` in order into one array<double>; NULL elements are kept."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in columns]))

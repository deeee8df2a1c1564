"""Model checks over scored rows: mean squared error and observed-versus-predicted data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate(df: DataFrame, label: str, prediction: str) -> float:
    """Mean squared error over rows with a prediction (loss and metric coincide)."""
    err = F.col(label) - F.col(prediction)
    return df.where(F.col(prediction).isNotNull()).agg(F.avg(err * err)).collect()[0][0]


def observed_vs_predicted(df: DataFrame, label: str, prediction: str,
                          keys: tuple[str, ...] = ()) -> DataFrame:
    """Observed, predicted and their difference (the distance from the identity line)."""
    return df.where(F.col(prediction).isNotNull()).select(
        *keys, F.col(label).alias("observed"), F.col(prediction).alias("predicted"),
        (F.col(label) - F.col(prediction)).alias("residual"))

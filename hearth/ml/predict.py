"""Vectorised scoring: a pandas UDF that applies a network to Arrow batches.

The network (a few hundred numbers) is broadcast once; each batch of rows
becomes one matrix product per layer on the executor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.ml.network import Network
from hearth.ml.registry import load_model


def predict_column(spark: SparkSession, net: Network, inputs: list[Column | str] | None = None) -> Column:
    """A Column with the network's prediction; NULL when an input is NULL or NaN.

    ``inputs`` default to the network's feature names, in its order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (inputs or list(net.features))]
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf(T.DoubleType())
    def _predict(*series: pd.Series) -> pd.Series:
        x = np.column_stack([s.astype("float64").to_numpy(na_value=np.nan) for s in series])
        y = shared.value.predict(x)
        return pd.Series(y).where(~np.isnan(y), None)

    return _predict(*[c.cast("double") for c in cols])


def predict(df: DataFrame, net: Network, output: str = "predicted_price") -> DataFrame:
    """Add ``output``: the network applied to its named input columns."""
    return df.withColumn(output, predict_column(df.sparkSession, net))


def stored_model(models: DataFrame, name: str, stage: str | None = None, version: int | None = None):
    """A registered model as a column function, for use on any table that has its features.

    ``models`` is a registry's table. Called without columns, the function reads the
    features by their names; otherwise the columns stand in the model's feature order.
    """
    _, net = load_model(models, name, stage, version)

    def apply(*cols: Column | str) -> Column:
        return predict_column(models.sparkSession, net, list(cols))
    return apply

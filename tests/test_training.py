"""Distributed training: stopping rules, resumption, several shards, search helpers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearth.ml.estimator import MLPRegressor


def planted(spark, n=1500, seed=0):
    """Made-up rows with a known non-linear target, for learning tests."""
    rng = np.random.default_rng(seed)
    a, b = rng.normal(size=n), rng.normal(size=n)
    y = 0.5 * a + np.abs(b) + rng.normal(scale=0.05, size=n)
    pdf = pd.DataFrame({"k": np.arange(n), "a": a, "b": b, "y": y,
                        "hold": np.arange(n) % 5 == 0})
    return spark.createDataFrame(pdf)


def test_fit_learns_and_beats_linear(spark):
    df = planted(spark)
    model = MLPRegressor(featureCols=["a", "b"], labelCol="y", keyCol="k", hidden=(16, 16),
                         learningRate=0.01, epochs=15, validationCol="hold").fit(df)
    scored = model.transform(df.where("hold"))
    mse = scored.agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    pdf = df.where("hold").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.a, pdf.b])
    coef, *_ = np.linalg.lstsq(x, pdf.y, rcond=None)
    linear = float(np.mean((x @ coef - pdf.y) ** 2))
    assert mse < 0.5 * linear
    hist = model.history(spark).collect()
    assert all(h.val_loss is not None for h in hist)


def test_rows_are_split_in_one_scan(spark):
    from hearth.plans.training import prepare
    rows = spark.range(0, 300, 1, 3).selectExpr("id AS sale_id", "CAST(id AS DOUBLE) AS a", "CAST(id AS DOUBLE) AS price")
    split = prepare(rows, ["a"]).rows
    assert split.rdd.getNumPartitions() == 3
    counts = {(r["split"], r._val): r["count"] for r in split.groupBy("split", "_val").count().collect()}
    assert counts == {("test", False): 60, ("train", False): 192, ("train", True): 48}

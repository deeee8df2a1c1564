"""What stands behind a price estimate: its likely range and the share of every feature."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.ml.network import Network
from hearth.ml.predict import predict_column
from hearth.ml.registry import load_model
from hearth.operators.ranking import ranked_within
from hearth.plans.features import feature_frames, training_set
from hearth.plans.housing import HOUSE_FEATURES, MODEL_NAME, SCORE_END, SCORE_START, Feeds, scoring_rows
from hearth.plans.prep import complete_rows

SEGMENT = ["house_age", "location"]


def _between(start: str, end: str) -> Column:
    return F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def estimate_price_ranges(spark: SparkSession, folder: str, error_start: str = "2021-11-01",
                          error_end: str = "2021-11-30", start: str = SCORE_START, end: str = SCORE_END,
                          share: float = 0.9, name: str = MODEL_NAME, stage: str = "Production") -> DataFrame:
    """Each sale's estimate with a range that should hold the given share of prices.

    The range reaches as far as the model erred on that share of the sales of similar houses
    (same age band and location) in the error window; it is NULL where these are too few.
    """
    feeds = Feeds(spark, folder)
    _, net = load_model(feeds.model_versions, name, stage)
    house_rows, date_rows = feature_frames(spark, feeds)
    rows = scoring_rows(feeds.house_sales, house_rows, date_rows, min(error_start, start), max(error_end, end),
                        hot=feeds.hot_houses(), house_columns=(*HOUSE_FEATURES, *SEGMENT))
    scored = (rows.where(_between(error_start, error_end) | _between(start, end))
              .withColumn("predicted_price", predict_column(spark, net))
              .select("sale_id", "sale_date", *SEGMENT, "price", "predicted_price").checkpoint(eager=True))
    errors = scored.where(_between(error_start, error_end) & F.col("predicted_price").isNotNull()).select(
        *SEGMENT, "sale_id", F.abs(F.col("price") - F.col("predicted_price")).alias("margin"))
    # Decimal numbers keep 0.9 * 10 at exactly 9.
    place = F.ceil(F.lit(Decimal(str(share))) * (F.col("group_rows") + 1))
    margins = ranked_within(errors, SEGMENT, ["margin", "sale_id"]).where(F.col("position") == place).select(
        *SEGMENT, "margin")
    # One row per age band and location, of which there are ten.
    return scored.where(_between(start, end)).join(F.broadcast(margins), SEGMENT, "left").select(
        "sale_id", *SEGMENT, "price", "predicted_price", (F.col("predicted_price") - F.col("margin")).alias("low"),
        (F.col("predicted_price") + F.col("margin")).alias("high"))


def shapley_values(net: Network, average: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How much each feature moves the predictions for the rows ``x`` away from that for ``average``.

    A feature counts with its mean effect over all orders in which the features can be
    switched from the average to a row's own values. Every subset of features is predicted
    once, so the work doubles with each feature.
    """
    n = x.shape[1]
    subsets = [np.array([s >> i & 1 for i in range(n)], bool) for s in range(1 << n)]
    predicted = [net.predict(np.where(own, x, average)) for own in subsets]
    values = np.zeros(x.shape)
    for s, own in enumerate(subsets):
        size = int(own.sum())
        for i in np.flatnonzero(~own):
            weight = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            values[:, i] += weight * (predicted[s | 1 << int(i)] - predicted[s])
    return values


def explain_price_estimates(spark: SparkSession, folder: str, start: str = SCORE_START, end: str = SCORE_END,
                            name: str = MODEL_NAME, stage: str = "Production") -> DataFrame:
    """For each sale and feature, how far the feature moved the estimate from that of an average sale.

    The average sale has each feature's mean over the training set. A sale's contributions add
    up to the difference between its estimate and the average sale's.
    """
    feeds = Feeds(spark, folder)
    _, net = load_model(feeds.model_versions, name, stage)
    features = list(net.features)
    means = complete_rows(training_set(spark, feeds), features).agg(*[F.avg(f) for f in features]).first()
    average = np.array([math.nan if m is None else m for m in means])
    base = float(net.predict(average[None, :])[0])
    shared = spark.sparkContext.broadcast((net, average))

    @F.pandas_udf("array<double>")
    def contributions(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(float) for c in columns])
        return pd.Series(list(shapley_values(*shared.value, x)))

    house_rows, date_rows = feature_frames(spark, feeds)
    rows = complete_rows(scoring_rows(feeds.house_sales, house_rows, date_rows, start, end,
                                      hot=feeds.hot_houses()), features)
    inputs = [F.col(f).cast("double") for f in features]
    explained = rows.select("sale_id", *[c.alias(f) for c, f in zip(inputs, features)],
                            predict_column(spark, net).alias("predicted_price"), contributions(*inputs).alias("moved"))
    return explained.select("sale_id", "predicted_price", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col("moved")[i].alias("contribution"))
        for i, f in enumerate(features)]))).select(
            "sale_id", "feature", "value", "contribution", F.lit(base).alias("base_price"), "predicted_price")

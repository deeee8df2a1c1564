"""Scoring and model-check jobs against brute-force computations of the same rows."""

import math

import numpy as np
import pytest

from hearth.ml.evaluation import evaluate, observed_vs_predicted
from hearth.ml.registry import ModelNotFound, resolve
from hearth.plans import prep, reports
from hearth.plans.features import SCORING_SET_SQL
from hearth.plans.sql import TRAINING_ROWS
from tests.compare import duck

FEATURES = ["med_inc", "ave_rooms", "ave_bedrms", "population", "ave_occup", "month", "day_of_year"]


def loop_predict(model: dict, x: list) -> float | None:
    """Row-at-a-time forward pass in plain Python, independent of the vectorised code."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in x):
        return None
    h = list(x)
    if model["mean"] is not None and model["scale"] is not None:
        h = [(v - m) / s for v, m, s in zip(h, model["mean"], model["scale"])]
    for layer in model["layers"]:
        w, b = layer["weights"], layer["bias"]
        out = [sum(h[i] * w[i][j] for i in range(len(h))) + b[j] for j in range(len(b))]
        h = [max(0.0, v) for v in out] if layer["activation"] == "relu" else out
    return h[0]


def stored_model(folder, name, version=None, stage=None):
    cond = f"version = {version}" if version is not None else f"stage = '{stage}'"
    res = duck(folder, f"SELECT * FROM model_versions WHERE name = '{name}' AND {cond} "
                       "ORDER BY version DESC LIMIT 1")
    return res.records[0]


def _rank_ok(values, q, reported):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_price_quantiles_within_rank_error(spark, sf01):
    got = {r.month: r for r in reports.approx_price_quantiles(spark, sf01).collect()}
    rows = duck(sf01, "WITH " + TRAINING_ROWS.split(",\ncurrent_houses")[0] +
                " SELECT month(sale_date) AS m, price FROM valid_sales WHERE year(sale_date) = 2021").records
    for month, r in got.items():
        prices = [x["price"] for x in rows if x["m"] == month]
        assert r.sales == len(prices)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(prices, q, v)


def test_approx_distinct_houses_within_five_percent(spark, sf01):
    exact = {r["m"]: r["n"] for r in duck(sf01, "WITH " + TRAINING_ROWS.split(",\ncurrent_houses")[0] +
             " SELECT month(sale_date) AS m, count(DISTINCT house_id) AS n FROM valid_sales "
             "WHERE year(sale_date) = 2021 GROUP BY 1").records}
    for r in reports.approx_distinct_houses(spark, sf01).collect():
        assert abs(r.houses_estimate - exact[r.month]) <= 0.05 * exact[r.month]


def test_linear_baseline_is_least_squares(spark, sf01):
    rows = duck(sf01, "WITH " + TRAINING_ROWS + " SELECT * FROM training_rows").records
    ok = [r for r in rows if all(r[f] is not None and not math.isnan(float(r[f])) for f in FEATURES + ["price"])]
    x = np.array([[1.0] + [float(r[f]) for f in FEATURES] for r in ok])
    y = np.array([r["price"] for r in ok])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.coefficient for r in prep.linear_baseline_fit(spark, sf01).collect()}
    assert math.isclose(got["intercept"], coef[0], rel_tol=1e-6, abs_tol=1e-8)
    for f, c in zip(FEATURES, coef[1:]):
        assert math.isclose(got[f], c, rel_tol=1e-5, abs_tol=1e-9)
    assert math.isclose(got["mse"], float(np.mean((x @ coef - y) ** 2)), rel_tol=1e-6)


def test_resolve_stage_and_errors(spark):
    rows = [("m", 1, "Production"), ("m", 2, "Production"), ("m", 3, "None")]
    df = spark.createDataFrame(rows, "name string, version long, stage string")
    assert resolve(df, "m", "Production").version == 2
    assert resolve(df, "m", "None").version == 3
    with pytest.raises(ModelNotFound):
        resolve(df, "m", "Staging")


def test_evaluate_and_observed_vs_predicted_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 5.0)], "y double, p double")
    assert math.isclose(evaluate(df, "y", "p"), 5 / 3)
    assert [r.residual for r in observed_vs_predicted(df, "y", "p").collect()] == [0.0, -1.0, -2.0]

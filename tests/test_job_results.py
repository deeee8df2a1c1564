"""Results of the jobs that plain SQL cannot state as a whole, against direct computations."""

import datetime as dt
import math

from pyspark.sql import functions as F
from hearth.plans import star, training
from hearth.plans.features import SCORING_SET_SQL
from hearth.plans.housing import RAW_FEATURES
from hearth.plans.sql import CURRENT_HOUSES, CURRENT_SALES
from tests.compare import duck
from tests.test_models import FEATURES, loop_predict, stored_model

NUMBER = "{0} IS NOT NULL AND CAST({0} AS VARCHAR) NOT IN ('nan', '-nan')"
VALID_SALES = f"""WITH {CURRENT_SALES}, {CURRENT_HOUSES},
valid AS (SELECT * FROM current_sales WHERE house_id IS NOT NULL AND sale_date IS NOT NULL
          AND {NUMBER.format('price')} AND price > 0)
"""
RAW_ROWS = VALID_SALES + "SELECT s.sale_id, s.price, " + ", ".join(f"h.{f}" for f in RAW_FEATURES) + \
    " FROM valid s LEFT JOIN current_houses h USING (house_id)"
COMPLETE = " AND ".join(NUMBER.format(f) for f in RAW_FEATURES)


def window_residuals(folder, stage):
    """(date, prediction, residual) of every scored sale of December, one row at a time."""
    model = stored_model(folder, "house_price", stage=stage)
    rows = duck(folder, f"SELECT * FROM ({SCORING_SET_SQL}) WHERE {NUMBER.format('price')} AND price > 0").records
    scored = [(r["sale_date"], loop_predict(model, [r[f] for f in FEATURES]), r["price"]) for r in rows]
    return [(day, p, price - p) for day, p, price in scored if p is not None]


def test_random_dates_are_uniform_and_repeatable(spark, sf01):
    got = star.assign_random_sale_dates(spark, sf01)
    dates = {r.house_id: r.sale_date for r in got.collect()}
    assert dates.keys() == {r["house_id"] for r in duck(sf01, "SELECT DISTINCT house_id FROM houses").records}
    first, last = dt.date(2021, 1, 1), dt.date(2021, 12, 30)
    assert min(dates.values()) == first and max(dates.values()) == last
    expected = len(dates) / 364
    counts = [sum(d == first + dt.timedelta(days=i) for d in dates.values()) for i in range(364)]
    assert sum((c - expected) ** 2 for c in counts) / expected < 364 + 5 * math.sqrt(2 * 364)  # chi-squared
    again = star.assign_random_sale_dates(spark, sf01).repartition(3)
    assert {r.house_id: r.sale_date for r in again.collect()} == dates


def test_flat_table_splits_into_houses_and_sales(spark, sf001):
    facts = {tuple(r) for r in star.split_flat_table(spark, sf001).collect()}
    assert facts == {tuple(r.values()) for r in duck(sf001, VALID_SALES + """
        SELECT s.sale_id, s.house_id, s.sale_date, s.price FROM valid s JOIN current_houses USING (house_id)""").records}
    houses = [r.house_id for r in spark.table("ml_silver.house_dimension").select("house_id").collect()]
    assert sorted(houses) == sorted(r["house_id"] for r in duck(sf001, "SELECT DISTINCT house_id FROM houses").records)


def raw_rows(folder):
    return {r["sale_id"]: r["price"] for r in duck(folder, f"SELECT * FROM ({RAW_ROWS}) WHERE {COMPLETE}").records}


def test_refit_uses_the_best_trial(spark, sf01):
    best = duck(sf01, f"""SELECT * FROM trials WHERE experiment = '/shared/house_price/e00000000' AND status = 'ok'
        AND {NUMBER.format('loss')} AND loss < 'inf'::DOUBLE ORDER BY loss, trial_id LIMIT 1""").records[0]
    version = duck(sf01, "SELECT max(version) + 1 AS v FROM model_versions WHERE name = 'house_price_raw'").records[0]["v"]
    got = training.refit_and_register_best(spark, sf01).first()
    assert tuple(got)[:7] == ("house_price_raw", version, "None", best["dense_l1"], best["dense_l2"],
                              ["Adadelta", "Adam"][best["optimizer"]], best["learning_rate"])
    prices = list(raw_rows(sf01).values())
    mean = sum(prices) / len(prices)
    assert 0 < got.test_mse < sum((p - mean) ** 2 for p in prices) / len(prices)


def test_wave_reports_every_trial(spark, sf01):
    got = {r.trial_id: r for r in training.run_trial_wave(spark, sf01, n=8, epochs=4).collect()}
    assert got.keys() == set(range(8))
    assert all((r.status == "ok") == (r.loss is not None and 0 <= r.loss < math.inf) for r in got.values())
    prices = list(raw_rows(sf01).values())
    mean = sum(prices) / len(prices)
    assert min(r.loss for r in got.values() if r.status == "ok") < sum((p - mean) ** 2 for p in prices) / len(prices)


def test_registered_model_is_the_next_version(spark, sf001):
    before = {(r["name"], r["version"]): r["stage"]
              for r in duck(sf001, "SELECT DISTINCT name, version, stage FROM model_versions").records}
    got = {(r.name, r.version): r.stage for r in training.register_model_version(spark, sf001, epochs=1).collect()}
    new = ("house_price", max(v for n, v in before if n == "house_price") + 1)
    assert got == before | {new: "None"}


def test_logged_run_holds_its_epochs_and_test_error(spark, sf001):
    got = sorted(training.log_training_run(spark, sf001, epochs=3).collect(), key=lambda r: r.epoch)
    assert [r.epoch for r in got] == [0, 1, 2] and len({(r.run_id, r.experiment) for r in got}) == 1
    assert all(r.status == "FINISHED" and r.loss > 0 and r.val_loss > 0 and r.eval_result > 0 for r in got)


def test_deleted_experiment_counts(spark, sf01):
    experiment = "/shared/house_price/e00000000"
    expected = duck(sf01, f"""SELECT (SELECT count(*) FROM runs WHERE experiment = '{experiment}') AS runs,
        (SELECT count(*) FROM run_history WHERE run_id IN
            (SELECT run_id FROM runs WHERE experiment = '{experiment}')) AS run_history""").records[0]
    got = {r.table_name: r.rows_removed for r in training.delete_experiment_records(spark, sf01).collect()}
    assert got == expected and min(got.values()) > 0


def test_a_continued_run_is_continued_once_more(spark, sf001, tmp_path):
    workspace = str(tmp_path)
    training.continue_training_run(spark, sf001, epochs=2, workspace=workspace)
    runs = {r.run_id: r for r in training.ResultStore(spark, f"{workspace}/results").table("runs").collect()}
    delivered = stored_model(sf001, "house_price", version=6)["run_id"]
    first = next(r for r in runs.values() if r.parent_run_id == delivered)
    second = next(r for r in runs.values() if r.parent_run_id == first.run_id)
    assert len(runs) == 2 and first.params["continued_from"] == "house_price/6"
    registry = training.ModelRegistry(spark, f"{workspace}/registry")
    between = int(second.params["continued_from"].split("/")[1])
    steps = [registry.optimizer_state("house_price", v)[0] for v in (between, between + 1)]
    assert steps[1] == 2 * steps[0] > 0  # the second fit went on from the first one's optimizer state

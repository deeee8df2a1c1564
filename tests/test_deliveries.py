"""Jobs that take in the feeds delivery by delivery."""

import datetime as dt
import math

import pytest
from hearth.plans import training
from hearth.plans.housing import RAW_FEATURES

NEWEST = """{0} AS (SELECT * FROM {1} WHERE {2} < TIMESTAMPTZ '{3}'
  QUALIFY row_number() OVER (PARTITION BY {4} ORDER BY {2} DESC) = 1)"""
VALID = "house_id IS NOT NULL AND price > 0 AND CAST(price AS VARCHAR) NOT IN ('nan', '-nan') AND year(sale_date) = 2021"


def test_cross_validation_uses_every_training_row_once(spark, sf01):
    rows = training.cross_validate_best_trials(spark, sf01).collect()
    trials = {r.trial_id for r in rows}
    assert len(trials) == 5 and {(r.trial_id, r.fold) for r in rows} == {(t, f) for t in trials for f in range(5)}
    assert len({(r.fold, r.train_rows, r.test_rows, r.baseline_mse) for r in rows}) == 5
    one = [r for r in rows if r.trial_id == min(trials)]
    n = sum(r.test_rows for r in one)
    assert max(r.test_rows for r in one) - min(r.test_rows for r in one) <= 1
    assert all(r.train_rows + r.test_rows == n for r in one)
    complete = training.raw_feature_rows(training.Feeds(spark, sf01)).where(
        " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in RAW_FEATURES)).count()
    assert n == complete - math.ceil(complete / 5)
    average = {t: sum(r.mse for r in rows if r.trial_id == t and r.mse is not None) / 5 for t in trials}
    assert min(average.values()) < sum(r.baseline_mse for r in one) / 5

"""Appraisals, promotion, retraining, backtests and nearby prices."""

import datetime as dt
import math

import pytest

from hearth.ml.registry import ModelRegistry
from hearth.plans import  neighbourhood
from hearth.plans.features import POINT_IN_TIME_TRAINING_SET_SQL, SCORING_SET_SQL
from hearth.plans.sql import CURRENT_HOUSES
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_nearby_prices_match_pairwise_search(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same(neighbourhood.local_price_feature(spark, folder),
                duck(folder, neighbourhood.LOCAL_PRICE_FEATURE_SQL), ["sale_id"], rel=1e-7)

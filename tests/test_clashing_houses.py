"""Two different rows at a house's newest timestamp stop the house feature table."""

import datetime as dt
import math

import pytest

from hearth.plans.features import checked_current_houses
from hearth.plans.housing import HOUSE_MEASURES
from hearth.sources.catalog import PrimaryKeyViolation


@pytest.mark.parametrize("one, other, clash", [
    (1.0, 2.0, True), (None, 2.0, True), (math.nan, 2.0, True), (None, math.nan, True),
    (2.0, 2.0, False), (None, None, False), (math.nan, math.nan, False)])
def test_clash_is_found(spark, one, other, clash):
    at = dt.datetime(2021, 1, 1)
    rows = [(1, at, value, *[0.5] * (len(HOUSE_MEASURES) - 1)) for value in (one, other)]
    houses = spark.createDataFrame(rows, "house_id long, updated_at timestamp, " + ", ".join(
        f"{m} double" for m in HOUSE_MEASURES))
    if clash:
        with pytest.raises(PrimaryKeyViolation):
            checked_current_houses(houses)
    else:
        assert checked_current_houses(houses)[0].count() == 1

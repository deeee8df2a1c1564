"""Price ranges, explanations and the price index against direct computations."""

import itertools
import math

import numpy as np
import pytest

from hearth.ml.network import Network
from hearth.plans import estimates
from hearth.plans.features import HOUSE_FEATURES_SQL, SCORING_SET_SQL
from hearth.plans.price_index import price_levels, repeat_sales_price_index
from hearth.plans.sql import VALID_SALES
from tests.compare import duck
from tests.test_models import FEATURES, loop_predict, stored_model


def scored_sales(folder, month):
    """(sale_id, segment, price, prediction) of each valid sale of a month, one row at a time."""
    model = stored_model(folder, "house_price", stage="Production")
    rows = duck(folder, f"""SELECT s.*, h.house_age, h.location FROM (
        {SCORING_SET_SQL.replace('2021-12-01', f'2021-{month}-01').replace('2021-12-31', f'2021-{month}-{30 if month == 11 else 31}')}) s
        LEFT JOIN ({HOUSE_FEATURES_SQL}) h USING (house_id)
        WHERE s.price > 0 AND CAST(s.price AS VARCHAR) NOT IN ('nan', '-nan')""").records
    return [(r["sale_id"], (r["house_age"], r["location"]), r["price"], loop_predict(model, [r[f] for f in FEATURES]))
            for r in rows]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ranges_reach_as_far_as_the_errors_of_similar_houses(spark, data_root, which):
    folder = f"{data_root}/{which}"
    errors = {}
    for _, segment, price, prediction in scored_sales(folder, 11):
        if prediction is not None:
            errors.setdefault(segment, []).append(abs(price - prediction))
    got = {r.sale_id: r for r in estimates.estimate_price_ranges(spark, folder).collect()}
    expected = scored_sales(folder, 12)
    assert got.keys() == {sale for sale, *_ in expected}
    for sale, segment, price, prediction in expected:
        r, seen = got[sale], sorted(errors.get(segment, []))
        place = -(-9 * (len(seen) + 1) // 10)
        assert (r.house_age, r.location) == segment
        if prediction is None or place > len(seen):
            assert r.low is None and r.high is None
        else:
            assert math.isclose(r.low, prediction - seen[place - 1], rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.high, prediction + seen[place - 1], rel_tol=1e-9, abs_tol=1e-9)


def test_shapley_values_average_over_all_orders():
    net = Network.init(("a", "b", "c", "d"), (6, 5), 3)
    rng = np.random.default_rng(1)
    average, x = rng.normal(size=4), rng.normal(size=(3, 4))
    expected = np.zeros_like(x)
    for order in itertools.permutations(range(4)):
        for row, own in enumerate(x):
            now = average.copy()
            for i in order:
                before = net.predict(now[None, :])[0]
                now[i] = own[i]
                expected[row, i] += (net.predict(now[None, :])[0] - before) / 24
    assert np.allclose(estimates.shapley_values(net, average, x), expected)


def test_contributions_add_up(spark, sf001):
    by_sale = {}
    for r in estimates.explain_price_estimates(spark, sf001).collect():
        by_sale.setdefault(r.sale_id, []).append(r)
    expected = {sale: p for sale, _, _, p in scored_sales(sf001, 12) if p is not None}
    assert by_sale.keys() == expected.keys()
    for sale, rows in by_sale.items():
        assert sorted(r.feature for r in rows) == sorted(FEATURES)
        assert math.isclose(rows[0].predicted_price, expected[sale], rel_tol=1e-9)
        assert math.isclose(sum(r.contribution for r in rows), rows[0].predicted_price - rows[0].base_price, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_index_is_the_least_squares_level(spark, data_root, which):
    sales = duck(f"{data_root}/{which}", f"""WITH {VALID_SALES}
        SELECT house_id, month(sale_date) AS month, ln(price) AS level FROM valid_sales
        WHERE year(sale_date) = 2021 AND NOT isinf(price) ORDER BY house_id, sale_date, recorded_at, sale_id""").records
    pairs = [(a, b) for a, b in zip(sales, sales[1:]) if a["house_id"] == b["house_id"]]
    design, changes = np.zeros((len(pairs), 12)), np.zeros(len(pairs))
    for i, (a, b) in enumerate(pairs):
        design[i, b["month"] - 1] += 1
        design[i, a["month"] - 1] -= 1
        changes[i] = b["level"] - a["level"]
    levels = np.linalg.lstsq(design, changes, rcond=None)[0]
    got = {r.month: r for r in repeat_sales_price_index(spark, f"{data_root}/{which}").collect()}
    assert got.keys() == {s["month"] for s in sales}
    for month, r in got.items():
        assert r.pairs == sum(b["month"] == month for _, b in pairs)
        assert math.isclose(r.price_index, 100 * math.exp(levels[month - 1] - levels[min(got) - 1]), rel_tol=1e-7)


def test_months_without_a_link_have_no_level():
    levels = price_levels([(2, 2, 1, 0.5), (2, 4, 2, 0.4), (6, 7, 1, 1.0)])
    assert levels.keys() == {2, 4} and levels[2] == 0 and math.isclose(levels[4], 0.2)
    assert price_levels([]) == {}

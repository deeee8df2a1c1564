"""Property checks over generated inputs (few examples each: every example runs Spark jobs)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from hearth.operators.lookup import FeatureLookup, lookup_features
from hearth.operators.scaling import apply_scaler, fit_scaler

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300, unique=True)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 20)), min_size=1, max_size=200),
       st.sets(st.integers(0, 25), max_size=15))
def test_lookup_keeps_row_count(spark, fact_keys, table_keys):
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(fact_keys)], "id long, k long")
    table = spark.createDataFrame([(k, float(k)) for k in sorted(table_keys)] or [], "k long, f double")
    hot = spark.createDataFrame([(0,)], "k long")
    out = lookup_features(facts, [FeatureLookup(table, ["f"], ["k"], hot_keys=hot)])
    rows = out.collect()
    assert len(rows) == len(fact_keys)
    for r in rows:
        assert r.f == (float(r.k) if r.k in table_keys else None)


@SETTINGS
# Whole-number values: distinct values then differ by at least 1, far above rounding error.
@given(st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6).map(float)), min_size=2, max_size=200))
def test_scaled_column_has_mean_zero_and_unit_variance(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = [v for v in values if v is not None]
    out = apply_scaler(df, fit_scaler(df, ["x"])).agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).first()
    if len(present) == 0:
        assert out.m is None
    elif len(set(present)) == 1:
        assert out.m == 0.0 and out.v == 0.0
    else:
        assert abs(out.m) < 1e-9 and math.isclose(out.v, 1.0, rel_tol=1e-6)

"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


class Result:
    """Rows of a reference query as Python values (NULL and NaN kept apart)."""

    def __init__(self, columns: list[str], records: list[tuple]):
        self.columns = columns
        self.records = [dict(zip(columns, r)) for r in records]

    def __len__(self):
        return len(self.records)


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def rows(records: list[dict], key: list[str]) -> list[dict]:
    out = [{k: _norm(v) for k, v in r.items()} for r in records]
    return sorted(out, key=lambda r: tuple((r[k] is None, str(r[k])) for k in key))


def assert_same(spark_df, expected: Result, key: list[str], rel: float = 1e-9) -> None:
    got = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = rows(got, key), rows(expected.records, key)
    for a, b in zip(g, e):
        for c in spark_df.columns:
            x, y = a[c], b[c]
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, a, b)
            else:
                assert x == y, (c, a, b)

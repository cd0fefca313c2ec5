"""Compare a Spark result with a DuckDB statement over the same raw tables."""

import math
import os

import duckdb

TABLES = ("readings", "series_registry", "period_catalog", "calendar_events",
          "covariates", "external_forecasts", "published_scores")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.4g}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_sort_key(x) for x in v))
    return (v is None, str(v))


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, con, sql, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    want = [tuple(r) for r in rel_.select(*[f'"{c}"' for c in cols]).fetchall()]
    key = lambda r: tuple(_sort_key(x) for x in r)
    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"

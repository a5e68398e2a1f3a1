"""Shared test helpers: DuckDB runs of expected-result SQL and tolerant row comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = ["text_lines", "word_arrivals", "poem_lines", "web_pages", "word_requests", "sample_points",
          "point_lines", "timings", "customer"]


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(df, sf_dir: str, sql: str, rel: float = 1e-6):
    """The DataFrame equals the SQL result as a multiset, floats within ``rel``."""
    cols, got = spark_rows(df)
    ocols, exp = duck_rows(sf_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert close(g, e, rel), (g, e)

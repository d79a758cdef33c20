"""Comparison of Spark results with the DuckDB reference statements."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_transactions", "model_outputs", "bad_ips", "drop_houses", "target_bins")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, columns=None):
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    con = duck(folder)
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    want = [tuple(r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=lambda r: _key(tuple(_norm(x) for x in r)))
    want_s = sorted(want, key=lambda r: _key(tuple(_norm(x) for x in r)))
    bad = []
    for g, w in zip(got_s, want_s):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

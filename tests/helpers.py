"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ratings", "movies", "tags", "factor_lines", "rec_lines", "split_lines")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(actual_rows, expected_rows, tol=1e-9):
    a, e = canon(actual_rows), canon(expected_rows)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert _close(ra, re_, tol), f"{ra!r}\n!=\n{re_!r}"


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return abs(a - b) <= tol
    return a == b

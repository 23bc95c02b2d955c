"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) and not math.isnan(x) else str(x)))
                 for x in row)


def same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns=None):
    """Order-insensitive comparison with a tolerance for floating-point values."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(same_value(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"


def duck(root: str, tables: list[str], sql: str):
    """Run ``sql`` in DuckDB over the Parquet tables under ``root`` registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_matches_sql(df, root: str, tables: list[str], sql: str):
    cols, rows = duck(root, tables, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), rows)

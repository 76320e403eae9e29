"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def duckdb_rows(folder: str, sql: str, tables=("session_feed", "order_feed", "product_feed", "product_dim", "price_feed", "raw_lines")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()

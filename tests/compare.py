"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("title_catalog", "service_subscriptions", "key_requests", "view_log_a", "view_log_b", "play_sessions", "key_sessions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False) -> str | None:
    """None when the two row lists are equal as multisets (or sequences), else a message."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y):
            return f"row {i}: widths differ {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i}: {x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return f"row {i}: {x} != {y}"
            elif u != v:
                return f"row {i}: {x} != {y}"
    return None

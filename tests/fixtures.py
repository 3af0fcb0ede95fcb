"""Small input tables built by the tests, including odd rows.

All ids, MAC strings and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from keypool.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Catalogue (id, isDRM): two locked titles, one free, one with a NULL flag.
CATALOG = [(10, 1), (11, 1), (20, 0), (30, None)]

# Subscriptions (customer, service, start day).
SUBSCRIPTIONS = [
    (1, 60, "2020-03-01"),
    (1, 89, "2020-03-15"),
    (2, 7, "2020-03-01"),
    (3, 154, "2020-05-01"),
    (0, 60, "2020-03-01"),
]

# View log A (customer, title, play start UTC).
VIEWS_A = [
    (1, 10, "2020-04-03 08:00:00"),
    (1, 11, "2020-04-03 21:00:00"),
    (4, 20, "2020-04-03 09:00:00"),
    (5, 99, "2020-04-03 09:00:00"),
    (6, 10, "2020-04-02 23:59:59"),
    (0, 10, "2020-04-04 10:00:00"),
    (None, 10, "2020-04-06 10:00:00"),
]

VIEWS_B = [
    (1, 10, "2020-04-03 12:00:00"),
    (7, 11, "2020-06-01 23:59:59"),
    (7, 11, "2020-06-02 00:00:00"),
    (8, 30, "2020-04-04 10:00:00"),
]

# Key requests (customer, Date text, device), odd date layouts included.
REQUESTS = [
    (1, "2020-04-03", "m1"),
    (1, "2020-04-03", "m2"),
    (2, "2020-04-03", "m3"),
    (3, "2020-04-03 18:30:00", "m4"),
    (0, "2020-04-03", "m5"),
    (9, "2020-04-04", "m6"),
    (1, "2020/04/05", "m1"),
    (1, "05-04-2020", "m1"),
    (1, "N/A", "m1"),
    (1, None, "m1"),
    (1, "2020-02-30", "m1"),
]

# Expected daily demand for the tables above.
EXPECTED_DAILY = {d("2020-04-03"): 2, d("2020-04-04"): 1, d("2020-04-06"): 0, d("2020-06-01"): 1}


def _catalog_rows(rows):
    return [(i, f"title {i}", None, 2000.0, None, None, None, None, 90.0, flag) for i, flag in rows]


def frames(spark, catalog=CATALOG, subscriptions=SUBSCRIPTIONS, views_a=VIEWS_A, views_b=VIEWS_B, requests=REQUESTS):
    """The five inputs as DataFrames under their declared schemas."""
    return {
        "title_catalog": spark.createDataFrame(_catalog_rows(catalog), SCHEMAS["title_catalog"]),
        "service_subscriptions": spark.createDataFrame(
            [(c, s, 10.0, d(day) if day else None) for c, s, day in subscriptions], SCHEMAS["service_subscriptions"]
        ),
        "key_requests": spark.createDataFrame(list(requests), SCHEMAS["key_requests"]),
        "view_log_a": spark.createDataFrame(
            [(c, m, "movie", ts(t)) for c, m, t in views_a], SCHEMAS["view_log_a"]
        ),
        "view_log_b": spark.createDataFrame(
            [(c, m, "FILM", ts(t)) for c, m, t in views_b], SCHEMAS["view_log_b"]
        ),
    }


def write_folder(spark, tables: dict) -> str:
    """Write the tables as ``<name>.parquet`` into a fresh folder; return it."""
    folder = tempfile.mkdtemp(prefix="keypool-fixture-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

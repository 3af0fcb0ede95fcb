"""Declared schemas of the five input tables.

Column names are those the source systems deliver.  Readers always apply these
schemas, never inference, so a type drift in the files fails the read instead
of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

TITLE_CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("toptitle", T.StringType()),
        T.StructField("titleEN", T.StringType()),
        T.StructField("release", T.DoubleType()),
        T.StructField("actors", T.StringType()),
        T.StructField("directors", T.StringType()),
        T.StructField("Producers", T.StringType()),
        T.StructField("PublishCountry", T.StringType()),
        T.StructField("Duration", T.DoubleType()),
        T.StructField("isDRM", T.IntegerType()),
    ]
)

SERVICE_SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ServiceID", T.IntegerType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Date", T.DateType()),
    ]
)

KEY_REQUESTS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Mac", T.StringType()),
    ]
)

VIEW_LOG = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("MovieID", T.LongType()),
        T.StructField("FType", T.StringType()),
        T.StructField("Date", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "title_catalog": TITLE_CATALOG,
    "service_subscriptions": SERVICE_SUBSCRIPTIONS,
    "key_requests": KEY_REQUESTS,
    "view_log_a": VIEW_LOG,
    "view_log_b": VIEW_LOG,
}

KEY_SESSIONS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("StartTime", T.TimestampType()),
        T.StructField("EndTime", T.TimestampType()),
    ]
)

PLAY_SESSIONS = T.StructType([T.StructField("MovieID", T.LongType()), *KEY_SESSIONS.fields])

EVENT_CALENDAR = T.StructType(
    [
        T.StructField("EventID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Kind", T.StringType()),
        T.StructField("FirstDay", T.DateType()),
        T.StructField("LastDay", T.DateType()),
    ]
)

CALENDAR_SCHEMAS: dict[str, T.StructType] = {"event_calendar": EVENT_CALENDAR}

# Logs with the device and both ends of each use; only the device jobs read them.
SESSION_SCHEMAS: dict[str, T.StructType] = {"play_sessions": PLAY_SESSIONS, "key_sessions": KEY_SESSIONS}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

DAILY_SERIES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("drm_keys_needed", T.LongType()),
        T.StructField("day_of_week_num", T.IntegerType()),
        T.StructField("day_of_week_name", T.StringType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` in Spark SQL DDL, for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)

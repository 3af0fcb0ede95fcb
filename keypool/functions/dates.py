"""Day expressions: request-day parsing, UTC days and calendar labels.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation, and none depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request Date gives a day when, after trimming white space, it is
# yyyy-mm-dd alone or followed by a space or "T" and a clock time.  The
# surrounding white space is matched by the pattern itself.
REQUEST_DATE_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?\s*$"
_MICROS_PER_DAY = 86_400_000_000


def request_day(text: Column | str) -> Column:
    """The calendar day a key-request ``Date`` string names, else NULL.

    NULL, empty, other layouts (``yyyy/mm/dd``, ``dd-mm-yyyy``, words) and
    impossible dates such as 2020-02-30 give NULL; nothing raises, so one bad
    row never fails a job.
    """
    col = F.col(text) if isinstance(text, str) else text
    ymd = F.regexp_extract(col, REQUEST_DATE_PATTERN, 1)
    # The pattern fixes the layout; the cast rejects impossible calendar dates.
    return F.nullif(ymd, F.lit("")).try_cast("date")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP (an instant), whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_instant(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_window_filter(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """``start <= UTC day of ts <= end`` written on the raw timestamp.

    Written as a range on the stored column, the predicate reaches the Parquet
    scan (row-group skipping) and partition pruning, which a predicate on a
    derived day cannot.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    upper = utc_instant(end) + dt.timedelta(days=1)
    return (col >= F.lit(utc_instant(start))) & (col < F.lit(upper))


def calendar_columns(day: Column | str) -> list[Column]:
    """Calendar labels of a DATE: day of week (1 = Sunday) and month, in English."""
    col = F.col(day) if isinstance(day, str) else day
    return [
        F.dayofweek(col).alias("day_of_week_num"),
        F.date_format(col, "EEEE").alias("day_of_week_name"),
        F.month(col).alias("month_num"),
        F.date_format(col, "MMMM").alias("month_name"),
    ]


def window_days(spark, start: dt.date, end: dt.date, name: str = "date"):
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )

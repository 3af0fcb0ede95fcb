"""Keys held by devices, from session logs that name the device and the end of each use.

A play uses a key when its title is locked, a key session when its customer ever
held a listed package.  A device holds one key, however many of its uses overlap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.functions.catalog import PLACEHOLDER_MAC, mac_digits
from keypool.functions.dates import utc_day, utc_instant, utc_window_filter, window_days
from keypool.operators.demand import N, listed_customers, locked_titles

MICROS = 1_000_000


def key_uses(
    plays: DataFrame, keys: DataFrame, catalog: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """(CustomerID, Mac, StartTime, EndTime) of every play and key session that needs a key."""
    locked = plays.join(locked_titles(catalog, rules), "MovieID", "left_semi")
    real = keys.where(F.col("CustomerID") != F.lit(rules.sentinel_id))
    issued = real.join(listed_customers(subscriptions, rules), "CustomerID", "left_semi")
    columns = ["CustomerID", "Mac", "StartTime", "EndTime"]
    return locked.select(columns).union(issued.select(columns))


def by_device(uses: DataFrame) -> DataFrame:
    """``uses`` with ``device`` in place of Mac, without those that name none."""
    named = uses.withColumn("device", mac_digits("Mac")).drop("Mac")
    return named.where(F.col("device") != F.lit(PLACEHOLDER_MAC))


def device_days(uses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(device, day, CustomerID) of every key use that starts in the period."""
    return by_device(uses.where(utc_window_filter("StartTime", start, end))).select("device", utc_day("StartTime").alias("day"), "CustomerID")


def daily_key_customers(uses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct customers that began to use a key on each date of the period, 0 if none."""
    used = uses.where(utc_window_filter("StartTime", start, end)).groupBy(utc_day("StartTime").alias("date"))
    counts = used.agg(F.count_distinct("CustomerID").alias(N))
    return window_days(uses.sparkSession, start, end).join(counts, "date", "left").na.fill(0, [N])


def idle_devices(days: DataFrame, end: dt.date) -> DataFrame:
    """One row per device of ``days`` with how long it has been idle on ``end``."""
    return days.groupBy("device").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("CustomerID").alias("customers"),
        F.date_diff(F.lit(end), F.max("day")).cast("bigint").alias("idle_days"),
    )


def peak_keys(uses: DataFrame, start: dt.date, end: dt.date, slice_minutes: int = 60) -> DataFrame:
    """Per date of the period: the most devices holding a key at one moment, and the first such moment.

    A device holds its key from StartTime to EndTime, both included, and only
    at StartTime where EndTime is missing or earlier.  Columns: date, peak_keys
    and peak_time (null where no key was held).

    Uses are cut at every full hour (``slice_minutes``, a divisor of a day), so
    each hour is counted by itself: a device with very many uses, and a day
    with very many devices, are spread over many tasks.  Within an hour a
    device's overlapping uses are merged, and the keys held change by one where
    a merged use begins and after it ends.
    """
    if 24 * 60 % slice_minutes:
        raise ValueError("slice_minutes must divide a day")
    size = slice_minutes * 60 * MICROS
    first, last = (int(utc_instant(day).timestamp()) * MICROS for day in (start, end + dt.timedelta(days=1)))
    began, ended = F.unix_micros("StartTime"), F.unix_micros(F.greatest("StartTime", "EndTime"))
    held = by_device(uses).select("device", F.greatest(began, F.lit(first)).alias("from"), F.least(ended, F.lit(last - 1)).alias("to"))
    slices = F.explode(F.sequence(F.floor(F.col("from") / size), F.floor(F.col("to") / size))).alias("slice")
    cut = held.where(F.col("from") <= F.col("to")).select("device", slices, "from", "to").select(
        "device", "slice", F.greatest("from", F.col("slice") * size).alias("from"), F.least("to", F.col("slice") * size + size - 1).alias("to")
    )
    # Repeated uses are folded before the shuffle.
    cut = cut.groupBy("device", "slice", "from").agg(F.max("to").alias("to"))

    own = Window.partitionBy("device", "slice").orderBy("from")
    reached = F.max("to").over(own.rowsBetween(Window.unboundedPreceding, -1))
    merged = cut.select("slice", "from", reached.alias("before"), F.greatest(reached, "to").alias("reached"), F.lead("from").over(own).alias("next"))
    begins = F.coalesce(F.col("from") > F.col("before"), F.lit(True))
    # At the end of the hour nothing is taken off: the next hour starts from nothing.
    ends = F.coalesce(F.col("next") > F.col("reached"), F.lit(True)) & (F.col("reached") < F.col("slice") * size + size - 1)
    changes = F.array(
        F.when(begins, F.struct(F.col("from").alias("moment"), F.lit(1).alias("change"))),
        F.when(ends, F.struct((F.col("reached") + 1).alias("moment"), F.lit(-1).alias("change"))),
    )
    changes = merged.select("slice", F.inline(F.array_compact(changes)))
    changes = changes.groupBy("slice", "moment").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("slice").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0))
    counted = changes.select("moment", running.alias("keys"))
    best = F.max(F.struct("keys", (-F.col("moment")).alias("sooner")))
    day = F.date_from_unix_date(F.floor(F.col("moment") / (86_400 * MICROS)).cast("int"))
    peaks = counted.groupBy(day.alias("date")).agg(best["keys"].alias("peak_keys"), F.timestamp_micros(-best["sooner"]).alias("peak_time"))
    return window_days(uses.sparkSession, start, end).join(peaks, "date", "left").na.fill(0, ["peak_keys"])


def reclaim_plan(days: DataFrame, limits: Sequence[int], start: dt.date, end: dt.date) -> DataFrame:
    """What it takes to serve the devices of ``days`` if idle ones lose their key.

    Under a limit a device keeps its key on each active date and for so many
    dates after it; active again later, it is issued a new one.  One row per
    limit: idle_limit_days, peak_keys, peak_date (the earliest, null without
    any key), avg_keys over all dates of the period, issues and reissues.
    """
    spark = days.sparkSession
    active = days.select("device", F.unix_date("day").alias("day")).distinct()
    own = Window.partitionBy("device").orderBy("day")
    active = active.select("day", F.lag("day").over(own).alias("before"), F.lead("day").over(own).alias("after"))
    # Devices with the same gaps around a date are alike under every limit.
    active = active.groupBy("day", (F.col("day") - F.col("before")).alias("since"), (F.col("after") - F.col("day")).alias("until")).count()
    limited = active.withColumn("idle_limit_days", F.explode(F.array(*map(F.lit, limits))))

    new = F.coalesce(F.col("since") > F.col("idle_limit_days"), F.lit(True))
    issued = limited.groupBy("idle_limit_days").agg(F.sum(F.when(new, F.col("count"))).alias("issues"), F.sum(F.when(F.col("since").isNull(), F.col("count"))).alias("firsts"))

    stop = F.col("day") + F.least(F.col("idle_limit_days") + 1, "until")
    changes = F.array(F.struct("day", F.col("count").alias("change")), F.struct(stop.alias("day"), (-F.col("count")).alias("change")))
    changes = limited.select("idle_limit_days", F.inline(changes)).groupBy("idle_limit_days", "day").agg(F.sum("change").alias("change"))
    dates = window_days(spark, start, end).select(F.unix_date("date").alias("day"), F.explode(F.array(*map(F.lit, limits))).alias("idle_limit_days"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("idle_limit_days").orderBy("day"))
    held = dates.join(changes, ["idle_limit_days", "day"], "left").select("idle_limit_days", "day", running.alias("keys"))
    best = F.max(F.struct("keys", (-F.col("day")).alias("sooner")))
    peaks = held.groupBy("idle_limit_days").agg(best["keys"].alias("peak_keys"), best["sooner"].alias("sooner"), F.avg("keys").alias("avg_keys"))
    plan = peaks.join(issued, "idle_limit_days", "left").na.fill(0, ["issues", "firsts"])
    return plan.select(
        "idle_limit_days",
        "peak_keys",
        F.when(F.col("peak_keys") > 0, F.date_from_unix_date(-F.col("sooner"))).alias("peak_date"),
        "avg_keys",
        "issues",
        (F.col("issues") - F.col("firsts")).alias("reissues"),
    )

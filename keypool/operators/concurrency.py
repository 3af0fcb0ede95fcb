"""Peak concurrent key holders: the number that actually sizes a shared key pool.

Daily demand counts customers per day; a pool is sized by how many keys are
held at the same moment.  The logs carry start times only, so a key is taken
to be held for ``hold_minutes`` from each play start (view logs) or timed key
request.  Date-only requests cannot be placed within the day; the devices they
name are added to the peak as an upper bound.  A requesting device holds one
key, whoever uses it.  A playing customer holds one (the view logs carry no
device) unless a device they requested a key for holds it already.

Time is cut into ``slot_minutes`` slots.  The computation is a sweep line:

1. each hold is cut at midnight into pieces of one day;
2. per holder and day, a piece lasts until its end or until the holder's next
   piece begins, so overlapping holds count once (a window partitioned by
   holder and day: a holder with a huge share of rows is spread over the days);
3. every piece adds +1 at its first slot and -1 after its last; these are
   summed per slot (map-side), and the number of holders at a slot is the
   running sum within its day;
4. the daily peak is the largest running value among that day's slots,
   including the day's first slot, so that days without a hold have a peak of 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.functions.catalog import mac_digits
from keypool.functions.dates import request_day, utc_window_filter

# A key request's Date with a clock time: yyyy-mm-dd, a space or T, hh:mm.
TIMED_REQUEST = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2})(?::[0-5]\d(?:\.\d{1,9})?)?\s*$"


def _view_starts(views: DataFrame, slot_seconds: int, rules: DemandRules, lead_days: int) -> DataFrame:
    lo = rules.start - dt.timedelta(days=lead_days)
    plays = views.where(utc_window_filter("Date", lo, rules.end) & F.col("CustomerID").isNotNull())
    return plays.select(
        "CustomerID",
        F.lit(None).cast("string").alias("device"),
        F.floor(F.unix_seconds("Date") / F.lit(slot_seconds)).cast("bigint").alias("slot"),
    )


def _request_starts(requests: DataFrame, slot_minutes: int, rules: DemandRules, lead_days: int) -> DataFrame:
    day = F.regexp_extract("Date", TIMED_REQUEST, 1)
    hour = F.regexp_extract("Date", TIMED_REQUEST, 2).try_cast("int")
    minute = F.regexp_extract("Date", TIMED_REQUEST, 3).try_cast("int")
    parsed = requests.select(
        "CustomerID",
        device_name().alias("device"),
        F.nullif(day, F.lit("")).try_cast("date").alias("day"),
        hour.alias("h"),
        minute.alias("m"),
    )
    lo = rules.start - dt.timedelta(days=lead_days)
    valid = (
        F.col("day").between(F.lit(lo), F.lit(rules.end))
        & F.col("h").between(0, 23)
        & F.col("m").between(0, 59)
    )
    per_day = 24 * 60 // slot_minutes
    slot = F.unix_date("day").cast("bigint") * F.lit(per_day) + F.floor((F.col("h") * 60 + F.col("m")) / F.lit(slot_minutes))
    return parsed.where(valid).select(
        "CustomerID", "device", slot.cast("bigint").alias("slot")
    )


def device_name() -> Column:
    """A request's device: its MAC digits, or the customer where it names none."""
    named = F.coalesce(mac_digits("Mac"), F.upper(F.trim("Mac")))
    return F.coalesce(F.nullif(named, F.lit("0" * 12)), F.concat(F.lit("of customer "), F.col("CustomerID").cast("string")))


def _weighted_holders(starts: DataFrame) -> DataFrame:
    """Holders whose weights add up to the keys held at any moment.

    Each device with a request holds a key.  A playing customer holds one too
    unless one of their own devices does: the customer counts while playing or
    requesting (+1) and not while requesting (-1).
    """
    customer, asked = F.col("CustomerID").cast("string"), F.col("device").isNotNull()
    holder = lambda kind, name, weight: F.struct(F.concat(F.lit(kind), name).alias("holder"), F.lit(weight).alias("weight"))
    holders = F.array(
        F.when(asked, holder("device:", F.col("device"), 1)),
        holder("customer:", customer, 1),
        F.when(asked, holder("asked:", customer, -1)),
    )
    return starts.select("slot", F.explode(holders).alias("h")).where("h is not null").select("slot", "h.*")


def untimed_devices(requests: DataFrame, rules: DemandRules, tasks: int | None = None) -> DataFrame:
    """Per day, devices whose requests have no clock time that day: keys that
    may have been held at the peak on top of those counted."""
    days = requests.select(request_day("Date").alias("date"), device_name().alias("device"), F.col("Date").rlike(TIMED_REQUEST).alias("timed"))
    days = days.where(F.col("date").between(F.lit(rules.start), F.lit(rules.end)))
    days = days.repartition(tasks, "date", "device") if tasks else days
    days = days.groupBy("date", "device").agg(F.max("timed").alias("timed"))
    return days.groupBy("date").agg(F.count_if(~F.col("timed")).alias("untimed"))


def peak_concurrency(
    views: list[DataFrame],
    requests: DataFrame,
    rules: DemandRules = DEFAULT_RULES,
    hold_minutes: int = 120,
    slot_minutes: int = 5,
    tasks: int | None = None,
) -> DataFrame:
    """Per window day: the peak of keys held at once, when it occurs, customers
    starting to hold one that day, and an upper bound with untimed requests.

    ``views`` and ``requests`` hold only rows that need a key: plays of locked
    titles and requests of listed customers.  ``tasks`` is the number of tasks
    that holders and devices are dealt over; Spark chooses it by default.
    """
    if (24 * 60) % slot_minutes or hold_minutes < slot_minutes:
        raise ValueError("slot_minutes must divide a day and not exceed hold_minutes")
    k = -(-hold_minutes // slot_minutes)  # slots covered by one hold
    lead = -(-hold_minutes // (24 * 60))  # days before the window whose holds reach into it
    slot_seconds = slot_minutes * 60
    per_day = 24 * 60 // slot_minutes

    parts = [_view_starts(v, slot_seconds, rules, lead) for v in views]
    parts.append(_request_starts(requests, slot_minutes, rules, lead))
    starts = parts[0]
    for part in parts[1:]:
        starts = starts.unionByName(part)
    starts = _weighted_holders(starts)

    first_day, last_day = (F.unix_date(F.lit(day)) for day in (rules.start, rules.end))
    day_of = lambda slot: F.floor(slot / F.lit(per_day)).cast("int")
    begins, ends = F.col("day") * F.lit(per_day), (F.col("day") + 1) * F.lit(per_day)
    days = F.sequence(day_of(F.col("slot")), day_of(F.col("slot") + F.lit(k - 1)))
    pieces = starts.select("holder", "weight", "slot", F.explode(days).alias("day")).where(F.col("day").between(first_day, last_day))
    pieces = pieces.select(
        "holder",
        "weight",
        "day",
        F.greatest("slot", begins).alias("first"),
        F.least(F.col("slot") + F.lit(k), ends).alias("after"),
        (F.col("slot") >= begins).alias("starts"),
    )
    key = ["holder", "weight", "day"]
    pieces = pieces.repartition(tasks, *key) if tasks else pieces
    by_holder = Window.partitionBy(*key).orderBy("first", "after", "starts")
    # Holds are equally long, so in this order no piece ends before an earlier one.
    new = F.col("starts") & ~F.lag("starts", 1, False).over(by_holder) & F.col("holder").startswith("customer:")
    held = pieces.select(
        "day", "weight", "first", F.least("after", F.lead("first").over(by_holder)).alias("after"), new.cast("int").alias("starting")
    )
    change = lambda slot, d, starting: F.struct(slot.alias("slot"), d.alias("d"), starting.alias("starting"))
    changes = F.array(change(F.col("first"), F.col("weight"), F.col("starting")), change(F.col("after"), -F.col("weight"), F.lit(0)))
    midnights = starts.sparkSession.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("day"))
    midnights = midnights.select("day", begins.cast("bigint").alias("slot"), F.lit(0).alias("d"), F.lit(0).alias("starting"))
    changed = held.select("day", F.explode(changes).alias("c")).select("day", "c.*").unionByName(midnights)
    per_slot = changed.groupBy("day", "slot").agg(F.sum("d").alias("d"), F.sum("starting").alias("starting"))
    within = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    peaks = per_slot.withColumn("held", F.sum("d").over(within)).groupBy(F.date_from_unix_date("day").alias("date")).agg(
        F.max("held").cast("bigint").alias("peak_concurrent_keys"),
        F.min_by("slot", F.struct(-F.col("held"), F.col("slot"))).alias("_peak_slot"),
        F.sum("starting").alias("customers_starting"),
    )
    out = peaks.join(untimed_devices(requests, rules, tasks), "date", "left")
    return out.select(
        "date",
        "peak_concurrent_keys",
        F.timestamp_seconds(F.col("_peak_slot") * F.lit(slot_seconds)).alias("peak_at"),
        F.coalesce(F.col("customers_starting"), F.lit(0)).cast("bigint").alias("customers_starting"),
        (F.col("peak_concurrent_keys") + F.coalesce(F.col("untimed"), F.lit(0))).cast("bigint").alias("upper_bound"),
    )

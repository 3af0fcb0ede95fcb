"""Keys held by devices, against a count at every moment."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keypool.operators.devices import device_days, peak_keys, reclaim_plan

UTC = dt.timezone.utc
START, END = dt.date(2019, 3, 1), dt.date(2019, 3, 6)
SCHEMA = "CustomerID long, Mac string, StartTime timestamp, EndTime timestamp"
SECOND = dt.timedelta(seconds=1)


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2019, 3, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def sessions(seed: int) -> list[tuple]:
    """Made-up sessions; device 1 has a third of them, some never end and some end days later."""
    r = random.Random(seed)
    rows = []
    for i in range(400):
        device = 1 if i % 3 == 0 else r.randint(2, 30)
        mac = r.choice(["00:00:00:00:00:%02x", "00-00-00-00-00-%02X", "0000000000%02x"]) % device
        start = at(-1) + dt.timedelta(minutes=r.randint(0, 8 * 24 * 60))
        end = r.choice([None, start - SECOND, start, start + dt.timedelta(minutes=r.randint(0, 200)), start + dt.timedelta(days=r.randint(0, 3))])
        rows += [(device, mac, start, end)] * r.choice([1, 1, 2])
    return [*rows, (9, "00:00:00:00:00:00", at(2), at(4)), (9, None, at(2), at(4)), (9, "tv", at(2), at(4))]


def brute_peaks(rows):
    holds = [(c, start, max(start, end or start)) for c, mac, start, end in rows if mac and mac not in ("tv", "00:00:00:00:00:00")]
    moments = {at(d) for d in range(6)} | {start for _, start, _ in holds}
    found = {}
    for day in range(6):
        counted = [(-len({c for c, start, end in holds if start <= m <= end}), m) for m in moments if at(day) <= m < at(day + 1)]
        keys, moment = min(counted)
        found[at(day).date()] = (-keys, moment if keys else None)
    return found


@pytest.mark.parametrize("slice_minutes", [15, 60, 1440])
def test_daily_peaks_equal_a_count_at_every_moment(spark, slice_minutes):
    rows = sessions(slice_minutes)
    found = peak_keys(spark.createDataFrame(rows, SCHEMA), START, END, slice_minutes).selectExpr("date", "peak_keys", "unix_seconds(peak_time) AS t").collect()
    assert {r.date: (r.peak_keys, r.t and dt.datetime.fromtimestamp(r.t, UTC)) for r in found} == brute_peaks(rows)


def test_a_key_is_held_at_both_ends(spark):
    rows = [(1, "0" * 11 + "1", at(0, 10), at(0, 11)), (2, "0" * 11 + "2", at(0, 11), at(0, 12)), (3, "0" * 11 + "3", at(1, 23), at(2))]
    found = {r.date.day: r.peak_keys for r in peak_keys(spark.createDataFrame(rows, SCHEMA), START, END).collect()}
    assert found == {1: 2, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_reclaim_plan_equals_day_by_day_count(spark):
    rows = sessions(7)
    days = device_days(spark.createDataFrame(rows, SCHEMA), START, END)
    active: dict[str, set] = {}
    for r in days.collect():
        active.setdefault(r.device, set()).add((r.day - START).days)
    for row in reclaim_plan(days, [0, 1, 3, 30], START, END).collect():
        limit = row.idle_limit_days
        held = [sum(any(0 <= d - a <= limit for a in own) for own in active.values()) for d in range(6)]
        new = sum(not any(0 < a - b <= limit for b in own) for own in active.values() for a in own)
        assert (row.peak_keys, (row.peak_date - START).days, row.avg_keys) == (max(held), held.index(max(held)), pytest.approx(sum(held) / 6))
        assert (row.issues, row.reissues) == (new, new - len(active))
    empty = reclaim_plan(days.limit(0), [0, 7], START, END).collect()
    assert [(r.peak_keys, r.peak_date, r.issues, r.reissues) for r in empty] == [(0, None, 0, 0)] * 2

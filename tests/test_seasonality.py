"""Seasonal model and level shifts: known effects come back, and fits equal numpy's."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from keypool.operators.seasonality import event_days, expected_demand, fit_seasonality
from keypool.operators.shifts import shift_periods, starts_after

START = dt.date(2019, 1, 1)
WEEKLY = [-30, -20, -10, 0, 5, 35, 20]  # Monday to Sunday
YEARLY = [60, 50, 40, 30, 20, 10, -10, -20, -30, -40, -50, -60]
# Made-up calendar: a yearly festival, spelled in two ways, and two events that always fall together.
EVENTS = [
    (1, "Festival", "2019-05-06", "2019-05-09"),
    (2, " FESTIVAL ", "2020-05-11", "2020-05-14"),
    (3, "Festival", "2021-05-10", None),
    (4, "cup", "2020-08-01", "2020-08-10"),
    (5, "Final", "2020-08-01", "2020-08-10"),
    (6, "Fair", "2021-03-01", "2021-03-02"),
]


def daily(spark, values, start=START):
    rows = [(start + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, drm_keys_needed bigint")


def calendar(spark):
    table = spark.createDataFrame(EVENTS, "EventID long, Name string, FirstDay string, LastDay string")
    return event_days(table.withColumns({c: table[c].cast("date") for c in ("FirstDay", "LastDay")}))


def model_value(day: dt.date) -> float:
    festival = day in {dt.date(2019, 5, d) for d in range(6, 10)} | {dt.date(2020, 5, d) for d in range(11, 15)} | {dt.date(2021, 5, 10)}
    cup = dt.date(2020, 8, 1) <= day <= dt.date(2020, 8, 10)
    return 1000 + 2 * (day - START).days + WEEKLY[day.weekday()] + YEARLY[day.month - 1] + 100 * festival - 40 * cup


def test_known_effects_come_back(spark):
    days = [START + dt.timedelta(days=i) for i in range(731)]
    events = calendar(spark)
    model = fit_seasonality(daily(spark, [model_value(d) for d in days]), events, START)
    effects = {(r.component, r.label): r.effect for r in model.effects.collect()}
    assert effects["trend", "level"] == pytest.approx(1000)
    assert effects["trend", "slope"] == pytest.approx(2)
    assert effects["weekday", "Saturday"] == pytest.approx(35)
    assert effects["month", "December"] == pytest.approx(-60)
    assert effects["event", "festival"] == pytest.approx(100)
    assert [effects["event", name] for name in ("cup", "final")] == pytest.approx([-20, -20])
    assert ("event", "fair") not in effects
    assert model.residual_sd == pytest.approx(0, abs=1e-6)
    ahead = daily(spark, [0] * 365, dt.date(2021, 1, 1))
    for r in expected_demand(ahead, events, model).collect():
        assert r.expected_keys == pytest.approx(model_value(r.date))
        assert r.weekday_effect == pytest.approx(WEEKLY[r.date.weekday()])
        assert r.event_effect == pytest.approx(100 if r.date == dt.date(2021, 5, 10) else 0)


def test_noisy_fit_equals_numpy(spark):
    random = np.random.default_rng(3)
    days = [START + dt.timedelta(days=i) for i in range(731)]
    values = [round(model_value(d) + random.normal(0, 50)) for d in days]
    model = fit_seasonality(daily(spark, values), calendar(spark), START)
    festival = [(model_value(d) - 1000 - 2 * i - WEEKLY[d.weekday()] - YEARLY[d.month - 1]) == 100 for i, d in enumerate(days)]
    cup = [dt.date(2020, 8, 1) <= d <= dt.date(2020, 8, 10) for d in days]
    columns = [np.arange(731), festival, cup, *(np.array([d.weekday() == w for d in days]) for w in range(7)), *(np.array([d.month == m for d in days]) for m in range(1, 13))]
    x = np.column_stack(columns).astype(float)
    fitted = x @ np.linalg.lstsq(x, np.array(values, float), rcond=None)[0]
    assert model.residual_sd == pytest.approx(np.std(np.array(values) - fitted, ddof=1), rel=1e-9)
    found = expected_demand(daily(spark, values), calendar(spark), model).orderBy("date").collect()
    assert np.allclose([r.expected_keys for r in found], fitted, rtol=1e-9)


def brute_division(values, weekdays, least):
    """The best starts by fitting every division with numpy."""
    best = None
    for later in starts_after(0, len(values), least):
        starts = (0, *later)
        ends = (*later, len(values))
        x = np.column_stack([*(np.array([a <= i < b for i in range(len(values))]) for a, b in zip(starts, ends)), *(weekdays == w for w in range(7))]).astype(float)
        effect = np.linalg.lstsq(x, values, rcond=None)[0]
        left = float(((values - x @ effect) ** 2).sum())
        score = len(values) * math.log(left / len(values)) + 3 * len(starts) * math.log(len(values))
        if best is None or (round(score, 9), len(starts), starts) < best[:3]:
            best = (round(score, 9), len(starts), starts, effect)
    return best


def test_every_division_is_weighed(spark):
    assert sum(1 for _ in starts_after(0, 60, 7)) == 77_519
    random = np.random.default_rng(8)
    values = np.array([round(500 + 60 * (i > 12) - 90 * (i > 24) + WEEKLY[i % 7] + random.normal(0, 15)) for i in range(35)], float)
    weekdays = np.array([(START + dt.timedelta(days=i)).weekday() for i in range(35)])
    _, count, starts, effect = brute_division(values, weekdays, 7)
    found = shift_periods(daily(spark, values)).orderBy("period").collect()
    assert [(r.first_day - START).days for r in found] == list(starts)
    assert [r.shift_keys for r in found[1:]] == pytest.approx(np.diff(effect[:count]))
    assert [r.avg_keys for r in found] == pytest.approx([values[a:b].mean() for a, b in zip(starts, (*starts[1:], 35))])


@pytest.mark.parametrize("shift", [7, 31, 53])
def test_one_shift_is_found_on_its_day(spark, shift):
    found = shift_periods(daily(spark, [500 + WEEKLY[i % 7] + 80 * (i >= shift) for i in range(60)])).orderBy("period").collect()
    assert [(r.first_day - START).days for r in found] == [0, shift]
    assert found[0].shift_keys is None and found[1].shift_keys == pytest.approx(80)


def test_steady_and_short_series_are_one_period(spark):
    for values in ([500 + WEEKLY[i % 7] for i in range(60)], [0] * 60, [5, 9, 1]):
        found = shift_periods(daily(spark, values)).collect()
        assert [(r.period, r.days, r.shift_keys) for r in found] == [(1, len(values), None)]
    assert shift_periods(daily(spark, []).limit(0)).count() == 0

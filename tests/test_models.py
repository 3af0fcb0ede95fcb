"""Forecasts, regression and concurrency against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math
import re
import os

import numpy as np
import pytest

from keypool.functions.dates import calendar_columns
from keypool.operators import arima
from keypool.operators import concurrency
from keypool.operators import forecast as FC
from keypool.config import DemandRules
from tests.fixtures import frames, ts


def series(spark, values, start=dt.date(2020, 4, 3), seg=None):
    rows = [(start + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, drm_keys_needed bigint")
    return df.select("date", "drm_keys_needed", *calendar_columns("date"))


def weekly_values(n=60, seed=5):
    rng = np.random.default_rng(seed)
    week = np.array([10, 0, -5, -4, -3, 2, 12])
    return [int(500 + week[i % 7] + 0.8 * i + rng.normal(0, 15)) for i in range(n)]


def test_seasonal_ar1_matches_numpy(spark):
    y = np.array(weekly_values(), dtype=float)
    z = y[7:] - y[:-7]
    x, t = z[:-1], z[1:]
    phi, c = np.polyfit(x, t, 1)
    expected, zc = [], z[-1]
    for h in range(1, 8):
        zc = c + phi * zc
        expected.append(y[len(y) - 7 + h - 1] + zc)
    got = FC.seasonal_ar1_forecast(series(spark, y)).orderBy("step").collect()
    assert [r.step for r in got] == list(range(1, 8))
    assert got[0].date == dt.date(2020, 4, 3) + dt.timedelta(days=60)
    assert all(math.isclose(r.forecast_keys, e, rel_tol=1e-9) for r, e in zip(got, expected))


def test_seasonal_ar1_constant_lag_falls_back_to_naive(spark):
    y = [100 + (i % 7) for i in range(30)]  # z is identically 0
    got = FC.seasonal_ar1_forecast(series(spark, y)).orderBy("step").collect()
    assert [r.forecast_keys for r in got] == [float(v) for v in y[-7:]]


def exact_loglik(w, phi):
    n = len(w)
    idx = np.arange(n)
    r = phi ** np.abs(idx[:, None] - idx[None, :]) / (1 - phi * phi)
    rinv = np.linalg.inv(r)
    one = np.ones(n)
    mu = one @ rinv @ w / (one @ rinv @ one)
    e = w - mu
    s2 = e @ rinv @ e / n
    _, logdet = np.linalg.slogdet(r)
    return -n / 2 * (math.log(2 * math.pi * s2) + 1) - logdet / 2, mu, s2


def test_arima_ml_matches_direct_likelihood(spark):
    y = np.array(weekly_values(seed=11), dtype=float)
    w = y[7:] - y[:-7]
    grid = np.arange(-0.99, 0.9901, 0.001)
    scores = [exact_loglik(w, p)[0] for p in grid]
    best = grid[int(np.argmax(scores))]
    ll, mu, s2 = exact_loglik(w, best)
    fit = arima.fit_seasonal_ar1_ml(series(spark, y)).first()
    assert abs(fit.phi - best) <= 0.002
    assert fit.loglik >= ll - 1e-6
    ll_at_fit, mu_at_fit, s2_at_fit = exact_loglik(w, fit.phi)
    assert math.isclose(fit.loglik, ll_at_fit, rel_tol=1e-9)
    assert math.isclose(fit.mu, mu_at_fit, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(fit.sigma2, s2_at_fit, rel_tol=1e-9)
    fc = arima.forecast_seasonal_ar1_ml(series(spark, y)).orderBy("step").collect()
    h1 = y[-7] + fit.mu + fit.phi * (w[-1] - fit.mu)
    assert math.isclose(fc[0].forecast_keys, h1, rel_tol=1e-9)
    assert fc[0].lower_95 < fc[0].forecast_keys < fc[0].upper_95


def test_subscriber_regression_matches_numpy(spark):
    days = [dt.date(2020, 4, 3) + dt.timedelta(days=i) for i in range(10)]
    y = [5, 6, 6, 8, 9, 9, 11, 12, 12, 14]
    daily = spark.createDataFrame(list(zip(days, y)), "date date, drm_keys_needed bigint")
    # Contracts begun: two before the window, then one every other day.
    starts = [(dt.date(2020, 3, 1), 2)] + [(days[i], 1) for i in range(0, 10, 2)]
    added = spark.createDataFrame(starts, "date date, added bigint")
    x = [2 + sum(1 for j in range(0, 10, 2) if j <= i) for i in range(10)]
    slope, intercept = np.polyfit(x, y, 1)
    pred = np.polyval([slope, intercept], x)
    r2 = 1 - ((np.array(y) - pred) ** 2).sum() / ((np.array(y) - np.mean(y)) ** 2).sum()
    got = FC.subscriber_regression(daily, added).first()
    assert got.days == 10
    assert math.isclose(got.slope, slope, rel_tol=1e-9) and math.isclose(got.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(got.r2, r2, rel_tol=1e-9)
    assert math.isclose(got.projected_keys, intercept + slope * 1.1 * x[-1], rel_tol=1e-9)


def test_subscriber_regression_constant_contracts_is_null(spark):
    days = [dt.date(2020, 4, 3) + dt.timedelta(days=i) for i in range(5)]
    daily = spark.createDataFrame([(d_, i) for i, d_ in enumerate(days)], "date date, drm_keys_needed bigint")
    added = spark.createDataFrame([(dt.date(2020, 1, 1), 3)], "date date, added bigint")
    got = FC.subscriber_regression(daily, added).first()
    assert (got.slope, got.intercept, got.r2, got.projected_keys) == (None, None, None, None)


def brute_peaks(holds, day, slot_minutes, k):
    """Peak distinct holders per slot of ``day`` by enumeration."""
    per_day = 24 * 60 // slot_minutes
    base = (day - dt.date(1970, 1, 1)).days * per_day
    best = 0
    for s in range(base, base + per_day):
        held = {h for h, start in holds if start <= s < start + k}
        best = max(best, len(held))
    return best


def test_concurrency_matches_enumeration(spark):
    views = [
        (1, 10, "2020-04-03 10:00:00"),
        (1, 10, "2020-04-03 10:30:00"),  # same customer, overlapping hold
        (2, 10, "2020-04-03 11:00:00"),
        (3, 10, "2020-04-03 11:55:00"),
        (4, 10, "2020-04-02 23:30:00"),  # carried over midnight
        (5, 10, "2020-04-04 09:00:00"),
    ]
    requests = [
        (7, "2020-04-03 11:10:00", "AA"),
        (7, "2020-04-03", "AA"),  # date only: not placed
        (8, "2020-04-03T11:20", "BB"),
    ]
    t = frames(spark, views_a=views, views_b=[], requests=requests)
    rules = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 4))
    got = {
        r.date: r.peak_concurrent_keys
        for r in concurrency.peak_concurrency([t["view_log_a"], t["view_log_b"]], t["key_requests"], rules).collect()
    }
    slot = 5
    k = 120 // slot
    holds = []
    for c, _, when in views:
        stamp = ts(when)
        holds.append((f"c{c}", int(stamp.timestamp()) // (slot * 60)))
    holds.append(("dAA", int(ts("2020-04-03 11:10:00").timestamp()) // (slot * 60)))
    holds.append(("dBB", int(ts("2020-04-03 11:20:00").timestamp()) // (slot * 60)))
    expected = {day: brute_peaks(holds, day, slot, k) for day in (dt.date(2020, 4, 3), dt.date(2020, 4, 4))}
    assert got == expected
    assert expected[dt.date(2020, 4, 3)] == 5


def data_dir(root, name):
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} not found")
    return path


def test_approx_daily_demand_within_bound(spark, root):
    from keypool.plans import demand

    folder = data_dir(root, "sf0.01")
    exact = {r.date: r.drm_keys_needed for r in demand.daily_demand_build(spark, folder).collect()}
    approx = {r.date: r.approx_keys_needed for r in demand.approx_daily_demand(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_request_profile_within_bound(spark, root):
    from keypool.plans import profiling

    folder = data_dir(root, "sf0.01")
    exact = profiling.request_log_profile(spark, folder).first()
    approx = profiling.approx_request_profile(spark, folder).first()
    assert abs(approx.approx_unique_customers - exact.unique_customers) <= 0.05 * exact.unique_customers
    assert abs(approx.approx_unique_devices - exact.unique_devices) <= 0.05 * exact.unique_devices


def test_approx_quartiles_within_rank_bound(spark, root):
    from keypool.plans import demand, outliers

    folder = data_dir(root, "sf0.01")
    values = sorted(r.drm_keys_needed for r in demand.daily_demand_build(spark, folder).collect())
    n = len(values)
    got = outliers.approx_quartile_fences(spark, folder).first()
    for p, q in ((0.25, got.q1), (0.5, got.median_val), (0.75, got.q3)):
        target = math.ceil(p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == q]
        assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)
    assert got.iqr_upper == got.q3 + 1.5 * (got.q3 - got.q1)


def test_backtest_matches_numpy_refits(spark):
    y = np.array(weekly_values(n=45, seed=3), dtype=float)
    train, horizon = 28, 7
    expected = {}
    for o in range(train - 1, len(y) - horizon):
        w = y[o - train + 1 : o + 1]
        z = w[7:] - w[:-7]
        phi, c = np.polyfit(z[:-1], z[1:], 1)
        zc = z[-1]
        for h in range(1, horizon + 1):
            zc = c + phi * zc
            expected[(o, h)] = w[len(w) - 7 + h - 1] + zc - y[o + h]
    start = dt.date(2020, 4, 3)
    rows = FC.seasonal_ar1_backtest(series(spark, y, start=start)).collect()
    got = {((r.origin - start).days, r.step): r.error for r in rows}
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-7) for k, v in expected.items())
    acc = {r.step: r for r in FC.backtest_accuracy(FC.seasonal_ar1_backtest(series(spark, y, start=start))).collect()}
    assert acc[1].origins == len(y) - horizon - train + 1
    assert math.isclose(acc[1].mae, np.mean([abs(v) for (o, h), v in expected.items() if h == 1]), rel_tol=1e-9)


def test_sketches_merge_across_refreshes(spark, root):
    from pyspark.sql import functions as F

    from keypool.operators import demand as D
    from keypool.plans.demand import sources_of
    from keypool.sources.tables import read_inputs

    inputs = read_inputs(spark, data_dir(root, "sf0.01"))
    whole = {r.date: r.approx_keys_needed for r in D.estimate_from_sketches(D.daily_sketches(sources_of(inputs))).collect()}

    def half(frame, keep):
        return frame.where((F.xxhash64(*frame.columns) % 2 == 0) == keep)

    parts = []
    for keep in (True, False):
        split = type(inputs)(inputs.catalog, inputs.subscriptions, half(inputs.requests, keep),
                             half(inputs.views_a, keep), half(inputs.views_b, keep))
        parts.append(D.daily_sketches(sources_of(split)))
    merged = {r.date: r.approx_keys_needed for r in D.estimate_from_sketches(parts[0].unionByName(parts[1])).collect()}
    assert merged == whole


def test_arima_leaves_out_series_without_a_likelihood_maximum(spark):
    steady = [100 + (i % 7) for i in range(30)]  # weekly differences all zero
    assert arima.fit_seasonal_ar1_ml(series(spark, steady)).count() == 0
    rows = arima.forecast_seasonal_ar1_ml(series(spark, steady)).orderBy("step").collect()
    assert [r.forecast_keys for r in rows] == [100.0 + (i % 7) for i in range(30, 37)]
    growing = [10 * (i // 7) + (i % 7) for i in range(28)]
    rows = arima.forecast_seasonal_ar1_ml(series(spark, growing)).orderBy("step").collect()
    assert [r.forecast_keys for r in rows] == [40.0 + i for i in range(7)] and rows[0].phi is None
    short = weekly_values(n=9)
    assert arima.fit_seasonal_ar1_ml(series(spark, short)).count() == 0


def test_concurrency_counts_keys_not_holders(spark):
    requests = [
        (1, "2020-04-03 10:10:00", "00:1a:2b:3c:4d:5e"),  # the customer also plays: one key
        (2, "2020-04-03 10:10:00", "00-1A-2B-3C-4D-5E"),  # the same device, spelled differently
        (3, "2020-04-03", "00:00:00:00:00:01"),  # no clock time: upper bound only
        (4, "2020-04-03 25:10:00", "00:00:00:00:00:02"),  # no such time: not a request day
    ]
    t = frames(spark, views_a=[(1, 10, "2020-04-03 10:00:00"), (5, 10, "2020-04-03 10:00:00")], views_b=[], requests=requests)
    rules = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 3))
    row = concurrency.peak_concurrency([t["view_log_a"]], t["key_requests"], rules).first()
    assert row.peak_concurrent_keys == 2 and row.upper_bound == 3


def test_concurrency_report_also_sizes_for_untimed_requests(spark, tmp_path):
    from keypool.plans.capacity import concurrency_capacity_report

    requests = [
        (1, "2020-04-03 10:10:00", "00:00:00:00:00:01"),
        (1, "2020-04-04", "00:00:00:00:00:01"),
        (1, "2020-04-04", "00:00:00:00:00:02"),
        (1, "2020-04-04", "00:00:00:00:00:03"),
    ]
    tables = frames(spark, views_a=[], views_b=[], requests=requests)
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rules = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 4))
    timed, bound = concurrency_capacity_report(spark, str(tmp_path), rules=rules).collect()
    assert (timed.measure, timed.peak_day_ever, timed.avg_daily_demand) == ("peak_concurrent_keys", 1, 1)
    assert (bound.measure, bound.peak_day_ever, bound.avg_daily_demand) == ("upper_bound", 3, 2)
    assert bound.recommended_ceiling > timed.recommended_ceiling


def test_concurrency_report_takes_more_tasks_for_longer_logs(spark, monkeypatch, capsys):
    from keypool.plans import capacity
    from keypool.sources.tables import Inputs

    views = [(i, 10, f"2020-04-03 {i:02}:00:00") for i in range(1, 13)]
    t = frames(spark, views_a=views, views_b=[], requests=[(1, "2020-04-03 10:10:00", "00:00:00:00:00:01")])
    inputs = Inputs(t["title_catalog"], t["service_subscriptions"], t["key_requests"], t["view_log_a"], t["view_log_b"])
    rules = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 3))
    whole = capacity.key_peaks(inputs, rules, 120).collect()
    monkeypatch.setattr(capacity, "TASK_ROWS", 2)
    split = capacity.key_peaks(inputs, rules, 120)
    assert split.collect() == whole
    split.explain()
    assert re.search(r"hashpartitioning\(holder\S* weight\S* day\S* 8\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_concurrency_holds_of_more_than_a_day(spark):
    views = [(1, 10, "2020-04-02 23:00:00"), (1, 10, "2020-04-03 01:00:00"), (2, 10, "2020-04-03 12:00:00")]
    t = frames(spark, views_a=views, views_b=[], requests=[])
    rules = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 6))
    rows = concurrency.peak_concurrency([t["view_log_a"]], t["key_requests"], rules, hold_minutes=36 * 60).orderBy("date").collect()
    assert [(r.peak_concurrent_keys, r.customers_starting) for r in rows] == [(2, 2), (2, 0), (0, 0), (0, 0)]

"""Statistics, outliers and capacity on small series with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from keypool.config import Capacity
from keypool.functions.dates import calendar_columns
from keypool.operators import capacity as C
from keypool.operators import outliers as O
from keypool.operators import series as S

SERIES_1 = [100, 120, 125, 98, 96, 99, 101, 104, 122, 200, 97, 95, 60, 102]
SERIES_2 = [10] * 5 + [20] * 5 + [34]


def make_series(spark, start: dt.date, values, by=None):
    rows = [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, drm_keys_needed bigint")
    return df.select("date", "drm_keys_needed", *calendar_columns("date"))


def close(a, b, tol=1e-4):
    return a is not None and math.isclose(a, b, abs_tol=tol)


@pytest.fixture(scope="module")
def s1(spark):
    return make_series(spark, dt.date(2020, 4, 24), SERIES_1)


@pytest.fixture(scope="module")
def s2(spark):
    return make_series(spark, dt.date(2020, 4, 3), SERIES_2)


def test_fences_series_1(s1):
    f = O.outlier_fences(s1).first()
    assert close(f.mean_val, 108.5) and close(f.std_val, 30.6010)
    assert (f.q1, f.median_val, f.q3) == (97, 100, 120)
    assert close(f.sigma2_lower, 47.2979) and close(f.sigma2_upper, 169.7021)
    assert (f.iqr_lower, f.iqr_upper) == (62.5, 154.5)


def test_flags_series_1(s1):
    flags = {r.drm_keys_needed: (r.sigma2_flag, r.iqr_flag) for r in O.outlier_flags(s1).collect()}
    assert flags.pop(200) == ("HIGH", "HIGH")
    assert flags.pop(60) == ("Normal", "LOW")
    assert set(flags.values()) == {("Normal", "Normal")}
    report = O.outlier_report(O.outlier_flags(s1)).collect()
    assert [r.drm_keys_needed for r in report] == [200, 60]
    assert report[0].analysis_note == "BOTH FLAG — strong outlier"
    assert report[1].analysis_note == "METHODS DISAGREE — investigate"
    summary = [tuple(r) for r in O.outlier_summary(O.outlier_flags(s1)).collect()]
    assert summary == [("HIGH", "HIGH", 1, 200.0), ("Normal", "LOW", 1, 60.0)]


def test_monthly_and_weekend_series_1(s1):
    rows = S.monthly_trend(s1).collect()
    assert [(r.month_num, r.days_in_month, r.avg_keys) for r in rows] == [(4, 7, 106.0), (5, 7, 111.0)]
    assert rows[0].mom_change_pct is None and rows[1].mom_change_pct == 5.5
    split = {r.day_type: r.avg_keys for r in S.weekend_split(s1).collect()}
    assert split == {"Weekend": 142.0, "Weekday": 95.0}
    p = S.weekend_premium(s1).first()
    assert close(p.weekend_avg, 141.75) and close(p.baseline_avg, 93.5)
    assert close(p.premium_pct, (141.75 - 93.5) * 100 / 93.5)


def test_rolling_series_1(s1):
    rows = S.rolling_average(s1).collect()
    assert [r.rolling_7day_avg for r in rows[:4]] == [100.0, 110.0, 115.0, 111.0]
    assert rows[-1].rolling_7day_avg == 111.0
    # The last 14-row mean is the series mean, 108.5, rounded half away from zero.
    assert rows[-1].rolling_14day_avg == 109.0


def test_capacity_series_1(s1):
    cap = Capacity(held=1000, quota=1200)
    c = C.capacity_summary(s1, cap).first()
    assert (c.recommended_ceiling, c.estimated_excess_keys, c.excess_pct, c.peak_utilization_pct) == (
        204.0, 796.0, 79.6, 20.0,
    )


def test_series_2_disagreement_and_unclamped_fence(s2):
    f = O.outlier_fences(s2).first()
    assert close(f.mean_val, 16.7273) and close(f.std_val, 7.6038)
    assert (f.q1, f.median_val, f.q3) == (10, 20, 20)
    assert close(f.sigma2_upper, 31.9349) and f.iqr_upper == 35.0 and f.iqr_lower == -5.0
    last = O.outlier_flags(s2).orderBy("date").collect()[-1]
    assert (last.drm_keys_needed, last.sigma2_flag, last.iqr_flag) == (34, "HIGH", "Normal")


def test_value_on_fence_is_normal(spark):
    # q1 = 10, q3 = 20, upper IQR fence exactly 35.
    s = make_series(spark, dt.date(2020, 4, 3), [10, 10, 20, 20, 35, 10, 20, 10])
    f = O.outlier_fences(s).first()
    assert f.iqr_upper == 35.0
    flags = {r.drm_keys_needed: r.iqr_flag for r in O.outlier_flags(s).collect()}
    assert flags[35] == "Normal"


def test_single_day_and_constant_series(spark):
    one = make_series(spark, dt.date(2020, 4, 3), [7])
    f = O.outlier_fences(one).first()
    assert f.std_val is None and f.sigma2_upper is None
    assert {r.sigma2_flag for r in O.outlier_flags(one).collect()} == {"Normal"}
    c = C.capacity_summary(one).first()
    assert c.std_deviation is None and c.recommended_ceiling is None and c.excess_pct is None
    cov = C.ceiling_coverage(one).first()
    assert cov.days == 1 and cov.sigma_coverage_pct is None
    const = make_series(spark, dt.date(2020, 4, 3), [5] * 9)
    assert {(r.sigma2_flag, r.iqr_flag) for r in O.outlier_flags(const).collect()} == {("Normal", "Normal")}
    assert S.peak_day(const).first().peak_date == dt.date(2020, 4, 3)


def test_empty_series(spark):
    empty = make_series(spark, dt.date(2020, 4, 3), []).where(F.lit(False))
    s = S.demand_summary(empty).first()
    assert s.total_days == 0 and s.mean_daily_keys is None
    assert S.weekday_profile(empty).count() == 0
    tiers = C.drawdown_utilization(empty).collect()
    assert [r.days_over for r in tiers] == [0, 0, 0, 0]


def test_zero_mean_month_and_two_years(spark):
    rows = [(dt.date(2019, 4, 1), 0), (dt.date(2019, 4, 2), 0), (dt.date(2019, 5, 1), 5), (dt.date(2020, 4, 1), 8)]
    df = spark.createDataFrame(rows, "date date, drm_keys_needed bigint").select(
        "date", "drm_keys_needed", *calendar_columns("date")
    )
    by_year = S.monthly_trend(df, by_year=True).collect()
    assert [(r.year, r.month_num) for r in by_year] == [(2019, 4), (2019, 5), (2020, 4)]
    assert by_year[0].mom_change_pct is None and by_year[1].mom_change_pct is None
    assert by_year[2].mom_change_pct == 60.0
    merged = S.monthly_trend(df).collect()
    assert [(r.month_num, r.days_in_month) for r in merged] == [(4, 3), (5, 1)]


def test_cutover_day_starts_second_period(spark):
    s = make_series(spark, dt.date(2020, 4, 21), [1, 2, 3, 4])
    got = {r.period: r.days for r in S.period_comparison(s).collect()}
    assert got == {"Pre-Reopening (Lockdown)": 2, "Post-Reopening": 2}


def test_segments_equal_separate_runs(spark, s1, s2):
    both = s1.withColumn("seg", F.lit("one")).unionByName(s2.withColumn("seg", F.lit("two")))
    joint = {(r.seg, r.date): (r.sigma2_flag, r.iqr_flag) for r in O.outlier_flags(both, by=["seg"]).collect()}
    alone = {("one", r.date): (r.sigma2_flag, r.iqr_flag) for r in O.outlier_flags(s1).collect()}
    alone |= {("two", r.date): (r.sigma2_flag, r.iqr_flag) for r in O.outlier_flags(s2).collect()}
    assert joint == alone


def _rows(df, drop=()):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect())


def test_every_series_operator_by_segment_equals_separate_runs(spark, s1, s2):
    both = s1.withColumn("seg", F.lit("one")).unionByName(s2.withColumn("seg", F.lit("two")))
    cap = Capacity()
    ops = {
        "summary": lambda df, by=(): S.demand_summary(df, cap, by),
        "weekday": lambda df, by=(): S.weekday_profile(df, by),
        "monthly": lambda df, by=(): S.monthly_trend(df, by=by),
        "weekend": lambda df, by=(): S.weekend_split(df, cap, by),
        "premium": lambda df, by=(): S.weekend_premium(df, cap, by),
        "peak": lambda df, by=(): S.peak_day(df, by),
        "weekly": lambda df, by=(): S.weekly_summary(df, by),
        "rolling": lambda df, by=(): S.rolling_average(df, cap, by),
        "period": lambda df, by=(): S.period_comparison(df, cap, by),
        "fences": lambda df, by=(): O.outlier_fences(df, cap, by),
        "capacity": lambda df, by=(): C.capacity_summary(df, cap, by),
        "coverage": lambda df, by=(): C.ceiling_coverage(df, cap, by),
        "drawdown": lambda df, by=(): C.drawdown_utilization(df, cap, by),
        "feed": lambda df, by=(): C.dashboard_feed(df, cap, by),
    }
    for name, op in ops.items():
        joint = op(both, by=["seg"])
        for seg, alone in (("one", s1), ("two", s2)):
            part = joint.where(F.col("seg") == seg)
            assert _rows(part, drop=("seg",)) == _rows(op(alone)), name

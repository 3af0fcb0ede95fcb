"""Capacity jobs: utilization, ceiling, coverage, drawdown and the dashboard feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES, Capacity, DemandRules
from keypool.functions.dates import calendar_columns
from keypool.operators import capacity as C
from keypool.operators import concurrency, devices
from keypool.operators import series as S
from keypool.operators.demand import gap_filled, listed_customers, locked_titles, title_savings
from keypool.operators.outliers import outlier_flags, outlier_report
from keypool.plans.demand import daily_series, saved_series
from keypool.session import run_dir
from keypool.sources.tables import Inputs, read_inputs, read_table, save_table

# Jobs of this module, for the command-line runner.
JOBS = (
    "capacity_summary",
    "capacity_planning_report",
    "ceiling_coverage",
    "drawdown_utilization",
    "drawdown_monitor",
    "daily_dashboard_feed",
    "concurrent_key_demand",
    "concurrency_capacity_report",
    "idle_key_devices",
    "key_reclaim_plan",
    "unlock_savings",
    "full_year_confirmation",
)

FEED_TABLE = "daily_dashboard_feed"

# Period that the session logs cover.
SESSIONS_START, SESSIONS_END = dt.date(2019, 1, 1), dt.date(2020, 12, 31)
# Days without use after which a device could lose its key.
IDLE_LIMITS = (0, 7, 30, 90, 365)

# Rows of the logs, about, that one task of the concurrency report handles.
TASK_ROWS = 1_000_000

# First day and keys held of each stage of the proposed drawdown.
DRAWDOWN_PLAN = (
    (dt.date(2020, 4, 3), 334_000),
    (dt.date(2020, 4, 18), 80_000),
    (dt.date(2020, 5, 3), 40_000),
    (dt.date(2020, 5, 18), 20_000),
)


def capacity_report(series: DataFrame, out_dir: str, cap: Capacity = DEFAULT_CAPACITY) -> DataFrame:
    """The one-row capacity summary; rolling means and the period split are saved beside it."""
    save_table(S.rolling_average(series, cap), "rolling_average", f"{out_dir}/rolling_average")
    save_table(S.period_comparison(series, cap), "period_comparison", f"{out_dir}/period_comparison")
    return C.capacity_summary(series, cap)


def capacity_planning_report(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Observed demand against keys held and quota, the ceiling and the excess.

    Also delivers the per-day rolling averages and the before/after-cutover
    comparison as tables.  The series is built and saved once; the three
    outputs are computed from the saved table.

    Columns: avg_daily_demand, std_deviation, peak_day_ever, keys_currently_held,
    total_quota, peak_utilization_pct, recommended_ceiling, estimated_excess_keys,
    excess_pct.
    """
    return capacity_report(saved_series(spark, folder, rules), run_dir(spark, "tables"), cap)


def capacity_summary(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """The one-row result of ``capacity_planning_report`` without writing tables.

    Columns: avg_daily_demand, std_deviation, peak_day_ever, keys_currently_held,
    total_quota, peak_utilization_pct, recommended_ceiling, estimated_excess_keys,
    excess_pct.
    """
    return C.capacity_summary(daily_series(read_inputs(spark, folder), rules), cap)


def ceiling_coverage(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Share of days covered by the 2-sigma level and by the buffered ceiling.

    Columns: days, sigma_coverage_pct, ceiling_coverage_pct.
    """
    return C.ceiling_coverage(daily_series(read_inputs(spark, folder), rules), cap)


def drawdown_utilization(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Utilization and days over each proposed holding tier.

    Columns: tier, avg_utilization_pct, peak_utilization_pct, days_over.
    """
    return C.drawdown_utilization(daily_series(read_inputs(spark, folder), rules), cap)


def drawdown_monitor(
    spark: SparkSession,
    folder: str,
    *,
    rules: DemandRules = DEFAULT_RULES,
    cap: Capacity = DEFAULT_CAPACITY,
    plan: Sequence[tuple[dt.date, int]] = DRAWDOWN_PLAN,
) -> DataFrame:
    """Each stage of a phased drawdown: how full the pool was, and whether the next cut is safe.

    ``plan`` lists each stage's first day and keys held.  Columns: stage,
    keys_held, first_day, last_day, avg_utilization_pct, peak_utilization_pct,
    days_over, safe_ceiling, next_cut_safe.
    """
    filled = gap_filled(daily_series(read_inputs(spark, folder), rules), rules)
    return C.drawdown_stages(filled, plan, rules.end, cap).orderBy("stage")


def daily_dashboard_feed(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """One row per day for the dashboard, written as the table it reads.

    Columns: date, drm_keys_needed, rolling_7day_avg, sigma2_flag, iqr_flag,
    utilization_pct, headroom_keys.
    """
    feed = C.dashboard_feed(daily_series(read_inputs(spark, folder), rules), cap)
    return save_table(feed, FEED_TABLE, run_dir(spark, f"tables/{FEED_TABLE}")).orderBy("date")


def session_uses(spark: SparkSession, folder: str, rules: DemandRules) -> DataFrame:
    """Every play and key session in ``folder`` that needs a key."""
    names = ("play_sessions", "key_sessions", "title_catalog", "service_subscriptions")
    return devices.key_uses(*(read_table(spark, folder, name) for name in names), rules)


def concurrent_key_demand(
    spark: SparkSession, folder: str, *, start: dt.date = SESSIONS_START, end: dt.date = SESSIONS_END, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Per day: the most devices that held a key at the same moment, and when.

    This is what a shared pool must cover.  Uses come from the session logs,
    which record when a key was taken and when it came back.  Columns: date,
    peak_keys, peak_time.
    """
    return devices.peak_keys(session_uses(spark, folder, rules), start, end).orderBy("date")


def key_peaks(inputs: Inputs, rules: DemandRules, hold_minutes: int) -> DataFrame:
    """Daily peaks over the plays and requests that need a key.

    The number of tasks follows the rows of the logs, so that each task's
    memory stays the same however long the logs are.
    """
    asks, plays = inputs.requests.count(), inputs.views_a.count() + inputs.views_b.count()
    locked = locked_titles(inputs.catalog, rules)
    views = [v.join(locked, "MovieID", "left_semi") for v in (inputs.views_a, inputs.views_b)]
    real = inputs.requests.where(F.col("CustomerID") != F.lit(rules.sentinel_id))
    asked = real.join(listed_customers(inputs.subscriptions, rules), "CustomerID", "left_semi")
    # A request has up to three holders, a play has one.
    return concurrency.peak_concurrency(views, asked, rules, hold_minutes, tasks=1 + (3 * asks + plays) // TASK_ROWS)


def concurrency_capacity_report(
    spark: SparkSession,
    folder: str,
    *,
    rules: DemandRules = DEFAULT_RULES,
    cap: Capacity = DEFAULT_CAPACITY,
    hold_minutes: int = 120,
) -> DataFrame:
    """The capacity summary computed on daily peak concurrency instead of daily customers.

    A shared pool must cover the keys held at the same moment; this sizes the
    buffered ceiling and the excess holding from the daily peaks.  One row per
    measure: ``peak_concurrent_keys`` counts plays and requests with a clock
    time, ``upper_bound`` adds the devices whose requests have none, so the
    keys needed lie between the two.  Columns: measure, then those of
    ``capacity_planning_report``.
    """
    peaks = key_peaks(read_inputs(spark, folder), rules, hold_minutes)
    daily = peaks.unpivot("date", ["peak_concurrent_keys", "upper_bound"], "measure", "drm_keys_needed")
    return C.capacity_summary(daily, cap, by=("measure",)).orderBy("measure")


def idle_key_devices(
    spark: SparkSession, folder: str, *, start: dt.date = SESSIONS_START, end: dt.date = SESSIONS_END, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Every device that used a key in the period, with its days idle since.

    Devices idle for long are the keys a drawdown can take back first.
    Columns: device, first_day, last_day, active_days, customers, idle_days.
    """
    return devices.idle_devices(devices.device_days(session_uses(spark, folder, rules), start, end), end)


def key_reclaim_plan(
    spark: SparkSession,
    folder: str,
    *,
    limits: Sequence[int] = IDLE_LIMITS,
    start: dt.date = SESSIONS_START,
    end: dt.date = SESSIONS_END,
    rules: DemandRules = DEFAULT_RULES,
) -> DataFrame:
    """Keys to hold, and keys issued anew, if devices idle for too long lose theirs.

    One row per limit in days.  A short limit needs fewer keys and issues them
    more often.  Columns: idle_limit_days, peak_keys, peak_date, avg_keys,
    issues, reissues.
    """
    days = devices.device_days(session_uses(spark, folder, rules), start, end)
    return devices.reclaim_plan(days, limits, start, end).orderBy("idle_limit_days")


def unlock_savings(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """For each locked title, the daily keys that are needed for it alone.

    Unlocking the title would save exactly those.  Columns: title_id, toptitle,
    customer_days (days on which a customer played it), keys_saved.
    """
    inputs = read_inputs(spark, folder)
    return title_savings(inputs.catalog, inputs.subscriptions, inputs.requests, inputs.views_a, inputs.views_b, rules)


def full_year_confirmation(
    spark: SparkSession,
    folder: str,
    *,
    start: dt.date = SESSIONS_START,
    end: dt.date = SESSIONS_END,
    rules: DemandRules = DEFAULT_RULES,
    cap: Capacity = DEFAULT_CAPACITY,
) -> DataFrame:
    """Whether the study window's ceiling and its high demand hold over whole years.

    The series counts, for every date, the customers who began to use a key in
    the session logs; the study window is that of ``rules``.  The series is
    saved as the table ``daily_key_customers``, and its outlier days by both
    methods as ``full_year_outliers``.

    Columns: month, avg_keys, peak_keys, vs_study_pct, weekend_premium_pct,
    days_over_ceiling.
    """
    daily = devices.daily_key_customers(session_uses(spark, folder, rules), start, end)
    series = save_table(daily, "daily_key_customers", run_dir(spark, "tables/daily_key_customers"))
    flags = outlier_flags(series.select("*", *calendar_columns("date")), cap)
    save_table(outlier_report(flags), "full_year_outliers", run_dir(spark, "tables/full_year_outliers"))
    return S.monthly_confirmation(series, rules.start, rules.end, cap).orderBy("month")

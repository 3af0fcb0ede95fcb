"""Descriptive-statistics jobs on the daily demand series.

Each job builds the daily series from the input folder (see
:mod:`keypool.plans.demand`) and summarises it.  The series is one row per
day, so these jobs cost one pass over the raw logs plus work on a handful
of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES, Capacity, DemandRules
from keypool.operators import series as S
from keypool.operators.demand import gap_filled
from keypool.operators.shifts import shift_periods
from keypool.plans.demand import daily_series, saved_series
from keypool.session import run_dir, shared_dir
from keypool.sources.tables import read_inputs, save_table

# Jobs of this module, for the command-line runner.
JOBS = (
    "demand_summary",
    "descriptive_stats_report",
    "weekday_profile",
    "monthly_trend",
    "monthly_trend_by_year",
    "weekend_split",
    "weekend_premium",
    "peak_day",
    "weekly_summary",
    "rolling_average",
    "period_comparison",
    "demand_shift_periods",
)


def series_of(spark: SparkSession, folder: str, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    return daily_series(read_inputs(spark, folder), rules)


def descriptive_report(
    series: DataFrame, out_dir: str, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """The one-row summary; the weekday, monthly and weekend tables are saved beside it.

    Companion tables go to ``out_dir/<name>`` as ``weekday_profile``,
    ``monthly_trend`` and ``weekend_split``.
    """
    save_table(S.weekday_profile(series), "weekday_profile", f"{out_dir}/weekday_profile")
    save_table(S.monthly_trend(series), "monthly_trend", f"{out_dir}/monthly_trend")
    save_table(S.weekend_split(series, cap), "weekend_split", f"{out_dir}/weekend_split")
    return S.demand_summary(series, cap)


def descriptive_stats_report(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Summary of the saved daily series: moments, extremes, quartiles, utilization, ceiling.

    Reads the saved series table, and also delivers the weekday profile,
    monthly trend and weekend split as tables.

    Columns: total_days, mean_daily_keys, std_dev, min_keys, max_keys, q1, median,
    q3, peak_utilization_pct, recommended_safe_ceiling.
    """
    series = saved_series(spark, folder, rules)
    return descriptive_report(series, run_dir(spark, "tables"), cap)


def demand_summary(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """The one-row summary of ``descriptive_stats_report`` without writing tables.

    Columns: total_days, mean_daily_keys, std_dev, min_keys, max_keys, q1, median,
    q3, peak_utilization_pct, recommended_safe_ceiling.
    """
    return S.demand_summary(series_of(spark, folder, rules), cap)


def weekday_profile(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Demand statistics per day of week, Sunday first.

    Columns: day_of_week_name, day_of_week_num, sample_days, avg_keys, std_dev,
    min_keys, max_keys.
    """
    return S.weekday_profile(series_of(spark, folder, rules))


def monthly_trend(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Demand statistics per month number with month-over-month change.

    Columns: month_name, month_num, days_in_month, avg_keys, std_dev, min_keys,
    max_keys, mom_change_pct.
    """
    return S.monthly_trend(series_of(spark, folder, rules))


def monthly_trend_by_year(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Demand statistics per (year, month) with change from the previous row.

    Columns: year, month_num, month_name, days_in_month, avg_keys, std_dev,
    min_keys, max_keys, mom_change_pct.
    """
    return S.monthly_trend(series_of(spark, folder, rules), by_year=True)


def weekend_split(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Demand statistics for weekend days against Monday to Friday.

    Columns: day_type, sample_days, avg_keys, std_dev.
    """
    return S.weekend_split(series_of(spark, folder, rules), cap)


def weekend_premium(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Percent by which Saturday-Sunday demand exceeds Monday-Thursday demand.

    Columns: baseline_avg, weekend_avg, premium_pct.
    """
    return S.weekend_premium(series_of(spark, folder, rules), cap)


def peak_day(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Date of the highest demand and the coefficient of variation.

    Columns: peak_date, peak_keys, cv_pct.
    """
    return S.peak_day(series_of(spark, folder, rules))


def weekly_summary(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Demand statistics per Monday-based week.

    Columns: week_start, days, avg_keys, std_dev, min_keys, max_keys.
    """
    return S.weekly_summary(series_of(spark, folder, rules))


def rolling_average(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Trailing 7-row and 14-row mean demand beside each day.

    Columns: date, drm_keys_needed, day_of_week_name, rolling_7day_avg,
    rolling_14day_avg.
    """
    return S.rolling_average(series_of(spark, folder, rules), cap)


def period_comparison(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Demand statistics before the cutover date and from it onward.

    Columns: period, days, avg_keys, std_dev, min_keys, max_keys.
    """
    return S.period_comparison(series_of(spark, folder, rules), cap)


def demand_shift_periods(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, least: int = 7) -> DataFrame:
    """Periods of steady demand, split where its level shifted.

    Finds dates such as the end of a lockdown from the demand itself; the
    weekly cycle is not taken for a shift.  ``least`` is the shortest period in
    days.  Columns: period, first_day, last_day, days, avg_keys, shift_keys.
    """
    filled = gap_filled(series_of(spark, folder, rules), rules).select("date", "drm_keys_needed")
    shared_dir(spark)
    return shift_periods(filled.checkpoint(), least).orderBy("period")

"""Descriptive statistics of a daily demand series.

Every operator takes the daily series (``date``, ``drm_keys_needed`` and the
calendar labels) and an optional ``by``: segment columns, so that one job
summarises many series.  With ``by=()`` the whole input is one series.

A series has one row per day and segment, so its size is set by the calendar,
not by the raw logs.  Grouped statistics are ordinary aggregations; the
order-dependent ones (previous month, trailing means) are windows partitioned
by ``by``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, Capacity
from keypool.functions.stats import N, discrete_quantile, moment_columns, rounded, safe_pct_change


def demand_summary(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Day count, rounded moments, extremes, discrete quartiles, utilization, ceiling."""
    stats = daily.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.avg(N).alias("_mean"),
        F.stddev_samp(N).alias("_sd"),
        F.min(N).cast("bigint").alias("min_keys"),
        F.max(N).cast("bigint").alias("max_keys"),
        discrete_quantile(0.25).cast("bigint").alias("q1"),
        discrete_quantile(0.5).cast("bigint").alias("median"),
        discrete_quantile(0.75).cast("bigint").alias("q3"),
    )
    return stats.select(
        *by,
        "total_days",
        rounded(F.col("_mean")).alias("mean_daily_keys"),
        rounded(F.col("_sd")).alias("std_dev"),
        "min_keys",
        "max_keys",
        "q1",
        "median",
        "q3",
        rounded(F.col("max_keys") * F.lit(100.0) / F.lit(cap.held), 2).alias("peak_utilization_pct"),
        rounded((F.col("_mean") + F.lit(cap.k_sigma) * F.col("_sd")) * F.lit(cap.buffer)).alias(
            "recommended_safe_ceiling"
        ),
    )


def weekday_profile(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per day of week, Sunday (1) first."""
    return (
        daily.groupBy(*by, "day_of_week_name", "day_of_week_num")
        .agg(*moment_columns())
        .orderBy(*by, "day_of_week_num")
    )


def monthly_trend(daily: DataFrame, by_year: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per month with the percent change of the mean from the previous row.

    Without ``by_year`` months are grouped by number alone, as in a series
    shorter than a year; with it, (year, month) keeps years apart.  The
    change uses unrounded means and is NULL for the first row or a zero base.
    """
    keys = [F.year("date").alias("year")] if by_year else []
    order = ["year", "month_num"] if by_year else ["month_num"]
    grouped = daily.groupBy(*by, *keys, "month_num", "month_name").agg(
        *moment_columns(prefix_days="days_in_month"), F.avg(N).alias("_mean")
    )
    prev = F.lag("_mean").over(Window.partitionBy(*by).orderBy(*order))
    out = grouped.withColumn("mom_change_pct", rounded(safe_pct_change(F.col("_mean"), prev), 1))
    lead = ["year", "month_num", "month_name"] if by_year else ["month_name", "month_num"]
    return out.select(
        *by,
        *lead,
        "days_in_month",
        "avg_keys",
        "std_dev",
        "min_keys",
        "max_keys",
        "mom_change_pct",
    ).orderBy(*by, *order)


def day_type(weekend_days: Sequence[int]) -> Column:
    return F.when(F.col("day_of_week_num").isin(list(weekend_days)), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def weekend_split(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Statistics for Saturday-Sunday against Monday-Friday."""
    return daily.groupBy(*by, day_type(cap.weekend_days).alias("day_type")).agg(
        F.count(F.lit(1)).alias("sample_days"),
        rounded(F.avg(N)).alias("avg_keys"),
        rounded(F.stddev_samp(N)).alias("std_dev"),
    )


def weekend_premium(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Percent by which the weekend mean exceeds the Monday-Thursday mean."""
    dow = F.col("day_of_week_num")
    means = daily.groupBy(*by).agg(
        F.avg(F.when(dow.isin(list(cap.baseline_days)), F.col(N))).cast("double").alias("baseline_avg"),
        F.avg(F.when(dow.isin(list(cap.weekend_days)), F.col(N))).cast("double").alias("weekend_avg"),
    )
    return means.withColumn("premium_pct", safe_pct_change(F.col("weekend_avg"), F.col("baseline_avg")))


def peak_day(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Earliest date of the maximum, the maximum, and sd as a percent of the mean."""
    out = daily.groupBy(*by).agg(
        F.min(F.struct((-F.col(N)).alias("neg"), F.col("date").alias("date"))).alias("_peak"),
        F.max(N).cast("bigint").alias("peak_keys"),
        F.stddev_samp(N).alias("_sd"),
        F.avg(N).alias("_mean"),
    )
    return out.select(
        *by,
        F.col("_peak.date").alias("peak_date"),
        "peak_keys",
        F.try_divide(F.col("_sd") * F.lit(100.0), F.nullif(F.col("_mean"), F.lit(0.0))).alias("cv_pct"),
    )


def weekly_summary(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per Monday-based calendar week."""
    week = F.trunc("date", "week").alias("week_start")
    return daily.groupBy(*by, week).agg(*moment_columns(prefix_days="days")).orderBy(*by, "week_start")


def rolling_average(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Trailing means over the last 7 and 14 rows (not calendar days), rounded."""
    short, long_ = cap.widths
    w = Window.partitionBy(*by).orderBy("date")
    return daily.select(
        *by,
        "date",
        N,
        "day_of_week_name",
        rounded(F.avg(N).over(w.rowsBetween(1 - short, 0))).alias(f"rolling_{short}day_avg"),
        rounded(F.avg(N).over(w.rowsBetween(1 - long_, 0))).alias(f"rolling_{long_}day_avg"),
    ).orderBy(*by, "date")


def period_comparison(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Statistics before the cutover date and from it onward."""
    before, after = cap.period_labels
    period = F.when(F.col("date") < F.lit(cap.cutover), F.lit(before)).otherwise(F.lit(after))
    return daily.groupBy(*by, period.alias("period")).agg(*moment_columns(prefix_days="days"))


def monthly_confirmation(
    filled: DataFrame, start: dt.date, end: dt.date, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Each month of a long gap-filled series against a study window inside it.

    ``vs_study_pct`` compares the month's mean with the window's;
    ``days_over_ceiling`` counts days above the window's buffered ceiling.
    Columns: month, avg_keys, peak_keys, vs_study_pct, weekend_premium_pct,
    days_over_ceiling.
    """
    studied = F.when(F.col("date").between(F.lit(start), F.lit(end)), F.col(N))
    whole = Window.partitionBy()
    mean, sd = F.avg(studied).over(whole), F.stddev_samp(studied).over(whole)
    days = filled.select("date", N, mean.alias("study_mean"), ((mean + cap.k_sigma * sd) * cap.buffer).alias("ceiling"))
    on = lambda weekdays: F.avg(F.when(F.dayofweek("date").isin(*weekdays), F.col(N)))
    percent = lambda value, base: F.try_divide((value - base) * 100, base)
    return days.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.avg(N).alias("avg_keys"),
        F.max(N).alias("peak_keys"),
        percent(F.avg(N), F.first("study_mean")).alias("vs_study_pct"),
        percent(on(cap.weekend_days), on(cap.baseline_days)).alias("weekend_premium_pct"),
        F.count_if(F.col(N) > F.col("ceiling")).alias("days_over_ceiling"),
    )

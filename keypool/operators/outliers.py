"""Outlier detection on a daily demand series: 2-sigma and Tukey IQR fences.

Fences are computed over each whole series (``by`` segments, or all rows):
``mean +- k_sigma * sd`` with the sample deviation, and
``q1 - k_iqr * IQR``, ``q3 + k_iqr * IQR`` with discrete quartiles.  Fences
are not clamped at zero.  A day is HIGH strictly above an upper fence, LOW
strictly below a lower one, otherwise Normal (also when a fence is NULL).
Flags always compare against unrounded fences; rounding is for display.

Per-day flags attach the series statistics with window aggregates
partitioned by the segment, so each series is flagged in one pass with no
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, Capacity
from keypool.functions.stats import N, approx_quantile, discrete_quantile, rounded

HIGH, LOW, NORMAL = "HIGH", "LOW", "Normal"
# Notes of the outlier report: the two methods flag differently, or both flag.
NOTE_DISAGREE = "METHODS DISAGREE — investigate"
NOTE_BOTH = "BOTH FLAG — strong outlier"

FENCES = ("sigma2_upper", "sigma2_lower", "iqr_upper", "iqr_lower")


def _params(agg_over, quantile=discrete_quantile) -> list[Column]:
    return [
        agg_over(F.avg(N)).alias("mean_val"),
        agg_over(F.stddev_samp(N)).alias("std_val"),
        agg_over(quantile(0.25)).cast("bigint").alias("q1"),
        agg_over(quantile(0.5)).cast("bigint").alias("median_val"),
        agg_over(quantile(0.75)).cast("bigint").alias("q3"),
    ]


def _fence_columns(cap: Capacity) -> list[Column]:
    mean, sd, q1, q3 = F.col("mean_val"), F.col("std_val"), F.col("q1"), F.col("q3")
    iqr = q3 - q1
    return [
        (mean + F.lit(cap.k_sigma) * sd).alias("sigma2_upper"),
        (mean - F.lit(cap.k_sigma) * sd).alias("sigma2_lower"),
        (q3 + F.lit(cap.k_iqr) * iqr).cast("double").alias("iqr_upper"),
        (q1 - F.lit(cap.k_iqr) * iqr).cast("double").alias("iqr_lower"),
    ]


def outlier_params(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded mean, sample deviation and discrete quartiles per series."""
    return daily.groupBy(*by).agg(*_params(lambda c: c))


def outlier_fences(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """The parameters plus sigma and Tukey fences, all unrounded."""
    params = outlier_params(daily, by)
    return params.select(*by, "mean_val", "std_val", "q1", "median_val", "q3", *_fence_columns(cap))


def approx_quartile_fences(
    daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Fences from approximate (GK-sketch) quartiles; mean and sd stay exact.

    The sketch is mergeable and bounded in memory, for long or heavily
    segmented series; rank error is at most ``1/accuracy`` of the days.
    """
    params = daily.groupBy(*by).agg(*_params(lambda c: c, lambda p: approx_quantile(p, accuracy=accuracy)))
    fences = params.select("*", *_fence_columns(cap))
    return fences.select(
        *by,
        "mean_val",
        "std_val",
        "sigma2_upper",
        "sigma2_lower",
        "q1",
        "median_val",
        "q3",
        "iqr_upper",
        "iqr_lower",
    )


def flag(value: Column, lower: Column, upper: Column) -> Column:
    return F.when(value > upper, F.lit(HIGH)).when(value < lower, F.lit(LOW)).otherwise(F.lit(NORMAL))


def with_flags(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Each day with its series' unrounded parameters, fences and both flags."""
    w = Window.partitionBy(*by)
    withstats = daily.select("*", *_params(lambda c: c.over(w)))
    fenced = withstats.select("*", *_fence_columns(cap))
    n = F.col(N)
    return fenced.select(
        "*",
        flag(n, F.col("sigma2_lower"), F.col("sigma2_upper")).alias("sigma2_flag"),
        flag(n, F.col("iqr_lower"), F.col("iqr_upper")).alias("iqr_flag"),
    )


def outlier_flags(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """One row per day: both flags, with fences, mean and median rounded for display."""
    flagged = with_flags(daily, cap, by)
    return flagged.select(
        *by,
        "date",
        "day_of_week_name",
        N,
        "sigma2_flag",
        "iqr_flag",
        *[rounded(F.col(c)).alias(c) for c in (*FENCES, "mean_val", "median_val")],
    )


def weekday_adjusted_flags(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Both flags for each day's deviation from the median of its weekday."""
    level = discrete_quantile(0.5).over(Window.partitionBy(*by, "day_of_week_num")).cast("bigint")
    levelled = daily.select(*by, "date", "day_of_week_name", F.col(N).alias("keys"), level.alias("weekday_level"))
    deviations = with_flags(levelled.withColumn(N, F.col("keys") - F.col("weekday_level")), cap, by)
    return deviations.select(
        *by,
        "date",
        "day_of_week_name",
        F.col("keys").alias(N),
        "weekday_level",
        F.col(N).alias("deviation"),
        "sigma2_flag",
        "iqr_flag",
    )


def is_flagged() -> Column:
    return (F.col("sigma2_flag") != F.lit(NORMAL)) | (F.col("iqr_flag") != F.lit(NORMAL))


def outlier_report(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Days flagged by either method, by date, noting whether the methods agree."""
    note = F.when(F.col("sigma2_flag") != F.col("iqr_flag"), F.lit(NOTE_DISAGREE)).otherwise(F.lit(NOTE_BOTH))
    return (
        flags.where(is_flagged())
        .select(
            *by,
            "date",
            "day_of_week_name",
            N,
            "sigma2_flag",
            "iqr_flag",
            note.alias("analysis_note"),
            *FENCES,
        )
        .orderBy(*by, "date")
    )


def outlier_summary(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and rounded mean demand of flagged days per (sigma, IQR) flag pair."""
    return (
        flags.where(is_flagged())
        .groupBy(*by, "sigma2_flag", "iqr_flag")
        .agg(F.count(F.lit(1)).alias("day_count"), rounded(F.avg(N)).alias("avg_keys_on_flagged_days"))
        .orderBy(*by, "sigma2_flag", "iqr_flag")
    )

"""Capacity planning on a daily demand series: utilization, ceiling, excess.

The recommended ceiling is ``(mean + k_sigma * sd) * buffer`` from the
unrounded mean and sample deviation.  All operators take ``by`` segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, Capacity
from keypool.functions.stats import N, rounded
from keypool.operators.outliers import with_flags


def _ceiling(mean: Column, sd: Column, cap: Capacity) -> Column:
    return (mean + F.lit(cap.k_sigma) * sd) * F.lit(cap.buffer)


def capacity_summary(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Demand against keys held and quota, the ceiling and the excess holding.

    The excess in keys subtracts the rounded ceiling; the excess percentage
    uses the unrounded one.  The excess is negative when demand exceeds the
    holding.  A one-day series has a NULL deviation and so NULL ceilings.
    """
    stats = daily.groupBy(*by).agg(
        F.avg(N).alias("_mean"), F.stddev_samp(N).alias("_sd"), F.max(N).cast("bigint").alias("_peak")
    )
    held = F.lit(cap.held)
    c = _ceiling(F.col("_mean"), F.col("_sd"), cap)
    return stats.select(
        *by,
        rounded(F.col("_mean")).alias("avg_daily_demand"),
        rounded(F.col("_sd")).alias("std_deviation"),
        F.col("_peak").alias("peak_day_ever"),
        F.lit(cap.held).cast("bigint").alias("keys_currently_held"),
        F.lit(cap.quota).cast("bigint").alias("total_quota"),
        rounded(F.col("_peak") * F.lit(100.0) / held, 2).alias("peak_utilization_pct"),
        rounded(c).alias("recommended_ceiling"),
        (held.cast("double") - rounded(c)).alias("estimated_excess_keys"),
        rounded((held - c) * F.lit(100.0) / held, 1).alias("excess_pct"),
    )


def ceiling_coverage(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Share of days at or below ``mean + k*sd`` and at or below the buffered ceiling."""
    w = Window.partitionBy(*by)
    sigma_level = F.avg(N).over(w) + F.lit(cap.k_sigma) * F.stddev_samp(N).over(w)
    marked = daily.select(*by, N, sigma_level.alias("_level"))
    n = F.col(N)
    days = F.count(F.lit(1))
    undefined = F.max("_level").isNull()

    def pct(cond: Column) -> Column:
        return F.when(undefined, F.lit(None).cast("double")).otherwise(F.count_if(cond) * F.lit(100.0) / days)

    return marked.groupBy(*by).agg(
        days.alias("days"),
        pct(n <= F.col("_level")).alias("sigma_coverage_pct"),
        pct(n <= F.col("_level") * F.lit(cap.buffer)).alias("ceiling_coverage_pct"),
    )


def drawdown_stages(
    filled: DataFrame, plan: Sequence[tuple[dt.date, int]], last_day: dt.date, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Utilization of a gap-filled series under each stage of a drawdown plan.

    ``plan`` lists the first day and the keys held of every stage.
    """
    ordered = sorted(plan)
    ends = [day - dt.timedelta(days=1) for day, _ in ordered[1:]] + [last_day]
    following = [keys for _, keys in ordered[1:]] + [None]
    rows = [(i + 1, keys, day, end, after) for i, ((day, keys), end, after) in enumerate(zip(ordered, ends, following))]
    stages = filled.sparkSession.createDataFrame(
        rows, "stage int, keys_held bigint, first_day date, last_day date, next_held bigint"
    )
    days = filled.join(F.broadcast(stages), F.col("date").between(F.col("first_day"), F.col("last_day")))
    used = F.col(N) * F.lit(100.0) / F.col("keys_held")
    ceiling = (F.avg(N) + F.lit(cap.k_sigma) * F.stddev_samp(N)) * F.lit(cap.buffer)
    return (
        days.groupBy("stage", "keys_held", "first_day", "last_day", "next_held")
        .agg(
            F.avg(used).alias("avg_utilization_pct"),
            F.max(used).alias("peak_utilization_pct"),
            F.count_if(F.col(N) > F.col("keys_held")).alias("days_over"),
            ceiling.alias("safe_ceiling"),
        )
        .withColumn("next_cut_safe", F.col("safe_ceiling") <= F.col("next_held"))
        .drop("next_held")
    )


def drawdown_utilization(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """Per proposed holding tier: mean and peak utilization and days over the tier.

    One aggregation computes every tier's count; the tiers are then exploded,
    so each tier appears even when no day exceeds it.
    """
    n = F.col(N)
    aggs = [F.avg(N).alias("_mean"), F.max(N).alias("_peak")]
    aggs += [F.count_if(n > F.lit(t)).alias(f"_over_{i}") for i, t in enumerate(cap.tiers)]
    stats = daily.groupBy(*by).agg(*aggs)
    tiers = F.array(
        *[F.struct(F.lit(t).cast("bigint").alias("tier"), F.col(f"_over_{i}").alias("days_over")) for i, t in enumerate(cap.tiers)]
    )
    exploded = stats.select(*by, "_mean", "_peak", F.explode(tiers).alias("_t"))
    tier = F.col("_t.tier")
    return exploded.select(
        *by,
        tier.alias("tier"),
        (F.col("_mean") * F.lit(100.0) / tier).alias("avg_utilization_pct"),
        (F.col("_peak") * F.lit(100.0) / tier).alias("peak_utilization_pct"),
        F.col("_t.days_over").cast("bigint").alias("days_over"),
    )


def dashboard_feed(daily: DataFrame, cap: Capacity = DEFAULT_CAPACITY, by: Sequence[str] = ()) -> DataFrame:
    """One row per day: demand, 7-row trend, both flags, utilization and headroom."""
    short = cap.widths[0]
    trend = F.avg(N).over(Window.partitionBy(*by).orderBy("date").rowsBetween(1 - short, 0))
    flagged = with_flags(daily, cap, by)
    return flagged.select(
        *by,
        "date",
        N,
        rounded(trend).alias(f"rolling_{short}day_avg"),
        "sigma2_flag",
        "iqr_flag",
        rounded(F.col(N) * F.lit(100.0) / F.lit(cap.held), 2).alias("utilization_pct"),
        (F.lit(cap.held).cast("bigint") - F.col(N)).alias("headroom_keys"),
    )

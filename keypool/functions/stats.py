"""Aggregate expressions shared by the series reports.

Rounding uses Spark's ``round``, which is half away from zero (``bround``
would be half to even).  Quartiles are discrete: the smallest observed value
with at least the requested share of rows at or below it, which is SQL's
``percentile_disc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N = "drm_keys_needed"


def discrete_quantile(p: float, col: str = N) -> Column:
    """Exact discrete quantile: smallest value with share >= p at or below it.

    Returns the aggregate itself (a DOUBLE), so it can also run ``.over()`` a
    window; cast the result to the value's type.
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{col}`)")


def approx_quantile(p: float, col: str = N, accuracy: int = 10_000) -> Column:
    """Quantile from Spark's mergeable GK sketch; rank error <= 1/accuracy."""
    return F.percentile_approx(F.col(col), float(p), accuracy)


def rounded(col: Column, scale: int = 0) -> Column:
    """Half away from zero, as a DOUBLE."""
    return F.round(col.cast("double"), scale)


def moment_columns(col: str = N, prefix_days: str = "sample_days") -> list[Column]:
    """Count, rounded mean and sample deviation, extremes of ``col``."""
    return [
        F.count(F.lit(1)).alias(prefix_days),
        rounded(F.avg(col)).alias("avg_keys"),
        rounded(F.stddev_samp(col)).alias("std_dev"),
        F.min(col).cast("bigint").alias("min_keys"),
        F.max(col).cast("bigint").alias("max_keys"),
    ]


def safe_pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous``; NULL for a NULL or zero base."""
    return F.try_divide((current - previous) * F.lit(100.0), F.nullif(previous, F.lit(0.0)))

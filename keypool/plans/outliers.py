"""Outlier jobs: fences, per-day flags, the report, and per-source runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES, Capacity, DemandRules
from keypool.functions.dates import calendar_columns
from keypool.operators import demand as D
from keypool.operators import outliers as O
from keypool.plans.demand import daily_series, saved_series, sources_of
from keypool.sources.tables import publish_view, read_inputs

# Jobs of this module, for the command-line runner.
JOBS = (
    "weekday_adjusted_outliers",
    "outlier_params",
    "outlier_fences",
    "outlier_report",
    "approx_quartile_fences",
    "outlier_flags",
    "outlier_summary",
    "outlier_detection_report",
    "outlier_flags_by_source",
    "outlier_days_by_source",
)

FLAGS_VIEW = "outlier_flags"
SUMMARY_VIEW = "outlier_summary"


def outlier_params(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Unrounded mean, sample deviation and discrete quartiles of the daily series.

    Columns: mean_val, std_val, q1, median_val, q3.
    """
    return O.outlier_params(daily_series(read_inputs(spark, folder), rules))


def outlier_report(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """The rows of ``outlier_detection_report`` without publishing views.

    Columns: date, day_of_week_name, drm_keys_needed, sigma2_flag, iqr_flag,
    analysis_note, sigma2_upper, sigma2_lower, iqr_upper, iqr_lower.
    """
    return O.outlier_report(O.outlier_flags(daily_series(read_inputs(spark, folder), rules), cap))


def outlier_fences(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Mean, sample deviation, discrete quartiles and both fence pairs.

    Columns: mean_val, std_val, q1, median_val, q3, sigma2_upper, sigma2_lower,
    iqr_upper, iqr_lower.
    """
    return O.outlier_fences(daily_series(read_inputs(spark, folder), rules), cap)


def approx_quartile_fences(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Fences from approximate quartiles, for long or segmented series.

    Columns: mean_val, std_val, sigma2_upper, sigma2_lower, q1, median_val, q3,
    iqr_upper, iqr_lower.
    """
    return O.approx_quartile_fences(daily_series(read_inputs(spark, folder), rules), cap)


def outlier_flags(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Every day labelled HIGH, LOW or Normal under both methods.

    Columns: date, day_of_week_name, drm_keys_needed, sigma2_flag, iqr_flag,
    sigma2_upper, sigma2_lower, iqr_upper, iqr_lower, mean_val, median_val.
    """
    return O.outlier_flags(daily_series(read_inputs(spark, folder), rules), cap)


def outlier_summary(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Count and mean demand of flagged days per flag pair.

    Columns: sigma2_flag, iqr_flag, day_count, avg_keys_on_flagged_days.
    """
    return O.outlier_summary(O.outlier_flags(daily_series(read_inputs(spark, folder), rules), cap))


def outlier_detection_report(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Flagged days with a note on whether the two methods agree, by date.

    Publishes the per-day flags and the per-pair summary as the temporary
    views ``outlier_flags`` and ``outlier_summary``.

    Columns: date, day_of_week_name, drm_keys_needed, sigma2_flag, iqr_flag,
    analysis_note, sigma2_upper, sigma2_lower, iqr_upper, iqr_lower.
    """
    flags = O.outlier_flags(saved_series(spark, folder, rules), cap)
    publish_view(flags, FLAGS_VIEW)
    publish_view(O.outlier_summary(flags), SUMMARY_VIEW)
    return O.outlier_report(flags)


def weekday_adjusted_outliers(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Every day flagged against the usual level of its own weekday.

    An ordinary weekend peak is Normal here; a spike on a quiet weekday is not.

    Columns: date, day_of_week_name, drm_keys_needed, weekday_level, deviation,
    sigma2_flag, iqr_flag.
    """
    return O.weekday_adjusted_flags(daily_series(read_inputs(spark, folder), rules), cap)


def outlier_flags_by_source(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Sigma and IQR flags computed separately on each source's daily series.

    Columns: source, date, drm_keys_needed, sigma2_flag, iqr_flag.
    """
    per_source = D.demand_by_source(sources_of(read_inputs(spark, folder), rules))
    flagged = O.with_flags(per_source, cap, by=["source"])
    return flagged.select("source", "date", D.N, "sigma2_flag", "iqr_flag")


def outlier_days_by_source(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, cap: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Each flagged day of the total series, split by the customers each source gave.

    ``only_one_source`` counts customers that day found in exactly one
    source.  The total, the per-source counts and the single-source count all
    come from one (customer, day) aggregation of the three sources.

    Columns: date, drm_keys_needed, sigma2_flag, iqr_flag, view_a_customers,
    view_b_customers, request_customers, only_one_source.
    """
    breakdown = D.daily_source_breakdown(sources_of(read_inputs(spark, folder), rules))
    series = breakdown.select("*", *calendar_columns("date"))
    flagged = O.with_flags(series, cap).where(O.is_flagged())
    return flagged.select(
        "date",
        D.N,
        "sigma2_flag",
        "iqr_flag",
        F.col(D.SOURCE_A).alias("view_a_customers"),
        F.col(D.SOURCE_B).alias("view_b_customers"),
        F.col(D.SOURCE_REQUESTS).alias("request_customers"),
        "only_one_source",
    )

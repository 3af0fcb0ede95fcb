"""Every job with an independent SQL statement matches it in DuckDB.

Runs on sf0.01 and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from keypool.plans import (
    capacity,
    capacity_sql,
    demand,
    demand_sql,
    forecasting,
    forecasting_sql,
    outliers,
    outliers_sql,
    profiling,
    profiling_sql,
    statistics,
    statistics_sql,
)
from tests.compare import duck, same_rows

CASES = {
    "daily_demand": (demand.daily_demand, demand_sql.DAILY_KEY_DEMAND),
    "daily_demand_build": (demand.daily_demand_build, demand_sql.DAILY_KEY_DEMAND),
    "demand_summary": (statistics.demand_summary, statistics_sql.DESCRIPTIVE_SUMMARY),
    "outlier_params": (outliers.outlier_params, outliers_sql.OUTLIER_PARAMS),
    "outlier_report": (outliers.outlier_report, outliers_sql.OUTLIER_REPORT),
    "capacity_summary": (capacity.capacity_summary, capacity_sql.CAPACITY_SUMMARY),
    "locked_viewers_a": (demand.locked_viewers_a, demand_sql.LOCKED_VIEWERS_A),
    "locked_viewers_b": (demand.locked_viewers_b, demand_sql.LOCKED_VIEWERS_B),
    "request_customer_days": (demand.request_customer_days, demand_sql.REQUEST_CUSTOMER_DAYS),
    "validated_requesters": (demand.validated_requesters, demand_sql.VALIDATED_REQUESTERS),
    "all_viewers": (demand.all_viewers, demand_sql.ALL_VIEWERS),
    "daily_demand_gap_filled": (demand.daily_demand_gap_filled, demand_sql.GAP_FILLED_DEMAND),
    "daily_demand_by_source": (demand.daily_demand_by_source, demand_sql.DEMAND_BY_SOURCE),
    "daily_device_demand": (demand.daily_device_demand, demand_sql.DEVICE_DEMAND),
    "active_subscription_demand": (demand.active_subscription_demand, demand_sql.ACTIVE_SUBSCRIPTION_DEMAND),
    "unvalidated_requesters": (demand.unvalidated_requesters, demand_sql.UNVALIDATED_REQUESTERS),
    "source_overlap": (demand.source_overlap, demand_sql.SOURCE_OVERLAP),
    "ghost_requesters": (demand.ghost_requesters, demand_sql.GHOST_REQUESTERS),
    "daily_demand_by_package": (demand.daily_demand_by_package, demand_sql.DEMAND_BY_PACKAGE),
    "demand_by_origin_country": (demand.demand_by_origin_country, demand_sql.DEMAND_BY_ORIGIN_COUNTRY),
    "demand_by_release_decade": (demand.demand_by_release_decade, demand_sql.DEMAND_BY_RELEASE_DECADE),
    "device_identity_audit": (demand.device_identity_audit, demand_sql.DEVICE_IDENTITY_AUDIT),
    "demand_by_content_type": (demand.demand_by_content_type, demand_sql.DEMAND_BY_CONTENT_TYPE),
    "descriptive_stats_report": (statistics.descriptive_stats_report, statistics_sql.DESCRIPTIVE_SUMMARY),
    "weekday_profile": (statistics.weekday_profile, statistics_sql.WEEKDAY_PROFILE),
    "monthly_trend": (statistics.monthly_trend, statistics_sql.MONTHLY_TREND),
    "monthly_trend_by_year": (statistics.monthly_trend_by_year, statistics_sql.MONTHLY_TREND_BY_YEAR),
    "weekend_split": (statistics.weekend_split, statistics_sql.WEEKEND_SPLIT),
    "weekend_premium": (statistics.weekend_premium, statistics_sql.WEEKEND_PREMIUM),
    "peak_day": (statistics.peak_day, statistics_sql.PEAK_DAY),
    "weekly_summary": (statistics.weekly_summary, statistics_sql.WEEKLY_SUMMARY),
    "rolling_average": (statistics.rolling_average, statistics_sql.ROLLING_AVERAGE),
    "period_comparison": (statistics.period_comparison, statistics_sql.PERIOD_COMPARISON),
    "outlier_fences": (outliers.outlier_fences, outliers_sql.OUTLIER_FENCES),
    "outlier_flags": (outliers.outlier_flags, outliers_sql.OUTLIER_FLAGS),
    "outlier_summary": (outliers.outlier_summary, outliers_sql.OUTLIER_SUMMARY),
    "outlier_detection_report": (outliers.outlier_detection_report, outliers_sql.OUTLIER_REPORT),
    "outlier_flags_by_source": (outliers.outlier_flags_by_source, outliers_sql.OUTLIER_FLAGS_BY_SOURCE),
    "outlier_days_by_source": (outliers.outlier_days_by_source, outliers_sql.OUTLIER_DAYS_BY_SOURCE),
    "capacity_planning_report": (capacity.capacity_planning_report, capacity_sql.CAPACITY_SUMMARY),
    "idle_key_devices": (capacity.idle_key_devices, capacity_sql.IDLE_KEY_DEVICES),
    "concurrent_key_demand": (capacity.concurrent_key_demand, capacity_sql.CONCURRENT_KEY_DEMAND),
    "key_reclaim_plan": (capacity.key_reclaim_plan, capacity_sql.KEY_RECLAIM_PLAN),
    "unlock_savings": (capacity.unlock_savings, capacity_sql.UNLOCK_SAVINGS),
    "full_year_confirmation": (capacity.full_year_confirmation, capacity_sql.FULL_YEAR_CONFIRMATION),
    "drawdown_monitor": (capacity.drawdown_monitor, capacity_sql.DRAWDOWN_MONITOR),
    "weekday_adjusted_outliers": (outliers.weekday_adjusted_outliers, outliers_sql.WEEKDAY_ADJUSTED_OUTLIERS),
    "ceiling_coverage": (capacity.ceiling_coverage, capacity_sql.CEILING_COVERAGE),
    "drawdown_utilization": (capacity.drawdown_utilization, capacity_sql.DRAWDOWN_UTILIZATION),
    "daily_dashboard_feed": (capacity.daily_dashboard_feed, capacity_sql.DASHBOARD_FEED),
    "demand_forecast": (forecasting.demand_forecast, forecasting_sql.SEASONAL_AR1_FORECAST),
    "demand_forecast_by_source": (forecasting.demand_forecast_by_source, forecasting_sql.SEASONAL_AR1_FORECAST_BY_SOURCE),
    "subscriber_regression": (forecasting.subscriber_regression, forecasting_sql.SUBSCRIBER_REGRESSION),
    "table_row_counts": (profiling.table_row_counts, profiling_sql.TABLE_ROW_COUNTS),
    "locked_content_share": (profiling.locked_content_share, profiling_sql.LOCKED_CONTENT_SHARE),
    "request_log_profile": (profiling.request_log_profile, profiling_sql.REQUEST_LOG_PROFILE),
    "devices_per_customer": (profiling.devices_per_customer, profiling_sql.DEVICES_PER_CUSTOMER),
    "null_audit": (profiling.null_audit, profiling_sql.NULL_AUDIT),
    "date_range_audit": (profiling.date_range_audit, profiling_sql.DATE_RANGE_AUDIT),
    "bad_request_dates": (profiling.bad_request_dates, profiling_sql.BAD_REQUEST_DATES),
    "unknown_title_views": (profiling.unknown_title_views, profiling_sql.UNKNOWN_TITLE_VIEWS),
    "duplicate_row_audit": (profiling.duplicate_row_audit, profiling_sql.DUPLICATE_ROW_AUDIT),
}

# Results whose row order is part of the result.
ORDERED = {
    "daily_demand", "outlier_report",
    "daily_demand_build", "daily_demand_gap_filled", "weekday_profile", "monthly_trend",
    "monthly_trend_by_year", "weekly_summary", "rolling_average", "outlier_summary",
    "outlier_detection_report", "daily_dashboard_feed", "demand_forecast", "demand_forecast_by_source",
    "daily_demand_by_package", "demand_by_origin_country", "demand_by_release_decade", "device_identity_audit",
    "demand_by_content_type", "concurrent_key_demand", "key_reclaim_plan", "full_year_confirmation",
}

# Fits and recurrences accumulate rounding differently in the two engines.
LOOSE = {"demand_forecast", "demand_forecast_by_source", "subscriber_regression"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, root):
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not found")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    con = duck(folder)
    rel = duck_rows = con.sql(sql)
    expected = duck_rows.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    tol = 1e-6 if name in LOOSE else 1e-9
    problem = same_rows(actual, expected, rel=tol, ordered=name in ORDERED)
    assert problem is None, problem

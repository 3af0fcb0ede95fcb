"""Load checks and data-quality audits over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.operators import profile as PR
from keypool.sources.tables import read_inputs

# Jobs of this module, for the command-line runner.
JOBS = (
    "table_row_counts",
    "locked_content_share",
    "request_log_profile",
    "approx_request_profile",
    "devices_per_customer",
    "null_audit",
    "date_range_audit",
    "bad_request_dates",
    "unknown_title_views",
    "duplicate_row_audit",
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row count per input table.

    Columns: tbl, rows.
    """
    return PR.row_counts(read_inputs(spark, folder).by_name())


def locked_content_share(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per lock flag and their share of the catalogue.

    Columns: isDRM, content_count, pct.
    """
    return PR.locked_content_share(read_inputs(spark, folder).catalog)


def request_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Date range, distinct days, customers and devices of the request log.

    Columns: earliest, latest, distinct_days, unique_customers, unique_devices.
    """
    return PR.request_log_profile(read_inputs(spark, folder).requests)


def approx_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and devices of the request log.

    Columns: approx_unique_customers, approx_unique_devices.
    """
    return PR.approx_request_profile(read_inputs(spark, folder).requests)


def devices_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per distinct customer in the request log.

    Columns: unique_devices, unique_customers, devices_per_customer.
    """
    return PR.devices_per_customer(read_inputs(spark, folder).requests)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in every column of every input table.

    Columns: tbl, column_name, null_count, total_rows.
    """
    return PR.null_audit(read_inputs(spark, folder).by_name())


def date_range_audit(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Each dated input against the analysis window.

    Columns: tbl, earliest, latest, rows_before, rows_in_window, rows_after,
    rows_undated.
    """
    return PR.date_range_audit(read_inputs(spark, folder).by_name(), rules)


def bad_request_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Key-request rows whose Date gives no day.

    Columns: CustomerID, Date, Mac.
    """
    return PR.bad_request_dates(read_inputs(spark, folder).requests)


def unknown_title_views(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of titles missing from the catalogue, per log and day.

    Columns: source, date, unknown_plays, plays, unknown_customers.
    """
    inputs = read_inputs(spark, folder)
    return PR.unknown_title_views({"view_log_a": inputs.views_a, "view_log_b": inputs.views_b}, inputs.catalog)


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in every input table.

    Columns: tbl, total_rows, distinct_rows, repeated_rows.
    """
    return PR.duplicate_row_audit(read_inputs(spark, folder).by_name())

"""Demand jobs over a folder of input tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the five input
tables, and returns a DataFrame; nothing is collected.  Jobs with a
``rules`` argument default to the analysis window 2020-04-03 to 2020-06-01
and the listed packages of :class:`keypool.config.DemandRules`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.operators import demand as D
from keypool.session import run_dir
from keypool.sources.tables import Inputs, publish_view, read_inputs, save_table

# Jobs of this module, for the command-line runner.
JOBS = (
    "daily_demand",
    "daily_demand_build",
    "locked_viewers_a",
    "locked_viewers_b",
    "request_customer_days",
    "validated_requesters",
    "all_viewers",
    "daily_demand_gap_filled",
    "daily_demand_by_source",
    "daily_device_demand",
    "active_subscription_demand",
    "unvalidated_requesters",
    "source_overlap",
    "ghost_requesters",
    "approx_daily_demand",
    "demand_by_origin_country",
    "daily_demand_by_package",
    "demand_by_release_decade",
    "device_identity_audit",
    "demand_by_content_type",
)

SERIES_TABLE = "daily_key_demand_results"
SERIES_VIEW = "daily_drm_demand"


def sources_of(inputs: Inputs, rules: DemandRules = DEFAULT_RULES, distinct: bool = False) -> dict[str, DataFrame]:
    return D.demand_sources(
        inputs.catalog,
        inputs.subscriptions,
        inputs.requests,
        inputs.views_a,
        inputs.views_b,
        rules,
        distinct=distinct,
    )


def daily_series(inputs: Inputs, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """The daily key-demand series: one row per day with a viewer-day.

    The three sources are unioned without per-source deduplication; the one
    distinct-count aggregation absorbs repeats within and across sources.
    """
    viewer_days = D.tagged_union(sources_of(inputs, rules)).select(D.CUSTOMER, D.DAY)
    return D.daily_demand(viewer_days)


def build_daily_demand(
    inputs: Inputs,
    path: str,
    rules: DemandRules = DEFAULT_RULES,
    table: str = SERIES_TABLE,
    view: str = SERIES_VIEW,
) -> DataFrame:
    """Compute the series, save it as ``table`` at ``path`` and publish ``view``.

    Later analyses read the saved table, so the raw logs are scanned once.
    """
    saved = save_table(daily_series(inputs, rules), table, path)
    publish_view(saved, view)
    return saved


def saved_series(spark: SparkSession, folder: str, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Build and save the series for ``folder``; return the saved table."""
    path = run_dir(spark, f"tables/{SERIES_TABLE}")
    return build_daily_demand(read_inputs(spark, folder), path, rules)


# ------------------------------------------------------------------- jobs


def daily_demand_build(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Flagship: distinct customers needing a licence key per day.

    Counts customers across both view logs (locked titles) and validated key
    requests, labels each day, saves the series as
    ``daily_key_demand_results`` (replacing it), publishes the temporary view
    ``daily_drm_demand`` and returns the rows ordered by date.

    Columns: date, drm_keys_needed, day_of_week_num, day_of_week_name, month_num,
    month_name.
    """
    return saved_series(spark, folder, rules).orderBy("date")


def daily_demand(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """The daily key-demand series, ordered by date, without saving anything.

    The same rows as ``daily_demand_build``, for callers that only read.

    Columns: date, drm_keys_needed, day_of_week_num, day_of_week_name, month_num,
    month_name.
    """
    return daily_series(read_inputs(spark, folder), rules).orderBy("date")


def locked_viewers_a(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customer-days that played locked titles in view log A.

    Columns: CustomerID, view_date.
    """
    inputs = read_inputs(spark, folder)
    return D.locked_viewers(inputs.views_a, inputs.catalog, rules)


def locked_viewers_b(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customer-days that played locked titles in view log B.

    Columns: CustomerID, view_date.
    """
    inputs = read_inputs(spark, folder)
    return D.locked_viewers(inputs.views_b, inputs.catalog, rules)


def request_customer_days(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customer-day-device triples of key requests in the window.

    Columns: CustomerID, view_date, Mac.
    """
    return D.request_customer_days(read_inputs(spark, folder).requests, rules)


def validated_requesters(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Request customer-days whose customer ever held a listed package.

    Columns: CustomerID, view_date.
    """
    inputs = read_inputs(spark, folder)
    return D.validated_requesters(inputs.requests, inputs.subscriptions, rules)


def all_viewers(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """The viewer-day set: union of the three sources, each pair once.

    Saved as the table ``all_viewers`` for reuse by later analyses.

    Columns: CustomerID, view_date.
    """
    viewers = D.all_viewers(sources_of(read_inputs(spark, folder), rules))
    return save_table(viewers, "all_viewers", run_dir(spark, "tables/all_viewers"))


def daily_demand_gap_filled(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """The daily series with every window day present, 0 on days without demand.

    Columns: date, drm_keys_needed, day_of_week_num, day_of_week_name, month_num,
    month_name.
    """
    return D.gap_filled(daily_series(read_inputs(spark, folder), rules), rules).orderBy("date")


def daily_demand_by_source(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customers per demand source and day, before the union.

    Columns: source, date, drm_keys_needed.
    """
    return D.demand_by_source(sources_of(read_inputs(spark, folder), rules))


def daily_device_demand(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct devices beside distinct customers per day, validated requests.

    Columns: date, devices, customers.
    """
    inputs = read_inputs(spark, folder)
    return D.device_demand(inputs.requests, inputs.subscriptions, rules)


def active_subscription_demand(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Request demand counting a customer only once a listed subscription began.

    Columns: date, drm_keys_needed.
    """
    inputs = read_inputs(spark, folder)
    pairs = D.active_subscription_pairs(inputs.requests, inputs.subscriptions, rules)
    return D.per_day_count(pairs, D.N)


def unvalidated_requesters(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Per day, requesting customers rejected by subscription validation.

    Columns: date, unvalidated_customers.
    """
    inputs = read_inputs(spark, folder)
    pairs = D.unvalidated_pairs(inputs.requests, inputs.subscriptions, rules)
    return D.per_day_count(pairs, "unvalidated_customers")


def source_overlap(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Customer-days per combination of demand sources.

    Columns: sources, customer_days.
    """
    return D.source_combinations(sources_of(read_inputs(spark, folder), rules))


def ghost_requesters(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Customers requesting keys without ever holding a listed package.

    Columns: CustomerID, request_days, devices, first_day, last_day.
    """
    inputs = read_inputs(spark, folder)
    return D.ghost_requesters(inputs.requests, inputs.subscriptions, rules)


def approx_daily_demand(
    spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct customers per day from mergeable HLL sketches.

    One sketch per (source, day) is built map-side and merged across sources
    with ``hll_union_agg``; sketches of past days can be stored and merged
    with new ones instead of rescanning history.  ``lg_config_k = 14`` gives a
    relative standard error near 0.8%.

    Columns: date, approx_keys_needed.
    """
    sources = sources_of(read_inputs(spark, folder), rules)
    return D.estimate_from_sketches(D.daily_sketches(sources, lg_config_k))


def demand_by_origin_country(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customers per day playing locked titles of each origin country.

    Both view logs count (a customer once per country and day); key requests
    name no title and are not used.  Countries are normalised across
    spellings.  Columns: country, date, drm_keys_needed.
    """
    inputs = read_inputs(spark, folder)
    plays = D.locked_view_days_by_country(inputs.views_a, inputs.catalog, rules).unionByName(
        D.locked_view_days_by_country(inputs.views_b, inputs.catalog, rules)
    )
    counts = D.daily_demand(plays, by=["country"])
    return counts.select("country", "date", D.N).orderBy("country", "date")


def daily_demand_by_package(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Validated key-request customers per listed package and day.

    Shows which packages drive request-based demand; a customer with several
    listed packages counts under each.  Columns: package, date,
    drm_keys_needed.
    """
    inputs = read_inputs(spark, folder)
    return D.demand_by_package(inputs.requests, inputs.subscriptions, rules).orderBy("package", "date")


def demand_by_release_decade(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customers per day playing locked titles of each release decade.

    Both view logs count (a customer once per decade and day); titles with
    release 0 or NULL fall under "Unknown".  Shows which catalogue vintages
    drive key demand, for licensing decisions.

    Columns: decade, date, drm_keys_needed.
    """
    inputs = read_inputs(spark, folder)
    plays = D.locked_view_days_by_decade(inputs.views_a, inputs.catalog, rules).unionByName(
        D.locked_view_days_by_decade(inputs.views_b, inputs.catalog, rules)
    )
    return D.daily_demand(plays, by=["decade"]).select("decade", "date", D.N).orderBy("decade", "date")


def device_identity_audit(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Per day: distinct device strings against distinct normalised MAC addresses.

    Keys are issued per device, and the request log spells one device in
    several ways (case, colons or dashes) and uses an all-zero placeholder;
    this measures how much the exact-string device count overstates devices.

    Columns: date, raw_devices, normalized_devices, placeholder_rows,
    null_mac_rows.
    """
    inputs = read_inputs(spark, folder)
    return D.device_identity_audit(inputs.requests, inputs.subscriptions, rules).orderBy("date")


def demand_by_content_type(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct customers per day playing locked titles, by content type of the play.

    Content types are normalised across the logs' spellings (case, padding,
    "film" for "movie"); NULL is "Unknown".  Key requests carry no content
    type and are not used.

    Columns: content_type, date, drm_keys_needed.
    """
    inputs = read_inputs(spark, folder)
    plays = D.locked_view_days_by_content_type(inputs.views_a, inputs.catalog, rules).unionByName(
        D.locked_view_days_by_content_type(inputs.views_b, inputs.catalog, rules)
    )
    counts = D.daily_demand(plays, by=["content_type"])
    return counts.select("content_type", "date", D.N).orderBy("content_type", "date")

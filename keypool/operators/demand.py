"""The demand pipeline: viewer-days from three sources, counted per day.

Sources of customer-days needing a key:

* each view log: plays of locked titles (catalogue ``isDRM`` = locked flag)
  inside the window, keyed by the UTC day of the play;
* the key-request log: requests inside the window from real customers (not
  the placeholder id, not NULL) who ever held a listed package.

Design notes for large inputs:

* The locked-title filter is a left-semi join against the catalogue, a fixed
  dimension; Spark broadcasts it when its measured size is under the
  broadcast threshold and falls back to a sort-merge join otherwise.
* Window filters are ranges on the stored timestamp, so they reach the scan.
* Request rows are reduced to distinct (customer, day) pairs before they meet
  the subscription table.  Partial aggregation runs map-side, so a customer
  with a huge share of requests arrives at the join as one row per day and
  cannot skew it.
* The daily count is ``count(DISTINCT customer)`` grouped by day.  Spark plans
  it as an aggregation on (day, customer) followed by a per-day count, so a
  busy day is spread over all reducers rather than landing on one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.functions.catalog import PLACEHOLDER_MAC, content_type, mac_digits, origin_country, release_decade
from keypool.functions.dates import (
    calendar_columns,
    request_day,
    utc_day,
    utc_window_filter,
    window_days,
)

CUSTOMER = "CustomerID"
DAY = "view_date"
N = "drm_keys_needed"

# Source names, as they appear in per-source results.
SOURCE_A = "view_log_a"
SOURCE_B = "view_log_b"
SOURCE_REQUESTS = "key_requests"


# ---------------------------------------------------------------- view logs


def locked_titles(catalog: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Ids of catalogue titles that need a key (NULL flags are not locked)."""
    return catalog.where(F.col("isDRM") == F.lit(rules.locked_flag)).select(F.col("id").alias("MovieID"))


def play_days(views: DataFrame, rules: DemandRules = DEFAULT_RULES, extra: Sequence[str] = ()) -> DataFrame:
    """(CustomerID, MovieID, *extra, view_date) of plays inside the window."""
    if "view_day" in views.columns:
        window = F.col("view_day").between(F.lit(rules.start), F.lit(rules.end))
        return views.where(window).select(CUSTOMER, "MovieID", *extra, F.col("view_day").alias(DAY))
    return views.where(utc_window_filter("Date", rules.start, rules.end)).select(
        CUSTOMER, "MovieID", *extra, utc_day("Date").alias(DAY)
    )


def locked_view_days(
    views: DataFrame, catalog: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """(CustomerID, view_date) of every play of a locked title in the window.

    Not deduplicated: callers that aggregate anyway let one aggregation
    absorb repeats instead of paying for an extra shuffle.  Typed view logs
    carry ``view_day`` (their partition column), and the window then prunes
    partitions.
    """
    plays = play_days(views, rules)
    return plays.join(locked_titles(catalog, rules), "MovieID", "left_semi").select(CUSTOMER, DAY)


def locked_viewers(
    views: DataFrame, catalog: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Distinct customer-days that played a locked title in the window.

    Customer 0 is kept; a NULL customer is kept as a value of its own.
    """
    return locked_view_days(views, catalog, rules).distinct()


# ------------------------------------------------------------- key requests


def request_rows(requests: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """(CustomerID, view_date, Mac) of requests in the window from real customers.

    Rows whose Date gives no day are skipped; Mac is kept exactly as given.
    Typed request tables already carry ``request_day`` (their partition
    column): it is used as is, so the window prunes partitions instead of
    parsing text.
    """
    if "request_day" in requests.columns:
        day = F.col("request_day")
    elif rules.bad_dates == "fail":
        parsed = request_day("Date")
        bad = parsed.isNull() & F.col("Date").isNotNull()
        message = F.concat(F.lit("key request Date gives no day: "), F.col("Date"))
        day = F.when(bad, F.raise_error(message)).otherwise(parsed)
    else:
        day = request_day("Date")
    rows = requests.select(CUSTOMER, day.alias(DAY), "Mac")
    return rows.where(
        F.col(DAY).between(F.lit(rules.start), F.lit(rules.end))
        & F.col(CUSTOMER).isNotNull()
        & (F.col(CUSTOMER) != F.lit(rules.sentinel_id))
    )


def request_customer_days(requests: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (CustomerID, view_date, Mac) triples before subscription checks."""
    return request_rows(requests, rules).distinct()


def request_pairs(requests: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (CustomerID, view_date) pairs of requests, devices dropped."""
    return request_rows(requests, rules).select(CUSTOMER, DAY).distinct()


def listed_customers(subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Customers with any subscription to a listed package, at any date."""
    return (
        subscriptions.where(F.col("ServiceID").isin(list(rules.service_ids)) & F.col(CUSTOMER).isNotNull())
        .select(CUSTOMER)
        .distinct()
    )


def listed_since(subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Per customer, the first day a listed subscription began (NULL dates ignored)."""
    return (
        subscriptions.where(
            F.col("ServiceID").isin(list(rules.service_ids))
            & F.col(CUSTOMER).isNotNull()
            & F.col("Date").isNotNull()
        )
        .groupBy(CUSTOMER)
        .agg(F.min("Date").alias("listed_since"))
    )


def validated_requesters(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Request customer-days whose customer ever held a listed package.

    "Ever" includes subscriptions that began after the request, a practical
    rule where no daily subscription status exists; see
    :func:`active_subscription_pairs` for the point-in-time rule.
    """
    return request_pairs(requests, rules).join(listed_customers(subscriptions, rules), CUSTOMER, "left_semi")


def unvalidated_pairs(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Request customer-days whose customer never held a listed package."""
    return request_pairs(requests, rules).join(listed_customers(subscriptions, rules), CUSTOMER, "left_anti")


def active_subscription_pairs(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Request customer-days on or after the customer's first listed subscription.

    The point-in-time rule reduces to one equi-join with a per-customer
    minimum, so no range join is needed.
    """
    return (
        request_pairs(requests, rules)
        .join(listed_since(subscriptions, rules), CUSTOMER, "inner")
        .where(F.col("listed_since") <= F.col(DAY))
        .select(CUSTOMER, DAY)
    )


# ------------------------------------------------------------------ sources


def demand_sources(
    catalog: DataFrame,
    subscriptions: DataFrame,
    requests: DataFrame,
    views_a: DataFrame,
    views_b: DataFrame,
    rules: DemandRules = DEFAULT_RULES,
    distinct: bool = False,
) -> dict[str, DataFrame]:
    """The three demand sources as (CustomerID, view_date) DataFrames by name.

    With ``distinct=False`` the view-log sources keep repeats, for callers
    that aggregate; the request source is always distinct (it is reduced
    before its join).
    """
    view = locked_viewers if distinct else locked_view_days
    return {
        SOURCE_A: view(views_a, catalog, rules),
        SOURCE_B: view(views_b, catalog, rules),
        SOURCE_REQUESTS: validated_requesters(requests, subscriptions, rules),
    }


def locked_view_days_by_attribute(
    views: DataFrame,
    catalog: DataFrame,
    attribute: Column,
    name: str,
    rules: DemandRules = DEFAULT_RULES,
) -> DataFrame:
    """(name, CustomerID, view_date) of plays of locked titles in the window.

    ``attribute`` is an expression over the catalogue (a normalised country,
    a release decade).  The catalogue side (id and attribute of the locked
    titles) is a small dimension, broadcast when under the size threshold.
    """
    titles = catalog.where(F.col("isDRM") == F.lit(rules.locked_flag)).select(
        F.col("id").alias("MovieID"), attribute.alias(name)
    )
    return play_days(views, rules).join(titles, "MovieID", "inner").select(name, CUSTOMER, DAY)


def locked_view_days_by_content_type(
    views: DataFrame, catalog: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """(content_type, CustomerID, view_date): plays of locked titles by the play's content type."""
    plays = play_days(views, rules, extra=("FType",))
    locked = plays.join(locked_titles(catalog, rules), "MovieID", "left_semi")
    return locked.select(content_type("FType").alias("content_type"), CUSTOMER, DAY)


def locked_view_days_by_country(
    views: DataFrame, catalog: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """(country, CustomerID, view_date): plays by the title's normalised origin country."""
    return locked_view_days_by_attribute(views, catalog, origin_country("PublishCountry"), "country", rules)


def locked_view_days_by_decade(
    views: DataFrame, catalog: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """(decade, CustomerID, view_date): plays by the title's release decade."""
    return locked_view_days_by_attribute(views, catalog, release_decade("release"), "decade", rules)


def title_savings(
    catalog: DataFrame,
    subscriptions: DataFrame,
    requests: DataFrame,
    views_a: DataFrame,
    views_b: DataFrame,
    rules: DemandRules = DEFAULT_RULES,
) -> DataFrame:
    """Per locked title played in the window: customer-days, and those that need a key for it alone.

    A customer-day needs its key for one title alone if the customer played no
    other locked title that day and made no validated request.  Columns:
    title_id, toptitle, customer_days, keys_saved.
    """
    locked = locked_titles(catalog, rules)
    plays = play_days(views_a, rules).unionByName(play_days(views_b, rules)).where(F.col(CUSTOMER).isNotNull())
    plays = plays.join(locked, "MovieID", "left_semi").distinct()
    days = plays.groupBy("MovieID").agg(F.count("*").alias("customer_days"))

    one_title = plays.groupBy(CUSTOMER, DAY).agg(F.min("MovieID").alias("only"), F.max("MovieID").alias("last")).where("only = last")
    alone = one_title.join(validated_requesters(requests, subscriptions, rules), [CUSTOMER, DAY], "left_anti")
    saved = alone.groupBy(F.col("only").alias("MovieID")).agg(F.count("*").alias("keys_saved"))
    titles = catalog.select(F.col("id").alias("MovieID"), "toptitle")
    return titles.join(days, "MovieID").join(saved, "MovieID", "left").na.fill(0, ["keys_saved"]).withColumnRenamed("MovieID", "title_id")


def tagged_union(sources: Mapping[str, DataFrame], name: str = "source") -> DataFrame:
    """Union of (CustomerID, view_date) sources with a column naming each."""
    parts = [df.select(F.lit(src).alias(name), CUSTOMER, DAY) for src, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_viewers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Set union of the sources: each (customer, day) once."""
    parts = [df.select(CUSTOMER, DAY) for df in sources.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


# ------------------------------------------------------------- daily counts


def daily_demand(viewer_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL customers per day, with calendar labels.

    A day whose only viewer-days have a NULL customer gets a row with 0.
    ``by`` adds segment columns, so one job counts many series.
    """
    counts = viewer_days.groupBy(*by, DAY).agg(F.count_distinct(CUSTOMER).alias(N))
    return counts.select(*by, F.col(DAY).alias("date"), F.col(N), *calendar_columns(DAY))


def gap_filled(daily: DataFrame, rules: DemandRules = DEFAULT_RULES, by: Sequence[str] = ()) -> DataFrame:
    """Every window day present, 0 where no customer needed a key.

    With segments, each segment's days are packed into a map in one
    aggregation (at most one entry per window day, so the group is bounded by
    the calendar) and the calendar is generated from that row; the counts are
    computed once and no join is needed.
    """
    days = F.explode(F.sequence(F.lit(rules.start), F.lit(rules.end), F.expr("INTERVAL 1 DAY")))
    if by:
        packed = daily.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("date", N))).alias("_days"))
        grid = packed.select(*by, "_days", days.alias("date"))
        count = F.try_element_at(F.col("_days"), F.col("date"))
        filled = grid.select(*by, "date", count.alias(N))
    else:
        calendar = window_days(daily.sparkSession, rules.start, rules.end)
        filled = calendar.join(daily.select("date", N), ["date"], "left")
    return filled.select(
        *by,
        "date",
        F.coalesce(F.col(N), F.lit(0)).cast("bigint").alias(N),
        *calendar_columns("date"),
    )


def demand_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL customers per (source, date)."""
    tagged = tagged_union(sources)
    return tagged.groupBy("source", F.col(DAY).alias("date")).agg(F.count_distinct(CUSTOMER).alias(N))


def source_bits(sources: Mapping[str, DataFrame]) -> dict[str, int]:
    """One bit per source, assigned in alphabetical order of the names."""
    return {name: 1 << i for i, name in enumerate(sorted(sources))}


def customer_day_masks(sources: Mapping[str, DataFrame]) -> DataFrame:
    """(CustomerID, view_date, mask): the set of sources holding each pair.

    ``bit_or`` is a map-side-combinable aggregate, so repeats collapse before
    the shuffle on (customer, day).  NULL customers form their own pairs.
    """
    bits = source_bits(sources)
    tagged = [df.select(CUSTOMER, DAY, F.lit(bits[name]).alias("bit")) for name, df in sources.items()]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    return union.groupBy(CUSTOMER, DAY).agg(F.bit_or("bit").alias("mask"))


def has_source(bit: int) -> Column:
    return F.col("mask").bitwiseAND(F.lit(bit)) != F.lit(0)


def source_combinations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Customer-days per combination of sources holding them.

    Names are joined with '+' in alphabetical order.  NULL customers are
    left out.
    """
    bits = source_bits(sources)
    masks = customer_day_masks(sources).where(F.col(CUSTOMER).isNotNull())
    label = F.concat_ws("+", *[F.when(has_source(bits[n]), F.lit(n)) for n in sorted(bits)])
    return masks.groupBy(label.alias("sources")).agg(F.count(F.lit(1)).alias("customer_days"))


def daily_source_breakdown(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per day: total demand, each source's customers, customers in one source only.

    Everything comes from one (customer, day) aggregation.  Columns:
    ``date, drm_keys_needed, <source>`` per source, ``only_one_source``.
    """
    bits = source_bits(sources)
    masks = customer_day_masks(sources)
    known = F.col(CUSTOMER).isNotNull()
    single = F.bit_count(F.col("mask")) == F.lit(1)
    per_source = [F.count_if(known & has_source(bit)).alias(name) for name, bit in bits.items()]
    return masks.groupBy(F.col(DAY).alias("date")).agg(
        F.count(CUSTOMER).alias(N), *per_source, F.count_if(known & single).alias("only_one_source")
    )


def device_demand(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Distinct devices and distinct customers per day among validated requests."""
    triples = request_customer_days(requests, rules).join(
        listed_customers(subscriptions, rules), CUSTOMER, "left_semi"
    )
    return triples.groupBy(F.col(DAY).alias("date")).agg(
        F.count_distinct("Mac").alias("devices"),
        F.count_distinct(CUSTOMER).alias("customers"),
    )


def demand_by_package(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Validated request customers per (listed package, day).

    A customer holding several listed packages counts under each, so the
    fan-out of the join is bounded by the number of listed packages.
    """
    packages = (
        subscriptions.where(F.col("ServiceID").isin(list(rules.service_ids)) & F.col(CUSTOMER).isNotNull())
        .select(CUSTOMER, F.col("ServiceID").alias("package"))
        .distinct()
    )
    pairs = request_pairs(requests, rules).join(packages, CUSTOMER, "inner")
    return pairs.groupBy("package", F.col(DAY).alias("date")).agg(F.count(F.lit(1)).alias(N))


def device_identity_audit(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Per day, how far exact device strings overstate devices among validated requests.

    ``raw_devices`` counts distinct Mac strings as given; ``normalized_devices``
    counts distinct MAC digits (any case or separator), leaving out the
    all-zero placeholder and unreadable values; ``placeholder_rows`` and
    ``null_mac_rows`` count distinct (customer, day, Mac) rows of each kind.
    """
    triples = request_customer_days(requests, rules).join(
        listed_customers(subscriptions, rules), CUSTOMER, "left_semi"
    )
    digits = mac_digits("Mac")
    real = F.when(digits != F.lit(PLACEHOLDER_MAC), digits)
    return triples.groupBy(F.col(DAY).alias("date")).agg(
        F.count_distinct("Mac").alias("raw_devices"),
        F.count_distinct(real).alias("normalized_devices"),
        F.count_if(digits == F.lit(PLACEHOLDER_MAC)).alias("placeholder_rows"),
        F.count_if(F.col("Mac").isNull()).alias("null_mac_rows"),
    )


def daily_sketches(sources: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of customers per (source, day): ``source, view_date, sketch``.

    Sketches are built map-side and are mergeable: sketches stored for past
    days can be combined with sketches of newly landed rows (``hll_union_agg``)
    without rescanning history.  ``lg_config_k = 14`` gives a relative
    standard error near 0.8%.
    """
    return (
        tagged_union(sources)
        .groupBy("source", DAY)
        .agg(F.hll_sketch_agg(CUSTOMER, lg_config_k).alias("sketch"))
    )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Per day, the estimated distinct customers over all sketches of that day."""
    return sketches.groupBy(F.col(DAY).alias("date")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_keys_needed")
    )


def per_day_count(pairs: DataFrame, name: str) -> DataFrame:
    """Rows per day of distinct (customer, day) pairs, as distinct customers."""
    return pairs.groupBy(F.col(DAY).alias("date")).agg(F.count(CUSTOMER).alias(name))


def ghost_requesters(
    requests: DataFrame, subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES
) -> DataFrame:
    """Requesting customers who never held a listed package, with activity."""
    triples = request_customer_days(requests, rules).join(
        listed_customers(subscriptions, rules), CUSTOMER, "left_anti"
    )
    return triples.groupBy(CUSTOMER).agg(
        F.count_distinct(DAY).alias("request_days"),
        F.count_distinct("Mac").alias("devices"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )

"""Load checks and data-quality audits of the input tables.

Each audit reads a table once: per-table statistics are one aggregation
(several conditional counts in the same pass), and multi-table reports are a
union of one-row results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.functions.dates import request_day, utc_day
from keypool.functions.stats import rounded


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows") for name, df in tables.items()]
    )


def locked_content_share(catalog: DataFrame) -> DataFrame:
    """Titles per ``isDRM`` value (NULL is its own value) and their share, 1 decimal.

    The share divides by a total taken over the grouped rows, one per flag
    value, so the window runs on a handful of rows.
    """
    counts = catalog.groupBy("isDRM").agg(F.count(F.lit(1)).alias("content_count"))
    total = F.sum("content_count").over(Window.partitionBy())
    return counts.select("isDRM", "content_count", rounded(F.col("content_count") * F.lit(100.0) / total, 1).alias("pct"))


def request_log_profile(requests: DataFrame) -> DataFrame:
    """Request-day range, distinct days, customers and devices, unfiltered."""
    day = request_day("Date")
    return requests.select(day.alias("day"), "CustomerID", "Mac").agg(
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
        F.count_distinct("day").alias("distinct_days"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.count_distinct("Mac").alias("unique_devices"),
    )


def approx_request_profile(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct customers and devices.

    Uses mergeable DataSketches HLL sketches (``lg_config_k = 14``: relative
    standard error near 0.8%), which are also much cheaper to update than
    ``approx_count_distinct`` at the same accuracy.
    """
    return requests.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_config_k)).alias("approx_unique_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Mac", lg_config_k)).alias("approx_unique_devices"),
    )


def devices_per_customer(requests: DataFrame) -> DataFrame:
    """Distinct devices over distinct customers: a ratio of totals, 2 decimals."""
    totals = requests.agg(
        F.count_distinct("Mac").alias("unique_devices"),
        F.count_distinct("CustomerID").alias("unique_customers"),
    )
    ratio = F.try_divide(F.col("unique_devices").cast("double"), F.nullif(F.col("unique_customers"), F.lit(0)))
    return totals.select("unique_devices", "unique_customers", rounded(ratio, 2).alias("devices_per_customer"))


def null_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, with the table's row count.

    One aggregation per table computes every column's count; ``unpivot``
    turns that row into one row per column.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__total_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
        )
        long_ = counts.unpivot("__total_rows", df.columns, "column_name", "null_count")
        parts.append(
            long_.select(
                F.lit(name).alias("tbl"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("__total_rows").alias("total_rows"),
            )
        )
    return _union(parts)


def _range_counts(name: str, day: Column, df: DataFrame, rules: DemandRules) -> DataFrame:
    d = df.select(day.alias("day"))
    lo, hi = F.lit(rules.start), F.lit(rules.end)
    return d.agg(
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
        F.count_if(F.col("day") < lo).alias("rows_before"),
        F.count_if(F.col("day").between(lo, hi)).alias("rows_in_window"),
        F.count_if(F.col("day") > hi).alias("rows_after"),
        F.count_if(F.col("day").isNull()).alias("rows_undated"),
    ).select(F.lit(name).alias("tbl"), "*")


def date_range_audit(tables: Mapping[str, DataFrame], rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Per dated table: day range and rows before, inside, after the window, undated."""
    days = {
        "service_subscriptions": F.col("Date"),
        "key_requests": request_day("Date"),
        "view_log_a": utc_day("Date"),
        "view_log_b": utc_day("Date"),
    }
    return _union([_range_counts(name, days[name], tables[name], rules) for name in days if name in tables])


def bad_request_dates(requests: DataFrame) -> DataFrame:
    """Key-request rows whose Date gives no day, unchanged, repeats kept."""
    return requests.where(request_day("Date").isNull()).select("CustomerID", "Date", "Mac")


def unknown_title_views(views: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Per (log, UTC day) with unknown titles: unknown plays, all plays, customers.

    A play is unknown when its MovieID is NULL or not a catalogue id.  The
    catalogue ids join as a small dimension (broadcast when under the size
    threshold); each log is then aggregated once.
    """
    ids = catalog.select(F.col("id").alias("MovieID")).distinct().select("MovieID", F.lit(True).alias("_known"))
    parts = []
    for name, df in views.items():
        marked = df.select("CustomerID", "MovieID", utc_day("Date").alias("date")).join(ids, "MovieID", "left")
        unknown = F.col("_known").isNull()
        counts = marked.groupBy("date").agg(
            F.count_if(unknown).alias("unknown_plays"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(unknown, F.col("CustomerID"))).alias("unknown_customers"),
        )
        parts.append(counts.where(F.col("unknown_plays") > 0).select(F.lit(name).alias("source"), "*"))
    return _union(parts)


def duplicate_row_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows left after collapsing exact repeats, repeats.

    Grouping on every column treats NULL as equal to NULL; partial
    aggregation collapses repeats map-side, so a row repeated millions of
    times crosses the shuffle once per task.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        stats = groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("tbl"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union(parts)

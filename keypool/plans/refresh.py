"""Incremental refresh of the saved daily series.

When new log rows land, only recent days can change.  The refresh recomputes
the days from ``since`` onward (the window filters reach the scans, so only
recent files and row groups are read) and merges them with the saved earlier
days.  A recomputed day replaces its saved row, a day that no longer has
viewers disappears, and earlier days keep their values.  The merged series has
one row per day, so it is simply saved anew.  Running the refresh again with
the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.plans.demand import daily_series
from keypool.schemas import DAILY_SERIES
from keypool.session import run_dir
from keypool.sources.tables import Inputs, save_table

SERIES_COLUMNS = [f.name for f in DAILY_SERIES.fields]


def save_partitioned_series(series: DataFrame, table: str, path: str) -> DataFrame:
    """Save a daily series as ``table`` at ``path``, one partition per date."""
    save_table(series.select(*SERIES_COLUMNS), table, path, partition_by=("date",))
    return read_series(series.sparkSession, table)


def read_series(spark: SparkSession, table: str) -> DataFrame:
    """The saved series in its canonical column order."""
    return spark.table(table).select(*SERIES_COLUMNS)


def refresh_daily_demand(
    inputs: Inputs,
    table: str,
    since: dt.date,
    rules: DemandRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute dates from ``since`` to the window end and merge them by date."""
    spark = inputs.catalog.sparkSession
    recent = rules.with_window(max(since, rules.start), rules.end)
    recomputed = F.col("date").between(F.lit(recent.start), F.lit(recent.end))
    earlier = read_series(spark, table).where(~recomputed)
    merged = earlier.unionByName(daily_series(inputs, recent).select(*SERIES_COLUMNS))
    return save_partitioned_series(merged, table, run_dir(spark, f"tables/{table}"))

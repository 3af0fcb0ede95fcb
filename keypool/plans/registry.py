"""Index of the batch jobs by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keypool.plans import capacity, demand, forecasting, ingest, outliers, profiling, statistics

MODULES = (demand, statistics, outliers, capacity, forecasting, profiling, ingest)


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, folder)`` job of the plan modules, by function name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs

"""Ingest jobs: typed tables in a namespace, and the CSV exchange check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keypool.schemas import SCHEMAS
from keypool.session import run_dir
from keypool.sources import csv_exchange, ingest
from keypool.sources.tables import read_inputs

# Jobs of this module, for the command-line runner.
JOBS = (
    "raw_ingest",
    "csv_ingest",
)

NAMESPACE = "keypool_raw"


def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five inputs into typed tables of ``keypool_raw``; report per table.

    Key requests without a usable day go to the quarantine table.  Columns:
    tbl, rows_read, rows_written, rows_quarantined.
    """
    return ingest.ingest(spark, read_inputs(spark, folder), NAMESPACE, run_dir(spark, "warehouse"))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five inputs as header CSV, read them back typed, and compare.

    Columns: tbl, rows_source, rows_read, rows_unmatched (0 when every row and
    value survived the exchange).
    """
    tables = read_inputs(spark, folder).by_name()
    return csv_exchange.round_trip(spark, tables, SCHEMAS, run_dir(spark, "exports/csv"))

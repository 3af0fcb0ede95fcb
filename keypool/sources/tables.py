"""Read the five input tables and write result tables.

Inputs are read with their declared schemas.  A folder holds one Parquet
file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.schemas import CALENDAR_SCHEMAS, SCHEMAS, SESSION_SCHEMAS, ddl

# Table property that marks the tables this library may replace.
SAVED_MARK = "keypool.saved"


def read_table(spark: SparkSession, folder: str, name: str, path: str | None = None) -> DataFrame:
    """One input table under its declared schema, from ``path`` or ``folder/<name>.parquet``."""
    return spark.read.schema((SCHEMAS | SESSION_SCHEMAS | CALENDAR_SCHEMAS)[name]).parquet(path or f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The five raw inputs of the demand analysis."""

    catalog: DataFrame
    subscriptions: DataFrame
    requests: DataFrame
    views_a: DataFrame
    views_b: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "title_catalog": self.catalog,
            "service_subscriptions": self.subscriptions,
            "key_requests": self.requests,
            "view_log_a": self.views_a,
            "view_log_b": self.views_b,
        }


def read_inputs(spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None) -> Inputs:
    """All five inputs from ``folder``; scans are lazy and column-pruned.

    ``paths`` maps table names to their own locations (files, directories or
    globs) where they do not sit in ``folder`` as ``<name>.parquet``.
    """
    where = dict(paths or {})

    def table(name: str) -> DataFrame:
        return read_table(spark, folder, name, where.get(name))

    return Inputs(
        catalog=table("title_catalog"),
        subscriptions=table("service_subscriptions"),
        requests=table("key_requests"),
        views_a=table("view_log_a"),
        views_b=table("view_log_b"),
    )


def read_namespace(spark: SparkSession, namespace: str) -> Inputs:
    """The five inputs from catalog tables of ``namespace`` (for example the
    typed tables written by the raw ingest).  Typed key requests carry their
    ``request_day`` partition column, which the demand jobs use directly."""

    def table(name: str) -> DataFrame:
        return spark.table(f"`{namespace}`.`{name}`")

    return Inputs(
        catalog=table("title_catalog"),
        subscriptions=table("service_subscriptions"),
        requests=table("key_requests"),
        views_a=table("view_log_a"),
        views_b=table("view_log_b"),
    )


# Output locations written by this process.  Writers replace only these;
# anything else already present at a target makes the write fail instead.
_OWNED: set[str] = set()


def write_mode(path: str) -> str:
    """``overwrite`` for a location this process wrote before, else ``errorifexists``."""
    return "overwrite" if path in _OWNED else "errorifexists"


def owned(path: str) -> None:
    """Record ``path`` as written by this process."""
    _OWNED.add(path)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` and point table ``name`` at the files; return the table.

    The first save goes to ``path``, which must not exist yet, and each later
    one to a new folder beside it.  So results that still read an earlier save
    stay valid, and a job that fails while writing leaves the old table in
    place.  The tables are external and marked as saved by this library; a
    table of the same name without the mark is never replaced.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and not spark.sql(f"SHOW TBLPROPERTIES `{name}`").where(F.col("key") == SAVED_MARK).count():
        raise ValueError(f"table {name} exists and was not saved by keypool")
    location = f"{path}-{uuid.uuid4().hex[:12]}" if path in _OWNED else path
    df.write.partitionBy(*partition_by).parquet(location)
    owned(path)
    if exists:
        spark.sql(f"DROP TABLE `{name}`")
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE `{name}` ({ddl(df.schema)}) USING parquet {parts} "
        f"LOCATION '{location}' TBLPROPERTIES ('{SAVED_MARK}' = 'true')"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-wide temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df

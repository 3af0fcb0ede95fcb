"""Typed ingest of the five raw inputs into a catalog namespace.

Each input is read under its declared schema and written to a declared
table of the same name in ``namespace``, replacing earlier content, so a
rerun leaves the same tables.  Key requests gain ``request_day``, the day
their Date text gives; rows whose Date gives none go, unchanged, to
``key_requests_quarantine``.  The typed request table is partitioned by
``request_day`` and the typed view logs by ``view_day`` (the UTC day of the
play), so later jobs prune to the days they need.

Tables are external: their files live under ``location`` (a shared folder),
and their declarations can be replayed by any later session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keypool.functions.dates import request_day, utc_day
from keypool.schemas import KEY_REQUESTS, SCHEMAS, VIEW_LOG, ddl
from keypool.sources.tables import Inputs

QUARANTINE = "key_requests_quarantine"
TYPED_REQUESTS = T.StructType([*KEY_REQUESTS.fields, T.StructField("request_day", T.DateType())])
TYPED_VIEWS = T.StructType([*VIEW_LOG.fields, T.StructField("view_day", T.DateType())])
VIEW_LOGS = ("view_log_a", "view_log_b")


def declare_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if absent; its folder is under ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
        f"COMMENT 'Typed inputs of the licence-key demand analysis' "
        f"LOCATION '{location}/{namespace}.db'"
    )


def declare_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Declare the five typed tables and the quarantine table if absent."""
    base = f"{location}/{namespace}.db"
    for name, schema in SCHEMAS.items():
        if name == "key_requests":
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl(TYPED_REQUESTS)}) "
                f"USING parquet PARTITIONED BY (request_day) LOCATION '{base}/{name}'"
            )
        elif name in VIEW_LOGS:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl(TYPED_VIEWS)}) "
                f"USING parquet PARTITIONED BY (view_day) LOCATION '{base}/{name}'"
            )
        else:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl(schema)}) "
                f"USING parquet LOCATION '{base}/{name}'"
            )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{QUARANTINE}` ({ddl(KEY_REQUESTS)}) "
        f"USING parquet LOCATION '{base}/{QUARANTINE}'"
    )


def catalog_setup(spark: SparkSession, namespace: str, location: str, use: bool = False) -> DataFrame:
    """Create the namespace and declare its tables, idempotently.

    With ``use=True`` the namespace also becomes the session's current one,
    so later unqualified table names resolve there.  Returns the declared
    layout: one row per (tbl, column_name, data_type).
    """
    declare_namespace(spark, namespace, location)
    declare_tables(spark, namespace, location)
    if use:
        spark.catalog.setCurrentDatabase(namespace)
    rows = [
        (t.name, c.name, c.dataType)
        for t in spark.catalog.listTables(namespace)
        if not t.isTemporary
        for c in spark.catalog.listColumns(t.name, namespace)
    ]
    return spark.createDataFrame(rows, "tbl string, column_name string, data_type string")


def _count(df: DataFrame, tbl: str, column: str) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    cols = {"rows_read": zero, "rows_written": zero, "rows_quarantined": zero}
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    cols[column] = F.col("_n")
    return counted.select(F.lit(tbl).alias("tbl"), *[v.alias(k) for k, v in cols.items()])


def ingest(
    spark: SparkSession, inputs: Inputs, namespace: str, location: str, cluster_by_day: bool = True
) -> DataFrame:
    """Write the typed tables and return rows read, written and quarantined per table.

    ``cluster_by_day`` shuffles the logs by day before the partitioned write,
    so each day gets a few well-sized files whatever the arrival order; it
    costs one shuffle of the logs.  Logs already stored in time order can
    skip it: each scan task then covers few days and writes few files.
    """

    def by_day(df: DataFrame, column: str) -> DataFrame:
        return df.hint("rebalance", column) if cluster_by_day else df

    def replace(df: DataFrame, name: str, *partition: str) -> None:
        """Replace all of a declared table, whatever overwrite mode the session has."""
        writer = df.write.mode("overwrite").format("parquet").option("path", f"{location}/{namespace}.db/{name}")
        writer.partitionBy(*partition).option("partitionOverwriteMode", "static").saveAsTable(f"`{namespace}`.`{name}`")

    declare_namespace(spark, namespace, location)
    declare_tables(spark, namespace, location)
    parts = []
    for name, df in inputs.by_name().items():
        target = f"`{namespace}`.`{name}`"
        if name == "key_requests":
            typed = df.select(*df.columns, request_day("Date").alias("request_day"))
            dated = by_day(typed.where(F.col("request_day").isNotNull()), "request_day")
            replace(dated, name, "request_day")
            bad = typed.where(F.col("request_day").isNull()).select(*df.columns)
            replace(bad, QUARANTINE)
            parts.append(_count(spark.table(f"`{namespace}`.`{QUARANTINE}`"), name, "rows_quarantined"))
        elif name in VIEW_LOGS:
            typed = by_day(df.select(*df.columns, utc_day("Date").alias("view_day")), "view_day")
            replace(typed, name, "view_day")
        else:
            replace(df, name)
        parts.append(_count(df, name, "rows_read"))
        parts.append(_count(spark.table(target), name, "rows_written"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("tbl").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_read", "rows_written", "rows_quarantined")]
    )

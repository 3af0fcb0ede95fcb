"""CSV exchange of the input tables: header exports, typed reads, round-trip check.

Layout of an export: comma-separated, one header row, fields quoted where
needed with quotes doubled inside them, NULL as an empty unquoted field, an
empty string as a quoted empty field, timestamps in ISO-8601 UTC with
microseconds and dates as yyyy-mm-dd.  White space is kept as it is.

Spark can read a CSV file in several parts only if every line break in it ends
a row.  An export therefore keeps the few rows whose text holds a line break in
files of their own: ``line_breaks=true`` beside ``line_breaks=false``.

Reads apply the declared schema (no inference) in FAILFAST mode: a value
that does not fit its column's type fails the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keypool.sources.tables import owned, write_mode

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Folders of an export are named for this column.
LINE_BREAKS = "line_breaks"
# A file with line breaks in its rows is read by one task, so none grows beyond this.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as header CSV files under ``path``, for :func:`read_export`.

    An export this process wrote before is replaced; any other existing
    ``path`` makes the write fail rather than be deleted.
    """
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    broken = F.coalesce(F.concat_ws("", *texts).rlike(r"[\r\n]"), F.lit(False))
    writer = df.withColumn(LINE_BREAKS, broken).write.mode(write_mode(path)).partitionBy(LINE_BREAKS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).options(**CSV_OPTIONS).csv(path)
    owned(path)


# Spark's reader would map a quoted empty field to NULL, like an unquoted one,
# because both markers default to "".  Quoted empties are read as this
# private-use character instead and turned back into "".
EMPTY_MARK = "\ue000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files under ``schema``; bad values fail the read.

    With ``line_breaks=False``, for files whose texts hold none, Spark splits
    large files over tasks; otherwise one task reads each file.
    """
    opts = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "mode": "FAILFAST", "multiLine": line_breaks}
    raw = spark.read.schema(schema).options(**opts).csv(path)
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            col = F.when(col == F.lit(EMPTY_MARK), F.lit("")).otherwise(col)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what :func:`write_csv` wrote to ``path``."""
    rows = spark.createDataFrame([], schema)
    for line_breaks in (False, True):
        try:
            rows = rows.unionByName(read_csv(spark, f"{path}/{LINE_BREAKS}={str(line_breaks).lower()}", schema, line_breaks))
        except AnalysisException as error:
            # An export has no folder for a kind of row that its table lacks.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return rows


def unmatched_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows of either side with no equal row left on the other, as one count.

    Both sides are tagged +1 / -1 and grouped on every column (NULL equal to
    NULL); the absolute sums count unpaired rows.  Partial aggregation folds
    repeats map-side.
    """
    cols = [F.col(f"`{c}`") for c in source.columns]
    tagged = source.select(*cols, F.lit(1).alias("_side")).unionByName(copy.select(*cols, F.lit(-1).alias("_side")))
    groups = tagged.groupBy(*cols).agg(F.sum("_side").alias("_d"))
    return groups.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("rows_unmatched"))


def round_trip(spark: SparkSession, tables: dict[str, DataFrame], schemas: dict[str, T.StructType], folder: str) -> DataFrame:
    """Export each table to ``folder/<name>``, read it back, compare as multisets."""
    parts = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        write_csv(df, path)
        back = read_export(spark, path, schemas[name])
        src = df.agg(F.count(F.lit(1)).alias("rows_source"))
        read = back.agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(
            src.select(F.lit(name).alias("tbl"), "rows_source", F.lit(None).cast("bigint").alias("rows_read"),
                       F.lit(None).cast("bigint").alias("rows_unmatched"))
            .unionByName(read.select(F.lit(name).alias("tbl"), F.lit(None).cast("bigint").alias("rows_source"),
                                     "rows_read", F.lit(None).cast("bigint").alias("rows_unmatched")))
            .unionByName(unmatched_rows(df, back).select(F.lit(name).alias("tbl"),
                                                         F.lit(None).cast("bigint").alias("rows_source"),
                                                         F.lit(None).cast("bigint").alias("rows_read"),
                                                         "rows_unmatched"))
        )
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("tbl").agg(
        F.max("rows_source").alias("rows_source"),
        F.max("rows_read").alias("rows_read"),
        F.max("rows_unmatched").alias("rows_unmatched"),
    )

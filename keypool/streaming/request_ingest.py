"""Exactly-once ingest of the key-request log from a file stream.

The landing folder is read as a stream under the declared schema.  Rows
whose Date gives a request day are appended to the typed request table as
(customer_id, request_day, device); every other row goes, unchanged, to the
quarantine table.  Each output is a separate streaming query with Spark's
file sink and its own checkpoint: the sink's commit log makes every
micro-batch land exactly once, also after a stop or a failure and restart.
Repeated input rows stay repeated, since each is a request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keypool.functions.dates import request_day
from keypool.schemas import KEY_REQUESTS


@dataclass(frozen=True)
class IngestPaths:
    """Landing folder, the two output tables and their checkpoints."""

    landing: str
    typed: str
    quarantine: str
    checkpoint: str


def typed_requests(raw: DataFrame) -> DataFrame:
    """Dated requests in the typed layout."""
    day = request_day("Date")
    return raw.where(day.isNotNull()).select(
        F.col("CustomerID").alias("customer_id"),
        day.alias("request_day"),
        F.col("Mac").alias("device"),
    )


def undated_requests(raw: DataFrame) -> DataFrame:
    """Requests whose Date gives no day, unchanged."""
    return raw.where(request_day("Date").isNull()).select("CustomerID", "Date", "Mac")


def start_request_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the typed and quarantine streams; returns both queries."""
    reader = spark.readStream.schema(KEY_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(paths.landing)
    started = []
    for name, frame, out in (
        ("typed", typed_requests(raw), paths.typed),
        ("quarantine", undated_requests(raw), paths.quarantine),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("path", out)
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        started.append(writer.start())
    return started


def read_typed(spark: SparkSession, typed: str) -> DataFrame:
    """The typed request table as committed by the stream."""
    return spark.read.parquet(typed).select("customer_id", "request_day", "device")

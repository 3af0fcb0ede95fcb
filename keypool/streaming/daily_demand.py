"""The daily key-demand series kept current from streaming logs.

The two view logs and the key-request log are read as file streams under
their declared schemas; the catalogue and the subscriptions are fixed tables
joined to each micro-batch (stream-static left-semi joins).  Each source is
reduced to (customer, day) rows, the three are unioned, and

* ``withWatermark`` on the day (midnight UTC as a TIMESTAMP) bounds state.
  A row is dropped as late once its day is at or before the newest day seen
  minus the allowance; with two chained stateful operators Spark applies
  the watermark of two micro-batches back to incoming rows, so rows are
  kept a little longer than the allowance, never shorter;
* ``dropDuplicates`` on (customer, day) keeps one row per customer-day across
  streams and micro-batches, so a customer counts once per day;
* a per-day ``count`` of customers gives the demand, emitted in update mode:
  each micro-batch writes only the days it changed.

State is one row per open customer-day plus one per day.  It is kept on the
executors' disks, so that it may outgrow their memory, and is checkpointed, so
a restarted query continues without counting anyone twice.  The sink is a
folder of per-batch parquet parts (``batch_id=N``): writes are append-only,
and a micro-batch replayed after a failure writes the same rows again, so
reading the latest batch per day gives an exactly-once view.  Compaction
(:func:`compact_sink`) folds the batches into snapshots, so readers of a
long-running stream read one snapshot plus the batches after it.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES, Capacity, DemandRules
from keypool.functions.dates import request_day, utc_day
from keypool.functions.stats import rounded
from keypool.operators.demand import listed_customers, locked_titles
from keypool.schemas import KEY_REQUESTS, VIEW_LOG
from keypool.session import shared_dir


# Columns of a batch in the sink, and with its number.
SERIES = "date date, drm_keys_needed bigint"
SNAPSHOT = f"{SERIES}, batch_id int"
# Spark's default store would hold every customer-day in the executors' heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamPaths:
    """Landing folders of the three logs, plus the sink and checkpoint folders."""

    views_a: str
    views_b: str
    requests: str
    sink: str
    checkpoint: str


def _day_start(day: F.Column) -> F.Column:
    """Midnight UTC of a DATE as a TIMESTAMP, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def _read(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def viewer_day_stream(
    spark: SparkSession,
    paths: StreamPaths,
    catalog: DataFrame,
    subscriptions: DataFrame,
    rules: DemandRules = DEFAULT_RULES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming (CustomerID, day) rows of the three demand sources.

    The catalogue and subscriptions are fixed for the life of the query: the
    locked-title ids and the listed customers are computed once and
    checkpointed to the shared folder, so each micro-batch joins against
    those compact sets instead of re-aggregating the dimension tables.
    """
    shared_dir(spark)
    locked = locked_titles(catalog, rules).distinct().checkpoint()
    listed = listed_customers(subscriptions, rules).checkpoint()
    lo, hi = F.lit(rules.start), F.lit(rules.end)
    views = []
    for path in (paths.views_a, paths.views_b):
        plays = _read(spark, path, VIEW_LOG, max_files_per_trigger).select(
            "CustomerID", "MovieID", utc_day("Date").alias("day")
        )
        views.append(
            plays.where(F.col("day").between(lo, hi)).join(locked, "MovieID", "left_semi").select("CustomerID", "day")
        )
    requests = _read(spark, paths.requests, KEY_REQUESTS, max_files_per_trigger).select(
        "CustomerID", request_day("Date").alias("day")
    )
    requests = requests.where(
        F.col("day").between(lo, hi)
        & F.col("CustomerID").isNotNull()
        & (F.col("CustomerID") != F.lit(rules.sentinel_id))
    ).join(listed, "CustomerID", "left_semi")
    return views[0].unionByName(views[1]).unionByName(requests.select("CustomerID", "day"))


def daily_counts(viewer_days: DataFrame, lateness_days: int | None = None) -> DataFrame:
    """Per-day distinct customers of a (CustomerID, day) stream.

    By default a row counts however late it arrives; the state then holds one
    row per customer-day of the analysis window.  With ``lateness_days`` older
    state is dropped; a row exactly that late still counts.
    """
    stamped = viewer_days.select("CustomerID", _day_start(F.col("day")).alias("day_start"))
    if lateness_days is not None:
        # The watermark itself counts as late, so it stays a second behind.
        stamped = stamped.withWatermark("day_start", f"{int(lateness_days) * 86_400 + 1} seconds")
    unique = stamped.dropDuplicates(["CustomerID", "day_start"])
    return unique.groupBy("day_start").agg(F.count("CustomerID").alias("drm_keys_needed"))


def _sink_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date((F.unix_seconds("day_start") / F.lit(86_400)).cast("int"))
        rows = batch.select(
            day.alias("date"),
            F.col("drm_keys_needed").cast("bigint").alias("drm_keys_needed"),
        )
        rows.write.mode("append").parquet(f"{sink}/batch_id={batch_id}")

    return write


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """``values`` as settings of the session, with the former ones back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_daily_demand(
    spark: SparkSession,
    paths: StreamPaths,
    catalog: DataFrame,
    subscriptions: DataFrame,
    rules: DemandRules = DEFAULT_RULES,
    lateness_days: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming demand count; returns the running query.

    ``available_now`` processes what has landed (in micro-batches of
    ``max_files_per_trigger`` files) and stops; otherwise the query runs on.
    A checkpoint that was begun with another state store keeps that one.
    """
    counts = daily_counts(
        viewer_day_stream(spark, paths, catalog, subscriptions, rules, max_files_per_trigger), lateness_days
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_sink_writer(paths.sink))
        .option("checkpointLocation", paths.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings(spark, STATE_ON_DISK):  # a query keeps the settings it started with
        return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    """Each day's row from the newest batch that wrote it."""
    return rows.groupBy("date").agg(F.max_by("drm_keys_needed", "batch_id").alias("drm_keys_needed"))


def _found(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` reads, or None where its path does not exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_batch(spark: SparkSession, sink: str, first: int) -> int:
    """Number of the newest batch from ``first`` on, ``first - 1`` if there is none.

    Batches have consecutive numbers, so a few probes find the last one; the
    sink's folders are never listed.
    """
    missing = lambda n: _found(lambda: spark.read.schema(SERIES).parquet(f"{sink}/batch_id={n}")) is None
    span = 1
    while not missing(first + span - 1):
        span *= 2
    return first - 1 + bisect.bisect_left(range(first, first + span), True, key=missing)


def compact_sink(spark: SparkSession, sink: str, snapshots: str) -> str:
    """Fold the sink's batches into a snapshot of the current series.

    The snapshot covers every batch written so far and goes to a new folder
    ``snapshots/upto=N`` (N the newest batch id); earlier snapshots and the
    batches are left in place.  Readers given ``snapshots`` start from the
    newest snapshot and read only later batches.  Returns the folder written.
    """
    rows, newest = _read_current(spark, sink, snapshots)
    if newest < 0:
        raise ValueError("the sink holds no batches yet")
    folder = f"{snapshots}/upto={newest}"
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def _read_current(spark: SparkSession, sink: str, snapshots: str | None) -> tuple[DataFrame, int]:
    """The current series, and the number of the newest batch in it."""
    saved = _found(lambda: spark.read.parquet(snapshots)) if snapshots else None
    upto = -1 if saved is None else saved.select(F.max("upto")).first()[0]
    newest = _newest_batch(spark, sink, upto + 1)
    rows = spark.createDataFrame([], SNAPSHOT)
    if saved is not None:
        rows = spark.read.schema(SERIES).parquet(f"{snapshots}/upto={upto}").withColumn("batch_id", F.lit(upto))
    if newest > upto:
        later = [f"{sink}/batch_id={n}" for n in range(upto + 1, newest + 1)]
        rows = rows.unionByName(spark.read.schema(SNAPSHOT).option("basePath", sink).parquet(*later))
    return _latest(rows), newest


def current_demand(
    spark: SparkSession, sink: str, cap: Capacity = DEFAULT_CAPACITY, snapshots: str | None = None
) -> DataFrame:
    """The live series from the sink: each day's latest count, with utilization.

    With ``snapshots`` (see :func:`compact_sink`) only the newest snapshot and
    the batches after it are read.
    """
    latest, _ = _read_current(spark, sink, snapshots)
    return latest.select(
        "date",
        F.col("drm_keys_needed").cast("bigint").alias("drm_keys_needed"),
        rounded(F.col("drm_keys_needed") * F.lit(100.0) / F.lit(cap.held), 2).alias("utilization_pct"),
    )

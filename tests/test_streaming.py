"""Streaming jobs on small landed files: equality with batch, late rows, restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from keypool.plans.demand import daily_series
from keypool.sources.tables import Inputs
from keypool.streaming.daily_demand import StreamPaths, current_demand, start_daily_demand
from keypool.streaming.request_ingest import IngestPaths, read_typed, start_request_ingest, typed_requests
from tests.fixtures import frames


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def stream_paths(base):
    return StreamPaths(
        views_a=f"{base}/a", views_b=f"{base}/b", requests=f"{base}/r", sink=f"{base}/sink", checkpoint=f"{base}/ck"
    )


def run(spark, paths, t, lateness=14):
    q = start_daily_demand(
        spark, paths, t["title_catalog"], t["service_subscriptions"], lateness_days=lateness,
        max_files_per_trigger=1, available_now=True,
    )
    q.awaitTermination()


def as_dict(df):
    return {r.date: r.drm_keys_needed for r in df.collect()}


def test_stream_equals_batch_across_restart(spark):
    t = frames(spark)
    base = tempfile.mkdtemp(prefix="keypool-stream-")
    paths = stream_paths(base)
    views_a, views_b, requests = t["view_log_a"], t["view_log_b"], t["key_requests"]
    # First half of each log, plus repeats of the same rows in a second file.
    land(views_a.limit(4), paths.views_a)
    land(views_a.limit(4), paths.views_a)
    land(views_b.limit(2), paths.views_b)
    land(requests.limit(5), paths.requests)
    # The fixture spans two months and the first half already holds June, so
    # the allowance must cover the whole span for no row to count as late.
    run(spark, paths, t, lateness=90)
    # Stop, then the rest lands and the query restarts from its checkpoint.
    land(views_a.subtract(views_a.limit(4)), paths.views_a)
    land(views_b.subtract(views_b.limit(2)), paths.views_b)
    land(requests.subtract(requests.limit(5)), paths.requests)
    land(requests, paths.requests)
    run(spark, paths, t, lateness=90)
    inputs = Inputs(t["title_catalog"], t["service_subscriptions"], requests, views_a, views_b)
    batch = as_dict(daily_series(inputs))
    got = current_demand(spark, paths.sink).collect()
    assert {r.date: r.drm_keys_needed for r in got} == batch
    assert all(r.utilization_pct == round(r.drm_keys_needed * 100 / 334000, 2) for r in got)


def test_state_is_kept_on_disk_and_settings_stay(spark):
    t = frames(spark)
    paths = stream_paths(tempfile.mkdtemp(prefix="keypool-stream-"))
    for name, folder in (("view_log_a", paths.views_a), ("view_log_b", paths.views_b), ("key_requests", paths.requests)):
        land(t[name], folder)
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    q = start_daily_demand(spark, paths, t["title_catalog"], t["service_subscriptions"], available_now=True)
    assert spark.conf.get(store) == before
    q.awaitTermination()
    operators = [o for p in q.recentProgress for o in p["stateOperators"]]
    assert operators and all(any(k.startswith("rocksdb") for k in o["customMetrics"]) for o in operators)


def test_late_rows_inside_and_beyond_allowance(spark):
    # Made-up plays of locked title 10: day 1, then day 10 twice, then a late
    # day-8 row (inside a 3-day allowance) and a late day-2 row (beyond it).
    # With two chained stateful operators Spark drops late rows against the
    # watermark of two micro-batches back, hence the second day-10 file.
    t = frames(spark)
    base = tempfile.mkdtemp(prefix="keypool-late-")
    paths = stream_paths(base)
    schema = t["view_log_a"].schema

    def plays(rows):
        return spark.createDataFrame(
            [(c, 10, "movie", dt.datetime(2020, 4, day, 12, tzinfo=dt.timezone.utc)) for c, day in rows], schema
        )

    empty_b = t["view_log_b"].limit(0)
    empty_r = t["key_requests"].limit(0)
    land(empty_b, paths.views_b)
    land(empty_r, paths.requests)
    land(plays([(101, 1)]), paths.views_a)
    land(plays([(102, 10)]), paths.views_a)
    land(plays([(105, 10)]), paths.views_a)
    land(plays([(103, 8), (104, 2)]), paths.views_a)
    rules_start = dt.date(2020, 4, 1)
    from keypool.config import DemandRules

    q = start_daily_demand(
        spark, paths, t["title_catalog"], t["service_subscriptions"],
        rules=DemandRules(start=rules_start, end=dt.date(2020, 4, 30)), lateness_days=3,
        max_files_per_trigger=1, available_now=True,
    )
    q.awaitTermination()
    got = as_dict(current_demand(spark, paths.sink))
    assert got == {dt.date(2020, 4, 1): 1, dt.date(2020, 4, 10): 2, dt.date(2020, 4, 8): 1}


def test_request_ingest_exactly_once_across_restart(spark):
    t = frames(spark)
    requests = t["key_requests"]
    base = tempfile.mkdtemp(prefix="keypool-ingest-")
    paths = IngestPaths(f"{base}/landing", f"{base}/typed", f"{base}/quarantine", f"{base}/ck")
    land(requests.limit(6), paths.landing)
    for q in start_request_ingest(spark, paths, max_files_per_trigger=1, available_now=True):
        q.awaitTermination()
    rest = requests.subtract(requests.limit(6))
    land(rest, paths.landing)
    land(requests.limit(2), paths.landing)  # a re-sent file: its rows are requests again
    for q in start_request_ingest(spark, paths, max_files_per_trigger=1, available_now=True):
        q.awaitTermination()
    for q in start_request_ingest(spark, paths, available_now=True):  # nothing new: no change
        q.awaitTermination()
    everything = requests.limit(6).unionByName(rest).unionByName(requests.limit(2))
    typed = read_typed(spark, paths.typed)
    expected = typed_requests(everything)
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0
    quarantined = spark.read.parquet(paths.quarantine)
    assert quarantined.count() == everything.count() - expected.count()


def test_compacted_sink_reads_the_same_series(spark):
    from keypool.streaming.daily_demand import compact_sink

    t = frames(spark)
    base = tempfile.mkdtemp(prefix="keypool-compact-")
    paths = stream_paths(base)
    snapshots = f"{base}/snapshots"
    views_a, views_b, requests = t["view_log_a"], t["view_log_b"], t["key_requests"]
    land(views_a.limit(4), paths.views_a)
    land(views_b.limit(2), paths.views_b)
    land(requests.limit(5), paths.requests)
    run(spark, paths, t, lateness=90)
    first = compact_sink(spark, paths.sink, snapshots)
    assert as_dict(current_demand(spark, paths.sink, snapshots=snapshots)) == as_dict(current_demand(spark, paths.sink))
    land(views_a.subtract(views_a.limit(4)), paths.views_a)
    land(views_b.subtract(views_b.limit(2)), paths.views_b)
    land(requests.subtract(requests.limit(5)), paths.requests)
    run(spark, paths, t, lateness=90)
    full = as_dict(current_demand(spark, paths.sink))
    assert as_dict(current_demand(spark, paths.sink, snapshots=snapshots)) == full
    second = compact_sink(spark, paths.sink, snapshots)
    assert second != first
    assert as_dict(current_demand(spark, paths.sink, snapshots=snapshots)) == full
    inputs = Inputs(t["title_catalog"], t["service_subscriptions"], requests, views_a, views_b)
    assert full == as_dict(daily_series(inputs))


def test_readers_with_a_snapshot_open_only_later_batches(spark, tmp_path):
    from keypool.streaming.daily_demand import compact_sink

    sink, snapshots = f"{tmp_path}/sink", f"{tmp_path}/snapshots"
    day = lambda n: dt.date(2020, 4, 3) + dt.timedelta(days=n % 3)

    def write(batches):
        for n in batches:
            spark.createDataFrame([(day(n), n)], "date date, drm_keys_needed bigint").write.parquet(f"{sink}/batch_id={n}")

    write(range(6))
    assert as_dict(current_demand(spark, sink)) == {day(3): 3, day(4): 4, day(5): 5}
    assert compact_sink(spark, sink, snapshots).endswith("upto=5")
    write(range(6, 11))
    current = current_demand(spark, sink, snapshots=snapshots)
    assert as_dict(current) == {day(9): 9, day(10): 10, day(8): 8}
    opened = {part for file in current.inputFiles() for part in file.split("/") if "=" in part}
    assert opened == {"upto=5", *(f"batch_id={n}" for n in range(6, 11))}
    assert compact_sink(spark, sink, snapshots).endswith("upto=10")
    assert as_dict(current_demand(spark, sink, snapshots=snapshots)) == as_dict(current_demand(spark, sink))

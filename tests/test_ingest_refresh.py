"""Typed ingest, CSV exchange and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from keypool.plans.demand import daily_series
from keypool.plans.refresh import read_series, refresh_daily_demand, save_partitioned_series
from keypool.schemas import SCHEMAS
from keypool.sources import csv_exchange, ingest
from keypool.sources.tables import Inputs, read_inputs
from tests.fixtures import REQUESTS, frames, write_folder


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, write_folder(spark, frames(spark)))


def test_raw_ingest_counts_and_rerun(spark, inputs):
    location = tempfile.mkdtemp(prefix="keypool-warehouse-")
    first = {r.tbl: tuple(r)[1:] for r in ingest.ingest(spark, inputs, "keypool_test_raw", location).collect()}
    bad = sum(1 for _, text, _ in REQUESTS if text in (None, "N/A", "2020/04/05", "05-04-2020", "2020-02-30"))
    assert first["key_requests"] == (len(REQUESTS), len(REQUESTS) - bad, bad)
    assert first["view_log_a"] == (7, 7, 0)
    assert "view_day" in spark.table("keypool_test_raw.view_log_a").columns
    typed = spark.table("keypool_test_raw.key_requests")
    assert "request_day" in typed.columns and typed.where(F.col("request_day").isNull()).count() == 0
    again = {r.tbl: tuple(r)[1:] for r in ingest.ingest(spark, inputs, "keypool_test_raw", location).collect()}
    assert again == first
    assert spark.table("keypool_test_raw.key_requests_quarantine").count() == bad


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up catalogue rows with separators, quotes, line breaks, padding,
    # empty text against NULL, and non-Latin letters.
    rows = [
        (1, 'Phim "Hay", phần 2', " padded ", 2001.5, "a\nb", "", None, "Việt Nam", 0.0, 1),
        (2, "", None, None, "x,y,z", "\"quoted\"", "tab\there", "  ", -1.25, None),
        (3, None, "NULL", 1e-7, None, None, None, None, None, 0),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["title_catalog"])
    out = csv_exchange.round_trip(spark, {"title_catalog": df}, SCHEMAS, tempfile.mkdtemp(prefix="keypool-csv-"))
    r = out.first()
    assert (r.rows_source, r.rows_read, r.rows_unmatched) == (3, 3, 0)


def test_csv_round_trip_timestamps_and_dates(spark, inputs):
    tables = {"view_log_a": inputs.views_a, "service_subscriptions": inputs.subscriptions}
    out = csv_exchange.round_trip(spark, tables, SCHEMAS, tempfile.mkdtemp(prefix="keypool-csv-"))
    assert {r.tbl: r.rows_unmatched for r in out.collect()} == {"view_log_a": 0, "service_subscriptions": 0}


def test_large_exports_are_read_in_parts_and_keep_line_breaks(spark, tmp_path):
    texts = ["plain", "two\nlines", "carriage\rreturn", 'both "quoted"\r\n, and more', "", None, " "]
    rows = [(i, texts[i % 7] if i % 50 == 0 else "x" * 80, None, None, None, None, None, None, None, 1) for i in range(7_000)]
    table = spark.createDataFrame(rows, SCHEMAS["title_catalog"]).coalesce(1)
    path = f"{tmp_path}/export"
    csv_exchange.write_csv(table, path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = csv_exchange.read_export(spark, path, SCHEMAS["title_catalog"])
        plain = csv_exchange.read_csv(spark, f"{path}/line_breaks=false", SCHEMAS["title_catalog"], line_breaks=False)
        assert len(plain.inputFiles()) == 1 and plain.rdd.getNumPartitions() > 5
        assert back.count() == 7_000
        assert csv_exchange.unmatched_rows(table, back).first().rows_unmatched == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_empty_tables_survive_the_exchange(spark, tmp_path):
    table = spark.createDataFrame([], SCHEMAS["key_requests"])
    csv_exchange.write_csv(table, f"{tmp_path}/export")
    assert csv_exchange.read_export(spark, f"{tmp_path}/export", SCHEMAS["key_requests"]).count() == 0


def test_csv_read_fails_on_bad_value(spark):
    folder = tempfile.mkdtemp(prefix="keypool-csv-bad-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("CustomerID,ServiceID,Amount,Date\n1,60,not-a-number,2020-04-03\n")
    with pytest.raises(Exception):
        csv_exchange.read_csv(spark, folder, SCHEMAS["service_subscriptions"]).collect()


def test_unmatched_rows_counts_both_sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, v string")
    assert csv_exchange.unmatched_rows(a, b).first().rows_unmatched == 2


def test_refresh_replaces_recent_days_only(spark, inputs):
    full = {tuple(r) for r in daily_series(inputs).collect()}
    cut = dt.date(2020, 4, 5)
    prior = Inputs(
        inputs.catalog,
        inputs.subscriptions,
        inputs.requests.limit(0),
        inputs.views_a.where(F.col("Date") < F.lit(dt.datetime(2020, 4, 4, tzinfo=dt.timezone.utc))),
        inputs.views_b.limit(0),
    )
    stale = daily_series(prior).withColumn("drm_keys_needed", F.lit(99).cast("bigint"))
    table = "keypool_test_refresh"
    save_partitioned_series(stale, table, tempfile.mkdtemp(prefix="keypool-refresh-") + "/series")
    prior_rows = {tuple(r) for r in read_series(spark, table).collect()}
    assert {r[0] for r in prior_rows} == {dt.date(2020, 4, 3)}
    refreshed = {tuple(r) for r in refresh_daily_demand(inputs, table, cut).collect()}
    # Dates before the lookback keep their saved (stale) values; dates from it
    # on are replaced or inserted from the recomputation.
    expected = {r for r in full if r[0] >= cut} | prior_rows
    assert refreshed == expected
    assert {tuple(r) for r in refresh_daily_demand(inputs, table, cut).collect()} == expected
    assert read_series(spark, table).groupBy("date").count().where("count > 1").count() == 0


def test_jobs_run_on_typed_tables_with_partition_pruning(spark, inputs):
    from keypool.operators import demand as D
    from keypool.sources.tables import read_namespace

    location = tempfile.mkdtemp(prefix="keypool-typed-")
    layout = ingest.catalog_setup(spark, "keypool_typed", location)
    assert {r.tbl for r in layout.collect()} >= {"key_requests", "view_log_a", "key_requests_quarantine"}
    ingest.ingest(spark, inputs, "keypool_typed", location).collect()
    typed = read_namespace(spark, "keypool_typed")
    assert {tuple(r) for r in daily_series(typed).collect()} == {tuple(r) for r in daily_series(inputs).collect()}
    plan = D.request_pairs(typed.requests)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_day" in plan
    plan = D.locked_view_days(typed.views_a, typed.catalog)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(view_day" in plan


def test_ingest_without_day_clustering_writes_the_same_rows(spark, inputs):
    location = tempfile.mkdtemp(prefix="keypool-noshuffle-")
    counts = {r.tbl: tuple(r)[1:] for r in ingest.ingest(spark, inputs, "keypool_plain", location, cluster_by_day=False).collect()}
    clustered = {r.tbl: tuple(r)[1:] for r in ingest.ingest(spark, inputs, "keypool_clustered", tempfile.mkdtemp(prefix="keypool-c-")).collect()}
    assert counts == clustered
    a = spark.table("keypool_plain.view_log_a")
    b = spark.table("keypool_clustered.view_log_a")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_read_inputs_with_table_paths(spark, inputs):
    import os

    from keypool.sources.tables import read_inputs as read

    root = tempfile.mkdtemp(prefix="keypool-layout-")
    paths = {}
    for name, df in inputs.by_name().items():
        paths[name] = os.path.join(root, "warehouse", name.replace("_", "-"))
        df.write.parquet(paths[name])
    moved = read(spark, "/nonexistent", paths)
    assert {tuple(r) for r in daily_series(moved).collect()} == {tuple(r) for r in daily_series(inputs).collect()}


def test_writers_never_replace_foreign_data(spark, inputs):
    from keypool.sources.tables import save_table

    folder = tempfile.mkdtemp(prefix="keypool-foreign-")
    foreign = folder + "/existing"
    spark.range(3).write.parquet(foreign)
    with pytest.raises(Exception):
        save_table(daily_series(inputs), "keypool_guard_test", foreign)
    with pytest.raises(Exception):
        csv_exchange.write_csv(inputs.catalog, foreign)
    assert spark.read.parquet(foreign).count() == 3
    mine = folder + "/mine"
    save_table(daily_series(inputs), "keypool_guard_test", mine)
    again = save_table(daily_series(inputs), "keypool_guard_test", mine)
    assert again.count() == daily_series(inputs).count()


def test_earlier_results_outlive_later_saves(spark, inputs):
    from keypool.sources.tables import save_table

    path = tempfile.mkdtemp(prefix="keypool-saves-") + "/series"
    first = save_table(spark.range(3), "keypool_save_test", path)
    save_table(spark.range(5), "keypool_save_test", path)
    assert first.count() == 3 and spark.table("keypool_save_test").count() == 5
    spark.sql(f"CREATE TABLE keypool_other_test (id BIGINT) USING parquet LOCATION '{path}-other'")
    with pytest.raises(ValueError):
        save_table(spark.range(1), "keypool_other_test", path)
    assert spark.catalog.tableExists("keypool_other_test")


def test_ingest_is_the_same_under_either_overwrite_mode(spark, inputs):
    from keypool.sources.ingest import ingest

    folder, key = tempfile.mkdtemp(prefix="keypool-modes-"), "spark.sql.sources.partitionOverwriteMode"
    fewer = type(inputs)(inputs.catalog, inputs.subscriptions, inputs.requests.limit(1), inputs.views_a.limit(1), inputs.views_b.limit(1))
    ingest(spark, inputs, "keypool_modes", folder)
    spark.conf.set(key, "dynamic")
    try:
        rows = ingest(spark, fewer, "keypool_modes", folder).collect()
    finally:
        spark.conf.unset(key)
    assert all(r.rows_read == r.rows_written + r.rows_quarantined for r in rows)

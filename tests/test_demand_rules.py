"""The demand rule on a small hand-built fixture, edge by edge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keypool.functions.dates import request_day, utc_day
from keypool.operators import demand as D
from keypool.plans import demand as P
from tests.fixtures import EXPECTED_DAILY, d, frames, write_folder


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark, frames(spark))


@pytest.fixture(scope="module")
def tables(spark, folder):
    from keypool.sources.tables import read_inputs

    return read_inputs(spark, folder)


def counts(df, day="date", n="drm_keys_needed"):
    return {r[day]: r[n] for r in df.collect()}


def test_daily_demand_matches_hand_count(spark, folder):
    rows = P.daily_demand_build(spark, folder).collect()
    assert {r.date: r.drm_keys_needed for r in rows} == EXPECTED_DAILY
    assert [r.date for r in rows] == sorted(EXPECTED_DAILY)
    first = rows[0]
    assert (first.day_of_week_num, first.day_of_week_name, first.month_num, first.month_name) == (
        6, "Friday", 4, "April",
    )
    assert spark.table("daily_drm_demand").count() == len(EXPECTED_DAILY)


def test_locked_viewers_keep_customer_zero_and_null(tables):
    rows = {(r.CustomerID, r.view_date) for r in D.locked_viewers(tables.views_a, tables.catalog).collect()}
    assert rows == {(1, d("2020-04-03")), (0, d("2020-04-04")), (None, d("2020-04-06"))}


def test_window_is_inclusive_and_utc(tables):
    rows = {(r.CustomerID, r.view_date) for r in D.locked_viewers(tables.views_b, tables.catalog).collect()}
    assert rows == {(1, d("2020-04-03")), (7, d("2020-06-01"))}


def test_requests_skip_sentinel_and_bad_dates(tables):
    rows = {(r.CustomerID, r.view_date, r.Mac) for r in D.request_customer_days(tables.requests).collect()}
    assert rows == {
        (1, d("2020-04-03"), "m1"),
        (1, d("2020-04-03"), "m2"),
        (2, d("2020-04-03"), "m3"),
        (3, d("2020-04-03"), "m4"),
        (9, d("2020-04-04"), "m6"),
    }


def test_validation_uses_ever_held_rule(tables):
    rows = {(r.CustomerID, r.view_date) for r in D.validated_requesters(tables.requests, tables.subscriptions).collect()}
    assert rows == {(1, d("2020-04-03")), (3, d("2020-04-03"))}


def test_point_in_time_rule_drops_later_subscriptions(tables):
    rows = {(r.CustomerID, r.view_date) for r in D.active_subscription_pairs(tables.requests, tables.subscriptions).collect()}
    assert rows == {(1, d("2020-04-03"))}


def test_validated_and_unvalidated_split_request_pairs(tables):
    pairs = {tuple(r) for r in D.request_pairs(tables.requests).collect()}
    ok = {tuple(r) for r in D.validated_requesters(tables.requests, tables.subscriptions).collect()}
    bad = {tuple(r) for r in D.unvalidated_pairs(tables.requests, tables.subscriptions).collect()}
    assert ok | bad == pairs and not ok & bad


def test_gap_fill_gives_every_window_day(spark, folder):
    rows = P.daily_demand_gap_filled(spark, folder).collect()
    assert len(rows) == 60
    got = {r.date: r.drm_keys_needed for r in rows}
    assert all(got[k] == v for k, v in EXPECTED_DAILY.items())
    assert sum(1 for v in got.values() if v == 0) == 60 - 3


def test_source_overlap_counts_non_null_pairs(spark, folder):
    rows = {r.sources: r.customer_days for r in P.source_overlap(spark, folder).collect()}
    assert rows == {
        "key_requests+view_log_a+view_log_b": 1,
        "key_requests": 1,
        "view_log_a": 1,
        "view_log_b": 1,
    }


def test_request_day_parsing_edges(spark):
    # Made-up Date texts covering each accepted and rejected layout.
    cases = {
        "2020-04-03": dt.date(2020, 4, 3),
        "  2020-04-03  ": dt.date(2020, 4, 3),
        "\t2020-04-03\n": dt.date(2020, 4, 3),
        "2020-04-03 18:30:00": dt.date(2020, 4, 3),
        "2020-04-03T18:30": dt.date(2020, 4, 3),
        "2020-04-03 18:30:00.123": dt.date(2020, 4, 3),
        "2020-04-03 23:59:59": dt.date(2020, 4, 3),
        "2020-04-03 25:99": None,
        "2020-04-03 24:00:00": None,
        "2020-04-03 10:00:60": None,
        "2020-02-29": dt.date(2020, 2, 29),
        "2019-02-29": None,
        "2020-13-01": None,
        "2020/04/03": None,
        "03-04-2020": None,
        "2020-4-3": None,
        "2020-04-03x": None,
        "N/A": None,
        "null": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.day for r in df.select("t", request_day("t").alias("day")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 4, 3, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        assert df.select(utc_day("t").alias("day")).first().day == dt.date(2020, 4, 3)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_day("t").alias("day")).first().day == dt.date(2020, 4, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeats_and_order_do_not_change_counts(spark, tables):
    base = counts(P.daily_series(tables))
    doubled = type(tables)(
        catalog=tables.catalog,
        subscriptions=tables.subscriptions.unionByName(tables.subscriptions),
        requests=tables.requests.unionByName(tables.requests).orderBy(F.rand(7)),
        views_a=tables.views_a.unionByName(tables.views_a).orderBy(F.rand(3)),
        views_b=tables.views_b.unionByName(tables.views_b),
    )
    assert counts(P.daily_series(doubled)) == base


def test_origin_country_merges_spellings(spark):
    from keypool.functions.catalog import origin_country

    # Made-up catalogue spellings of the same countries.
    cases = {
        "VIET NAM": "Vietnam", " Việt Nam ": "Vietnam", "Việt Nam": "Vietnam",
        "Hàn Quốc": "South Korea", "Korea": "South Korea", "Mỹ": "United States", "USA": "United States",
        "Nhật Bản": "Japan", "Atlantis": "Atlantis", "  ": "Unknown",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r.c: r.n for r in df.select("c", origin_country("c").alias("n")).collect()}
    assert got.pop(None) == "Unknown"
    assert got == cases


def test_demand_by_origin_country_counts(spark):
    from keypool.plans import demand as P2

    catalog = [(10, 1), (11, 1), (12, 1), (20, 0)]
    views_a = [(1, 10, "2020-04-03 08:00:00"), (1, 11, "2020-04-03 09:00:00"), (2, 12, "2020-04-03 10:00:00")]
    views_b = [(3, 10, "2020-04-03 11:00:00"), (1, 10, "2020-04-03 12:00:00"), (4, 20, "2020-04-03 12:00:00")]
    t = frames(spark, catalog=catalog, views_a=views_a, views_b=views_b)
    countries = {10: "VIET NAM", 11: "Việt Nam", 12: None, 20: "Japan"}
    t["title_catalog"] = t["title_catalog"].withColumn(
        "PublishCountry",
        F.create_map(*[x for k, v in countries.items() for x in (F.lit(k), F.lit(v))])[F.col("id")],
    )
    folder = write_folder(spark, t)
    got = {(r.country, r.date): r.drm_keys_needed for r in P2.demand_by_origin_country(spark, folder).collect()}
    assert got == {("Vietnam", d("2020-04-03")): 2, ("Unknown", d("2020-04-03")): 1}


def test_demand_by_package_counts_each_package(tables):
    rows = {(r.package, r.date): r.drm_keys_needed for r in D.demand_by_package(tables.requests, tables.subscriptions).collect()}
    # Customer 1 holds 60 and 89; customer 3 holds 154; all requested on 2020-04-03.
    assert rows == {(60, d("2020-04-03")): 1, (89, d("2020-04-03")): 1, (154, d("2020-04-03")): 1}


def test_strict_mode_fails_on_malformed_request_date(spark, tables):
    from keypool.config import DemandRules

    with pytest.raises(Exception, match="gives no day"):
        D.request_pairs(tables.requests, DemandRules(bad_dates="fail")).collect()
    clean = tables.requests.where(F.col("Date").isNull() | request_day("Date").isNotNull())
    assert D.request_pairs(clean, DemandRules(bad_dates="fail")).count() == D.request_pairs(clean).count()


def test_release_decade_labels(spark):
    from keypool.functions.catalog import release_decade

    # Made-up release years, including the placeholder 0 and a NaN.
    cases = {1999.0: "1990s", 2000.0: "2000s", 2019.5: "2010s", 0.0: "Unknown", float("nan"): "Unknown"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "r double")
    got = [r.d for r in df.select(release_decade("r").alias("d")).collect()]
    assert got == list(cases.values()) + ["Unknown"]


def test_mac_digits_merge_layouts(spark):
    from keypool.functions.catalog import mac_digits

    # Made-up device addresses in the layouts seen in request logs.
    cases = {
        "DE:D0:5C:08:D5:AC": "DED05C08D5AC",
        "de:d0:5c:08:d5:ac": "DED05C08D5AC",
        "DE-D0-5C-08-D5-AC": "DED05C08D5AC",
        "ded0.5c08.d5ac": "DED05C08D5AC",
        "00:00:00:00:00:00": "000000000000",
        "not a mac": None,
        "DE:D0:5C:08:D5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "m string")
    got = {r.m: r.d for r in df.select("m", mac_digits("m").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_content_type_merges_spellings(spark):
    from keypool.functions.catalog import content_type

    cases = {"movie": "movie", "Movie": "movie", "FILM": "movie", "film ": "movie", "SERIES": "series",
             "TRAILER": "trailer", "clip": "clip", " ": "Unknown"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.c for r in df.select("t", content_type("t").alias("c")).collect()}
    assert got.pop(None) == "Unknown"
    assert got == cases

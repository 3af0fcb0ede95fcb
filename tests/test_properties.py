"""Property test: the daily count equals a plain-Python count on random inputs.

Inputs are made up for the test: small customer and title ids, NULLs, repeats,
days just outside the window, and malformed request dates.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keypool.config import DemandRules
from keypool.plans.demand import daily_series
from keypool.sources.tables import Inputs
from tests.fixtures import frames

RULES = DemandRules(start=dt.date(2020, 4, 3), end=dt.date(2020, 4, 6))
DAYS = [dt.date(2020, 4, 2) + dt.timedelta(days=i) for i in range(6)]
customers = st.one_of(st.none(), st.integers(0, 6))
titles = st.one_of(st.none(), st.integers(1, 5))
stamps = st.tuples(st.sampled_from(DAYS), st.integers(0, 23)).map(
    lambda p: f"{p[0].isoformat()} {p[1]:02d}:30:00"
)
texts = st.one_of(
    st.none(),
    st.sampled_from(DAYS).map(lambda d: d.isoformat()),
    st.sampled_from(DAYS).map(lambda d: f" {d.isoformat()} 10:00:00 "),
    st.sampled_from(DAYS).map(lambda d: d.strftime("%Y/%m/%d")),
    st.just("N/A"),
)
views = st.lists(st.tuples(customers, titles, stamps), max_size=12)
requests = st.lists(st.tuples(customers, texts, st.sampled_from(["m1", "m2", None])), max_size=10)
catalog = st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(0, 1))), max_size=5, unique_by=lambda r: r[0])
subs = st.lists(st.tuples(customers, st.sampled_from([60, 89, 7, 154]), st.just("2020-05-01")), max_size=6)


def request_day(text):
    if text is None:
        return None
    t = text.strip()
    head = t[:10]
    if len(t) not in (10, 19) or (len(t) == 19 and t[10] not in " T"):
        return None
    try:
        return dt.date.fromisoformat(head) if head[4] == "-" and head[7] == "-" else None
    except ValueError:
        return None


def brute(cat, sub, req, va, vb):
    locked = {i for i, flag in cat if flag == 1}
    listed = {c for c, s, _ in sub if s in (60, 89, 148, 149, 150, 154) and c is not None}
    pairs = set()
    for c, m, when in va + vb:
        day = dt.date.fromisoformat(when[:10])
        if m in locked and RULES.start <= day <= RULES.end:
            pairs.add((c, day))
    for c, text, _ in req:
        day = request_day(text)
        if day and RULES.start <= day <= RULES.end and c not in (None, 0) and c in listed:
            pairs.add((c, day))
    out = {}
    for c, day in pairs:
        out.setdefault(day, set())
        if c is not None:
            out[day].add(c)
    return {day: len(cs) for day, cs in out.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(cat=catalog, sub=subs, req=requests, va=views, vb=views)
def test_daily_count_matches_brute_force(spark, cat, sub, req, va, vb):
    t = frames(spark, catalog=cat, subscriptions=sub, views_a=va, views_b=vb, requests=req)
    inputs = Inputs(t["title_catalog"], t["service_subscriptions"], t["key_requests"], t["view_log_a"], t["view_log_b"])
    got = {r.date: r.drm_keys_needed for r in daily_series(inputs, RULES).collect()}
    assert got == brute(cat, sub, req, va, vb)


def test_demand_bounds_on_real_tables(spark, root):
    import os

    from keypool.plans import demand

    folder = os.path.join(root, "sf0.01")
    total = {r.date: r.drm_keys_needed for r in demand.daily_demand_build(spark, folder).collect()}
    per_source: dict = {}
    for r in demand.daily_demand_by_source(spark, folder).collect():
        per_source.setdefault(r.date, []).append(r.drm_keys_needed)
    assert set(per_source) == set(total)
    for day, n in total.items():
        assert max(per_source[day]) <= n <= sum(per_source[day])
    validated: dict = {}
    for r in demand.validated_requesters(spark, folder).collect():
        validated[r.view_date] = validated.get(r.view_date, 0) + 1
    active = {r.date: r.drm_keys_needed for r in demand.active_subscription_demand(spark, folder).collect()}
    assert all(n <= validated.get(day, 0) for day, n in active.items())
    unvalidated = {r.date: r.unvalidated_customers for r in demand.unvalidated_requesters(spark, folder).collect()}
    pairs: dict = {}
    for r in demand.request_customer_days(spark, folder).select("CustomerID", "view_date").distinct().collect():
        pairs[r.view_date] = pairs.get(r.view_date, 0) + 1
    assert all(validated.get(day, 0) + unvalidated.get(day, 0) == n for day, n in pairs.items())


def test_window_parameter_restricts_days_only(spark, root):
    import os

    from keypool.plans import demand

    folder = os.path.join(root, "sf0.01")
    full = {r.date: tuple(r) for r in demand.daily_demand_build(spark, folder).collect()}
    narrow = DemandRules(start=dt.date(2020, 4, 20), end=dt.date(2020, 5, 10))
    part = {r.date: tuple(r) for r in demand.daily_demand_build(spark, folder, rules=narrow).collect()}
    assert set(part) == {d for d in full if narrow.start <= d <= narrow.end}
    assert all(part[d] == full[d] for d in part)

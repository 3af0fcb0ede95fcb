"""Physical plans: pushed filters, pruned scans, broadcast dimension, no Python."""

from __future__ import annotations

import os

import pytest

from keypool.operators import demand as D
from keypool.plans import capacity, demand, forecasting, outliers, profiling, statistics
from keypool.sources.tables import read_inputs

LAZY_JOBS = [
    demand.locked_viewers_a,
    demand.validated_requesters,
    demand.daily_demand_by_source,
    demand.source_overlap,
    demand.ghost_requesters,
    demand.approx_daily_demand,
    statistics.monthly_trend,
    statistics.rolling_average,
    outliers.outlier_flags,
    outliers.outlier_days_by_source,
    capacity.ceiling_coverage,
    capacity.concurrent_key_demand,
    capacity.concurrency_capacity_report,
    capacity.idle_key_devices,
    capacity.key_reclaim_plan,
    capacity.unlock_savings,
    demand.daily_demand_by_package,
    demand.demand_by_origin_country,
    demand.demand_by_release_decade,
    demand.device_identity_audit,
    demand.demand_by_content_type,
    forecasting.forecast_backtest,
    forecasting.demand_forecast_by_source,
    forecasting.arima_demand_forecast,
    forecasting.subscriber_regression,
    profiling.null_audit,
    profiling.duplicate_row_audit,
    profiling.unknown_title_views,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(root):
    path = os.path.join(root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 not found")
    return path


def test_view_scan_pushes_window_and_prunes_columns(spark, folder):
    inputs = read_inputs(spark, folder)
    plan = plan_text(D.locked_view_days(inputs.views_a, inputs.catalog))
    assert "GreaterThanOrEqual(Date,2020-04-03" in plan and "LessThan(Date,2020-06-02" in plan
    assert "ReadSchema: struct<CustomerID:bigint,MovieID:bigint,Date:timestamp>" in plan
    assert "ReadSchema: struct<id:bigint,isDRM:int>" in plan
    assert "EqualTo(isDRM,1)" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_daily_count_aggregates_on_day_and_customer(spark, folder):
    plan = plan_text(demand.daily_series(read_inputs(spark, folder)))
    assert "hashpartitioning(view_date" in plan
    assert "partial_count(distinct CustomerID" in plan


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "CartesianProduct" not in plan


def test_command_line_lists_every_job(capsys):
    from keypool.__main__ import main
    from keypool.plans.registry import batch_jobs

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(batch_jobs()) and len(listed) >= 50
    assert all(callable(f) for f in batch_jobs().values())


def test_command_line_passes_window_and_capacity(spark, folder, tmp_path):
    from keypool.__main__ import main

    out = str(tmp_path / "summary")
    args = ["capacity_summary", folder, "--start", "2020-04-10", "--end", "2020-04-20", "--held", "1000", "--out", out]
    assert main(args) == 0
    row = spark.read.parquet(out).first()
    assert row.keys_currently_held == 1000
    days = spark.read.parquet(out).count()
    assert days == 1
    out2 = str(tmp_path / "series")
    assert main(["daily_demand", folder, "--start", "2020-04-10", "--end", "2020-04-20", "--out", out2]) == 0
    dates = [r.date.isoformat() for r in spark.read.parquet(out2).collect()]
    assert dates and min(dates) >= "2020-04-10" and max(dates) <= "2020-04-20"


def test_command_line_refuses_existing_output(spark, folder, tmp_path):
    from keypool.__main__ import main

    out = tmp_path / "taken"
    spark.range(1).write.parquet(str(out))
    with pytest.raises(Exception):
        main(["table_row_counts", folder, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 1

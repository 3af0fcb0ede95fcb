"""Forecasting and regression on daily demand series.

Seasonal AR(1) forecast
    On a gap-filled daily series ``y`` let ``z[t] = y[t] - y[t-7]``, the
    week-over-week difference.  Fit ``z[t] = c + phi * z[t-1]`` by ordinary
    least squares, then for ``h = 1..H`` iterate ``z[T+h] = c + phi*z[T+h-1]``
    from the observed ``z[T]`` and forecast ``y[T+h] = y[T+h-7] + z[T+h]``.
    This is ARIMA(1,0,0)(0,1,0) with period 7 fitted by conditional least
    squares.  When ``phi`` is undefined (``z[t-1]`` constant) the forecast is
    the seasonal naive ``y[T+h-7]``.

    Every step is a window function partitioned by the series segment: lags,
    the least-squares fit (``regr_slope`` / ``regr_intercept`` as window
    aggregates) and the recurrence (a higher-order ``aggregate`` over
    ``sequence(1, h)``), so many series are forecast in one job.

Subscriber regression
    Daily demand regressed on the number of listed contracts begun by each
    day: a running count over contract start days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keypool.config import DEFAULT_RULES, DemandRules
from keypool.functions.stats import N


def seasonal_ar1_forecast(
    filled: DataFrame,
    horizon: int = 7,
    period: int = 7,
    by: Sequence[str] = (),
    value: str = N,
) -> DataFrame:
    """Forecast ``horizon`` days past the end of each gap-filled series.

    ``filled`` needs one row per day per segment (see ``gap_filled``).
    Output: ``*by, date, step, forecast_keys`` (unrounded).
    """
    if not 1 <= horizon <= period:
        raise ValueError("horizon must lie between 1 and the seasonal period")
    ordered = Window.partitionBy(*by).orderBy("date")
    whole = Window.partitionBy(*by)
    y = F.col(value).cast("double")
    diffs = filled.select(*by, "date", y.alias("y"), (y - F.lag(y, period).over(ordered)).alias("z"))
    lagged = diffs.withColumn("z_prev", F.lag("z", 1).over(ordered))
    fitted = lagged.select(
        "*",
        F.regr_slope("z", "z_prev").over(whole).alias("phi"),
        F.regr_intercept("z", "z_prev").over(whole).alias("c"),
        F.max("date").over(whole).alias("last_date"),
        F.max_by("z", "date").over(whole).alias("z_last"),
    )
    # The last `period` observed days are y[T+h-period] for h = 1..period.
    step = (F.datediff(F.col("date"), F.col("last_date")) + F.lit(period)).cast("int")
    base = fitted.where(F.col("date") > F.date_sub(F.col("last_date"), period)).select(
        *by, "y", "phi", "c", "z_last", "last_date", step.alias("step")
    )
    base = base.where(F.col("step") <= F.lit(horizon))
    z_h = F.aggregate(
        F.sequence(F.lit(1), F.col("step")),
        F.col("z_last"),
        lambda acc, _: F.col("c") + F.col("phi") * acc,
    )
    forecast = F.when(F.col("phi").isNull(), F.col("y")).otherwise(F.col("y") + z_h)
    return base.select(
        *by,
        F.date_add(F.col("last_date"), F.col("step")).alias("date"),
        F.col("step"),
        forecast.alias("forecast_keys"),
    )


def contracts_begun(subscriptions: DataFrame, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Distinct listed contracts (customer, package, start day) added per day."""
    contracts = (
        subscriptions.where(
            F.col("ServiceID").isin(list(rules.service_ids))
            & F.col("CustomerID").isNotNull()
            & F.col("Date").isNotNull()
        )
        .select("CustomerID", "ServiceID", "Date")
        .distinct()
    )
    return contracts.groupBy(F.col("Date").alias("date")).agg(F.count(F.lit(1)).alias("added"))


def active_contracts(daily: DataFrame, added: DataFrame) -> DataFrame:
    """Each series day with ``x`` = contracts begun on or before it.

    Series days and contract start days are merged into one ordered run
    (contract days sort first on a shared date) and a running sum gives the
    count; the run has one row per calendar day, independent of log volume.
    """
    events = added.select("date", F.col("added").cast("bigint").alias("added"), F.lit(None).cast("double").alias("y"), F.lit(0).alias("kind"))
    days = daily.select("date", F.lit(0).cast("bigint").alias("added"), F.col(N).cast("double").alias("y"), F.lit(1).alias("kind"))
    run = Window.orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.unionByName(days).withColumn("x", F.sum("added").over(run).cast("double"))
    return merged.where(F.col("kind") == 1).select("date", "y", "x")


def subscriber_regression(daily: DataFrame, added: DataFrame, growth: float = 1.1) -> DataFrame:
    """OLS of demand on active contracts, with demand at ``growth`` times the last count.

    ``r2`` is 1 when demand is constant and contracts are not; every fitted
    column is NULL when contracts are constant over the series.
    """
    points = active_contracts(daily, added)
    fit = points.agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.max_by("x", "date").alias("_x_last"),
    )
    return fit.select(
        "days",
        "slope",
        "intercept",
        F.when(F.col("slope").isNotNull(), F.col("r2")).alias("r2"),
        (F.col("intercept") + F.col("slope") * F.lit(growth) * F.col("_x_last")).alias("projected_keys"),
    )


def seasonal_ar1_backtest(
    filled: DataFrame,
    horizon: int = 7,
    period: int = 7,
    train_days: int = 28,
    by: Sequence[str] = (),
    value: str = N,
) -> DataFrame:
    """Rolling-origin accuracy of the seasonal AR(1) forecast.

    For every origin day ``T`` with ``train_days`` observed days up to it and
    ``horizon`` days after it, the model is fitted on the ``train_days`` days
    ending at ``T`` only, forecasts ``T+1..T+horizon`` are made as in
    :func:`seasonal_ar1_forecast`, and compared with what happened.

    Each day is copied to the origins whose training window contains it (an
    ``explode`` of at most ``train_days`` origins), so the work grows linearly
    with the history.  Output per origin and step: ``*by, origin, step, date,
    forecast_keys, actual_keys, error``.
    """
    if not 1 <= horizon <= period or train_days < period + 2:
        raise ValueError("need 1 <= horizon <= period and train_days >= period + 2")
    whole = Window.partitionBy(*by)
    y = F.col(value).cast("double")
    base = filled.select(
        *by, "date", y.alias("y"), F.min("date").over(whole).alias("_first"), F.max("date").over(whole).alias("_last")
    )
    origins = F.sequence(F.col("date"), F.date_add(F.col("date"), train_days - 1))
    copied = base.select("*", F.explode(origins).alias("origin")).where(
        (F.col("origin") >= F.date_add(F.col("_first"), train_days - 1))
        & (F.col("origin") <= F.date_sub(F.col("_last"), horizon))
    )
    keys = [*by, "origin"]
    fitted = seasonal_ar1_forecast(copied.select(*keys, "date", F.col("y").alias(value)), horizon, period, keys, value)
    actual = base.select(*by, "date", F.col("y").alias("actual_keys"))
    joined = fitted.join(actual, [*by, "date"], "inner")
    return joined.select(
        *by,
        "origin",
        "step",
        "date",
        "forecast_keys",
        "actual_keys",
        (F.col("forecast_keys") - F.col("actual_keys")).alias("error"),
    )


def backtest_accuracy(backtest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per step: origins, mean absolute error, mean absolute percentage error, bias."""
    ape = F.try_divide(F.abs(F.col("error")) * F.lit(100.0), F.nullif(F.col("actual_keys"), F.lit(0.0)))
    return backtest.groupBy(*by, "step").agg(
        F.count(F.lit(1)).alias("origins"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(ape).alias("mape_pct"),
        F.avg("error").alias("bias"),
    )

"""Forecast and regression jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.config import DEFAULT_CAPACITY, DEFAULT_RULES, Capacity, DemandRules
from keypool.functions.dates import window_days
from keypool.operators import arima, devices
from keypool.operators import demand as D
from keypool.operators import forecast as FC
from keypool.operators import seasonality
from keypool.plans.capacity import SESSIONS_END, SESSIONS_START, session_uses
from keypool.plans.demand import daily_series, sources_of
from keypool.session import run_dir, shared_dir
from keypool.sources.tables import read_inputs, read_table, save_table

# Jobs of this module, for the command-line runner.
JOBS = (
    "demand_forecast",
    "demand_forecast_by_source",
    "subscriber_regression",
    "arima_demand_forecast",
    "seasonality_budget_model",
    "forecast_backtest",
)


def demand_forecast(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Seasonal AR(1) forecast of the 7 days after the window.

    Columns: date, step, forecast_keys.
    """
    filled = D.gap_filled(daily_series(read_inputs(spark, folder), rules), rules)
    return FC.seasonal_ar1_forecast(filled).orderBy("step")


def demand_forecast_by_source(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """The seasonal AR(1) forecast of each demand source's series, in one job.

    Columns: source, step, date, forecast_keys.
    """
    per_source = D.demand_by_source(sources_of(read_inputs(spark, folder), rules))
    filled = D.gap_filled(per_source, rules, by=["source"])
    out = FC.seasonal_ar1_forecast(filled, by=["source"])
    return out.select("source", "step", "date", "forecast_keys").orderBy("source", "step")


def subscriber_regression(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Least-squares fit of daily demand on active listed contracts.

    Columns: days, slope, intercept, r2, projected_keys.
    """
    inputs = read_inputs(spark, folder)
    return FC.subscriber_regression(daily_series(inputs, rules), FC.contracts_begun(inputs.subscriptions, rules))


def arima_demand_forecast(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """7-day forecast from a weekly-differenced AR(1) fitted by exact maximum likelihood.

    Columns: date, step, forecast_keys, lower_95, upper_95 and the fitted
    phi, mu, sigma2 and aic (the same on every row).
    """
    filled = D.gap_filled(daily_series(read_inputs(spark, folder), rules), rules)
    return arima.forecast_seasonal_ar1_ml(filled).orderBy("step")


def seasonality_budget_model(
    spark: SparkSession,
    folder: str,
    *,
    start: dt.date = SESSIONS_START,
    end: dt.date = SESSIONS_END,
    last_budget_day: dt.date = dt.date(2021, 12, 31),
    rules: DemandRules = DEFAULT_RULES,
    cap: Capacity = DEFAULT_CAPACITY,
) -> DataFrame:
    """Daily keys to budget for after ``end``, from weekly, yearly and event seasonality.

    The model is fitted to the customers per day who began to use a key in the
    session logs, with the days of ``event_calendar``.  The effect of every
    weekday, month and event is saved as the table ``seasonal_effects``.
    ``safe_keys`` adds the usual margin to what is expected.

    Columns: date, expected_keys, weekday_effect, month_effect, event_effect,
    safe_keys.
    """
    shared_dir(spark)
    # The fit reads the series three times.
    series = devices.daily_key_customers(session_uses(spark, folder, rules), start, end).checkpoint()
    events = seasonality.event_days(read_table(spark, folder, "event_calendar"))
    model = seasonality.fit_seasonality(series, events, start)
    save_table(model.effects, "seasonal_effects", run_dir(spark, "tables/seasonal_effects"))
    days = window_days(spark, end + dt.timedelta(days=1), last_budget_day)
    expected = seasonality.expected_demand(days, events, model)
    safe = (F.col("expected_keys") + F.lit(cap.k_sigma) * F.lit(model.residual_sd)) * F.lit(cap.buffer)
    return expected.withColumn("safe_keys", safe).orderBy("date")


def forecast_backtest(spark: SparkSession, folder: str, *, rules: DemandRules = DEFAULT_RULES) -> DataFrame:
    """Held-out accuracy of the 7-day seasonal AR(1) forecast, per horizon step.

    Every origin with 28 days of history and 7 days of outcome is refitted on
    its own 28-day window.  Columns: step, origins, mae, mape_pct, bias.
    """
    filled = D.gap_filled(daily_series(read_inputs(spark, folder), rules), rules)
    return FC.backtest_accuracy(FC.seasonal_ar1_backtest(filled)).orderBy("step")

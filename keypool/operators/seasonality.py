"""Weekly, yearly and event seasonality of daily demand, for budget cycles.

Daily demand is modelled as a level, a daily slope, and effects of the
weekday, the calendar month and the events of the day.  Spark expands the dates
into terms and adds up their products; the least-squares fit needs only those
sums, a small matrix whatever the length of the series.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keypool.functions.stats import N

TREND, WEEKDAY, MONTH, EVENT = "trend", "weekday", "month", "event"
TERM = ["component", "label"]
# Combinations of terms with less than this share of the largest variance are taken to have none.
NEGLIGIBLE = 1e-10


@dataclass(frozen=True)
class SeasonalModel:
    """Fitted ``effects`` (component, label, effect) and the standard deviation of what they leave."""

    effects: DataFrame
    residual_sd: float | None
    origin: dt.date


def event_days(events: DataFrame) -> DataFrame:
    """(date, event) of every day that an event calendar covers.

    Entries of one name, whatever its case and outer spaces, are one event.
    An entry without a last day covers its first day only.
    """
    days = F.explode(F.sequence("FirstDay", F.greatest("FirstDay", "LastDay"))).alias("date")
    return events.select(days, F.lower(F.trim("Name")).alias("event")).distinct()


def day_terms(days: DataFrame, events: DataFrame, origin: dt.date) -> DataFrame:
    """The terms of each of ``days`` (date) as (date, component, label, value)."""
    term = lambda component, label, value: F.struct(F.lit(component).alias("component"), label.alias("label"), value.cast("double").alias("value"))
    own = F.array(
        term(TREND, F.lit("level"), F.lit(1)),
        term(TREND, F.lit("slope"), F.date_diff("date", F.lit(origin))),
        term(WEEKDAY, F.date_format("date", "EEEE"), F.lit(1)),
        term(MONTH, F.date_format("date", "MMMM"), F.lit(1)),
    )
    happened = days.select("date").join(events, "date").select("date", F.lit(EVENT).alias("component"), F.col("event").alias("label"), F.lit(1.0).alias("value"))
    return days.select("date", F.inline(own)).unionByName(happened)


def solved(terms: list[tuple[str, str]], products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Least-squares effects of ``terms`` from the sums of their products.

    Weekday effects sum to 0, as do month effects.  Events that the data cannot
    tell apart get the smallest effects that fit equally well.
    """
    size = np.sqrt(np.maximum(np.diag(products), 1.0))
    scaled, aims = products / np.outer(size, size), targets / size
    for component in (WEEKDAY, MONTH):
        # The level can take up any common part of these effects, so asking for a sum of 0 costs no fit.
        ours = np.array([c == component for c, _ in terms]) / size
        scaled = scaled + np.outer(ours, ours) / max(ours @ ours, 1e-300)
    event = np.array([c == EVENT for c, _ in terms], bool)
    inverse = np.linalg.pinv(scaled[~event][:, ~event], rcond=NEGLIGIBLE, hermitian=True)
    shared = scaled[event][:, ~event]
    # Events are fitted to what the other terms leave, in their own units so that "smallest" means their effects.
    units = size[event]
    left = (scaled[event][:, event] - shared @ inverse @ shared.T) * np.outer(units, units)
    effects = np.zeros(len(terms))
    if event.any():
        effects[event] = np.linalg.pinv(left, rcond=NEGLIGIBLE, hermitian=True) @ ((aims[event] - shared @ inverse @ aims[~event]) * units)
    effects[~event] = inverse @ (aims[~event] - shared.T @ (effects[event] * units)) / size[~event]
    return effects


def fit_seasonality(series: DataFrame, events: DataFrame, origin: dt.date) -> SeasonalModel:
    """Fit ``series`` (date, drm_keys_needed) with the days of :func:`event_days`.

    The slope counts days from ``origin``.
    """
    spark = series.sparkSession
    terms = day_terms(series, events, origin)
    other = terms.select("date", *(F.col(c).alias(f"other_{c}") for c in (*TERM, "value")))
    pairs = terms.join(other, "date").groupBy(*TERM, "other_component", "other_label")
    products = pairs.agg(F.sum(F.col("value") * F.col("other_value")).alias("total")).collect()  # one row per pair of terms
    targets = terms.join(series, "date").groupBy(*TERM).agg(F.sum(F.col("value") * F.col(N)).alias("total")).collect()

    names = sorted((r.component, r.label) for r in targets)
    at = {name: i for i, name in enumerate(names)}
    matrix, aims = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in products:
        matrix[at[r.component, r.label], at[r.other_component, r.other_label]] = r.total
    for r in targets:
        aims[at[r.component, r.label]] = r.total
    rows = [(*name, float(effect)) for name, effect in zip(names, solved(names, matrix, aims))]
    effects = spark.createDataFrame(rows, "component string, label string, effect double")
    fitted = expected_demand(series, events, SeasonalModel(effects, None, origin)).join(series, "date")
    deviation = fitted.agg(F.stddev_samp(F.col(N) - F.col("expected_keys"))).first()[0]
    return SeasonalModel(effects, deviation, origin)


def expected_demand(days: DataFrame, events: DataFrame, model: SeasonalModel) -> DataFrame:
    """date, expected_keys, weekday_effect, month_effect and event_effect of ``days`` (date).

    Events that the fit has not seen have no effect.
    """
    known = day_terms(days, events, model.origin).join(F.broadcast(model.effects), TERM, "left")
    effect = F.coalesce(F.col("effect"), F.lit(0.0)) * F.col("value")
    of = lambda component: F.sum(F.when(F.col("component") == component, effect).otherwise(0.0)).alias(f"{component}_effect")
    return known.groupBy("date").agg(F.sum(effect).alias("expected_keys"), of(WEEKDAY), of(MONTH), of(EVENT))

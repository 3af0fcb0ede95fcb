"""Dates on which the level of a daily series shifted.

A division of the series into periods is judged by the least-squares fit of one
level per period and one effect per weekday: fewer periods are simpler, more
fit better, and the Bayesian information criterion weighs the two.  All
divisions are compared, 77,519 for 60 days in periods of a week or more.  Their
number grows quickly with the length, so longer series need longer periods.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keypool.functions.stats import N

# A remaining square sum below this share of the whole comes from rounding.
ROUNDING = 1e-24
BATCH = 4096


def starts_after(first: int, days: int, least: int) -> Iterator[tuple[int, ...]]:
    """All ways to go on from a period that starts at ``first``: starts of the later periods."""
    yield ()
    for start in range(first + least, days - least + 1):
        for later in starts_after(start, days, least):
            yield (start, *later)


def fitted_levels(values: np.ndarray, weekdays: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levels above the first period's, and the remaining square sum, per division.

    ``starts`` has a row per division with the starts of its later periods.
    """
    effects = np.eye(7)[weekdays]
    effects = effects[:, effects.any(axis=0)]
    without = lambda x: x - effects @ (effects.T @ x / effects.sum(axis=0)[:, None])
    rest = without(values[:, None])[:, 0]
    if not starts.shape[1]:
        return np.zeros((len(starts), 0)), np.full(len(starts), rest @ rest)
    ends = np.append(starts[:, 1:], np.full((len(starts), 1), len(values)), axis=1)
    day = np.arange(len(values))[None, :, None]
    inside = ((day >= starts[:, None]) & (day < ends[:, None])).astype(float)
    # Weekday effects are taken out of both sides, so only the periods are left to fit.
    inside -= effects @ ((effects.T @ inside) / effects.sum(axis=0)[:, None])
    across = inside.transpose(0, 2, 1)
    levels = np.linalg.pinv(across @ inside, hermitian=True) @ (across @ rest)[:, :, None]
    left = rest - (inside @ levels)[:, :, 0]
    return levels[:, :, 0], (left**2).sum(axis=1)


def criterion(left: np.ndarray, periods: int, values: np.ndarray) -> np.ndarray:
    """The information criterion with three parameters per period; -inf for a perfect fit."""
    days = len(values)
    perfect = left <= ROUNDING * max(values @ values, 1.0)
    score = days * np.log(np.where(perfect, 1.0, left) / days) + 3 * periods * math.log(days)
    return np.where(perfect, -np.inf, score)


def best_divisions(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """The best division of each row's series whose second period starts at ``second``, or of one period."""
    for batch in batches:
        for row in batch.itertuples():
            values, weekdays = np.array(row.values, float), np.array(row.weekdays)
            found = [()] if row.second == 0 else [(row.second, *later) for later in starts_after(row.second, len(values), least)]
            best = None
            for count in sorted({len(f) for f in found}):
                same = [f for f in found if len(f) == count]
                same = np.array(same, int).reshape(len(same), count)
                for at in range(0, len(same), BATCH):
                    starts = same[at : at + BATCH]
                    levels, left = fitted_levels(values, weekdays, starts)
                    scores = criterion(left, count + 1, values).round(9)
                    place = int(scores.argmin())  # the first of equals, which starts earlier
                    own = (scores[place], count + 1, starts[place].tolist(), levels[place].tolist())
                    best = own if best is None or own < best else best
            yield pd.DataFrame([best], columns=["score", "periods", "starts", "levels"])


def shift_periods(filled: DataFrame, least: int = 7) -> DataFrame:
    """Periods of steady level in ``filled`` (date, drm_keys_needed, no date missing).

    Columns: period, first_day, last_day, days, avg_keys and shift_keys, the
    change of level from the period before (null for the first).  ``least`` is
    the shortest period in days.  A series shorter than two of them is one
    period.
    """
    day = F.struct("date", F.col(N).cast("double").alias("value"), (F.dayofweek("date") - 1).alias("weekday"))
    series = filled.agg(F.array_sort(F.collect_list(day)).alias("days"))
    # One search per start of the second period; 0 stands for none.
    last = F.greatest(F.size("days") - least, F.lit(0))
    seconds = F.filter(F.sequence(F.lit(0), last), lambda s: (s == 0) | (s >= least))
    searches = series.select(F.explode(seconds).alias("second"), F.col("days.value").alias("values"), F.col("days.weekday").alias("weekdays"))
    searches = searches.where(F.size("values") > 0).repartition("second")
    found = searches.mapInPandas(lambda batches: best_divisions(batches, least), "score double, periods int, starts array<int>, levels array<double>")
    best = found.orderBy("score", "periods", "starts").limit(1)

    zero = lambda kind: F.array(F.lit(0).cast(kind))
    periods = F.arrays_zip(F.concat(zero("int"), "starts").alias("start"), F.concat(zero("double"), "levels").alias("level"))
    periods = best.select(F.posexplode(periods).alias("at", "period")).select((F.col("at") + 1).alias("period"), "period.start", "period.level")
    first = F.min("date").over(Window.partitionBy())
    days = filled.select("date", N, F.date_diff("date", first).alias("day"))
    following = F.lead("start").over(Window.orderBy("start"))
    shift = F.col("level") - F.lag("level").over(Window.orderBy("start"))
    periods = periods.select("period", "start", following.alias("following"), shift.alias("shift_keys"))
    inside = (F.col("day") >= F.col("start")) & (F.col("following").isNull() | (F.col("day") < F.col("following")))
    return days.join(F.broadcast(periods), inside).groupBy("period", "shift_keys").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"), F.avg(N).alias("avg_keys")
    ).select("period", "first_day", "last_day", "days", "avg_keys", "shift_keys")

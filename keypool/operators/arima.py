"""ARIMA(1,0,0)(0,1,0) with period 7 fitted by exact maximum likelihood.

Model: ``w[t] = y[t] - y[t-7]`` (the weekly difference) is a stationary
Gaussian AR(1) with mean ``mu``: ``w[t] - mu = phi * (w[t-1] - mu) + e[t]``,
``e ~ N(0, sigma2)``, ``|phi| < 1``.  The exact likelihood includes the first
observation's stationary density (Box and Jenkins, 1970, ch. 7; Hamilton,
*Time Series Analysis*, 1994, sec. 5.2).

For fixed ``phi`` the ML estimates of ``mu`` and ``sigma2`` have closed forms
in a few sums of ``w`` and its lag, so the fit needs only:

1. one aggregation per series for the sufficient statistics
   (``n``, first value, sums, sums of squares and cross products);
2. the profile log-likelihood ``l(phi)`` evaluated on a grid of ``phi``
   values (exploded from the one-row-per-series statistics) and maximised
   with ``max_by``; a second, finer grid around the best point refines it.

All of it runs as Spark aggregations, one series per segment of ``by``.
Forecasts for ``h = 1..7`` are ``y[T+h-7] + mu + phi^h (w[T] - mu)`` with a
95% interval from the AR(1) forecast-error variance
``sigma2 * (1 - phi^(2h)) / (1 - phi^2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keypool.functions.stats import N

Z95 = 1.959963984540054  # two-sided 95% normal quantile


def _stats(filled: DataFrame, by: Sequence[str], period: int, value: str) -> DataFrame:
    """Per series: sufficient statistics of ``w`` and the last ``period`` values of ``y``.

    The recent values are a map of at most ``period`` entries (step -> y), so
    forecasts can be produced from the one-row-per-series fit without a join.
    """
    ordered = Window.partitionBy(*by).orderBy("date")
    whole = Window.partitionBy(*by)
    y = F.col(value).cast("double")
    base = filled.select(
        *by,
        "date",
        y.alias("y"),
        (y - F.lag(y, period).over(ordered)).alias("w"),
        F.max("date").over(whole).alias("_t"),
    ).withColumn("w_prev", F.lag("w", 1).over(ordered))
    has_w = F.col("w").isNotNull()
    pair = has_w & F.col("w_prev").isNotNull()
    cur, prev = F.col("w"), F.col("w_prev")
    w_date = F.when(has_w, F.col("date"))
    step = (F.datediff(F.col("date"), F.col("_t")) + F.lit(period)).cast("int")
    recent = F.when(F.col("date") > F.date_sub(F.col("_t"), period), F.struct(step.alias("k"), F.col("y").alias("v")))
    return base.groupBy(*by).agg(
        F.count_if(has_w).alias("n"),
        F.min_by("w", w_date).alias("w_first"),
        F.max_by("w", w_date).alias("w_last"),
        F.max("date").alias("last_date"),
        F.map_from_entries(F.collect_list(recent)).alias("recent"),
        F.sum(F.when(pair, cur)).alias("sa"),
        F.sum(F.when(pair, prev)).alias("sb"),
        F.sum(F.when(pair, cur * cur)).alias("saa"),
        F.sum(F.when(pair, prev * prev)).alias("sbb"),
        F.sum(F.when(pair, cur * prev)).alias("sab"),
    )


def _profile(phi: Column) -> tuple[Column, Column, Column]:
    """ML mean, variance and log-likelihood at ``phi`` from the statistics."""
    n, x1 = F.col("n").cast("double"), F.col("w_first")
    m = n - F.lit(1.0)
    su = F.col("sa") - phi * F.col("sb")
    suu = F.col("saa") - F.lit(2.0) * phi * F.col("sab") + phi * phi * F.col("sbb")
    r = F.lit(1.0) - phi * phi
    k = F.lit(1.0) - phi
    mu = (r * x1 + k * su) / (r + m * k * k)
    ss = r * (x1 - mu) * (x1 - mu) + suu - F.lit(2.0) * mu * k * su + m * mu * mu * k * k
    sigma2 = ss / n
    loglik = -n / F.lit(2.0) * (F.log(F.lit(2.0 * 3.141592653589793) * sigma2) + F.lit(1.0)) + F.log(r) / F.lit(2.0)
    return mu, sigma2, loglik


def _best_on_grid(stats: DataFrame, by: Sequence[str], grid: Column) -> DataFrame:
    candidates = stats.select("*", F.explode(grid).alias("phi"))
    mu, sigma2, loglik = _profile(F.col("phi"))
    scored = candidates.select("*", mu.alias("mu"), sigma2.alias("sigma2"), loglik.alias("loglik"))
    scored = scored.where(F.col("sigma2") > 0)
    keep = [c for c in stats.columns if c not in by]
    best = F.max_by(F.struct("phi", "mu", "sigma2", "loglik"), "loglik")
    grouped = scored.groupBy(*by).agg(*[F.first(c).alias(c) for c in keep], best.alias("_best"))
    # Without segments this is a global aggregation, which yields one row of
    # NULLs when no candidate survives; such a series has no fit.
    return grouped.where(F.col("_best").isNotNull()).select(*by, *keep, "_best.*")


def _steady() -> Column:
    """Whether the weekly differences are constant: no variance around their mean."""
    mu, sigma2, _ = _profile(F.lit(0.0))
    return sigma2 <= F.lit(1e-12) * (F.lit(1.0) + mu * mu)


def fit_seasonal_ar1_ml(
    filled: DataFrame, by: Sequence[str] = (), period: int = 7, value: str = N
) -> DataFrame:
    """Exact-ML fit per series: ``phi``, ``mu``, ``sigma2``, ``loglik``, ``aic``.

    Series with fewer than three differenced values, or whose weekly
    differences are constant (zero variance at every ``phi``, so the
    likelihood has no maximum), get no fit and no forecast.
    """
    stats = _stats(filled, by, period, value).where((F.col("n") >= 3) & ~_steady())
    coarse = F.transform(F.sequence(F.lit(-99), F.lit(99)), lambda i: i / F.lit(100.0))
    first = _best_on_grid(stats, by, coarse)
    fine = F.transform(
        F.sequence(F.lit(-100), F.lit(100)),
        lambda i: F.least(F.greatest(F.col("phi0") + i / F.lit(10_000.0), F.lit(-0.9999)), F.lit(0.9999)),
    )
    seed = first.withColumnRenamed("phi", "phi0").drop("mu", "sigma2", "loglik")
    refined = _best_on_grid(seed, by, fine).drop("phi0")
    return refined.withColumn("aic", F.lit(-2.0) * F.col("loglik") + F.lit(6.0))


def forecast_seasonal_ar1_ml(
    filled: DataFrame, horizon: int = 7, by: Sequence[str] = (), period: int = 7, value: str = N
) -> DataFrame:
    """Forecasts with 95% intervals from the exact-ML fit, ``horizon <= period``.

    A series whose weekly differences are constant continues them exactly,
    with ``phi`` and ``aic`` NULL.  One with fewer than three differences gets
    no forecast.
    """
    if not 1 <= horizon <= period:
        raise ValueError("horizon must lie between 1 and the seasonal period")
    fitted = ["recent", "w_last", "last_date", "phi", "mu", "sigma2", "aic"]
    none = F.lit(None).cast("double")
    steady = _stats(filled, by, period, value).where((F.col("n") >= 3) & _steady())
    steady = steady.withColumns({"phi": none, "mu": F.col("w_last"), "sigma2": F.lit(0.0), "aic": none})
    fit = fit_seasonal_ar1_ml(filled, by, period, value).select(*by, *fitted).unionByName(steady.select(*by, *fitted))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    phi, h = F.coalesce("phi", F.lit(0.0)), F.col("step")
    mu = F.col("mu")
    point = F.try_element_at(F.col("recent"), h) + mu + F.pow(phi, h) * (F.col("w_last") - mu)
    spread = F.lit(Z95) * F.sqrt(F.col("sigma2") * (F.lit(1.0) - F.pow(phi, F.lit(2) * h)) / (F.lit(1.0) - phi * phi))
    return steps.select(
        *by,
        F.date_add(F.col("last_date"), h).alias("date"),
        h.cast("int").alias("step"),
        point.alias("forecast_keys"),
        (point - spread).alias("lower_95"),
        (point + spread).alias("upper_95"),
        F.col("phi"),
        mu.alias("mu"),
        "sigma2",
        "aic",
    )

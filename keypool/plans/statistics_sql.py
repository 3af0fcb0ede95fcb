"""Independent SQL (DuckDB dialect) for the descriptive-statistics jobs.

Rounding goes through the shortest decimal text of the double, then a
DECIMAL ``round`` (half away from zero), which is how Spark rounds doubles.
Discrete quartiles are the smallest value whose cumulative share reaches p.
"""

from keypool.plans.demand_sql import SOURCES


def rnd(expr: str, scale: int = 0) -> str:
    """Half-away-from-zero rounding of a DOUBLE expression, as a DOUBLE."""
    return f"ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 20)), {scale})::DOUBLE"


MOMENTS = f"""COUNT(*) AS {{days}},
       {rnd('AVG(drm_keys_needed)')} AS avg_keys,
       {rnd('STDDEV_SAMP(drm_keys_needed)')} AS std_dev,
       MIN(drm_keys_needed)::BIGINT AS min_keys,
       MAX(drm_keys_needed)::BIGINT AS max_keys"""

# Series days with their cumulative share, for discrete quantiles.
RANKED = """ranked AS (
  SELECT drm_keys_needed AS n, CUME_DIST() OVER (ORDER BY drm_keys_needed) AS cd FROM daily
),
quartiles AS (
  SELECT MIN(n) FILTER (WHERE cd >= 0.25)::BIGINT AS q1,
         MIN(n) FILTER (WHERE cd >= 0.5)::BIGINT AS median,
         MIN(n) FILTER (WHERE cd >= 0.75)::BIGINT AS q3
  FROM ranked
)"""

DESCRIPTIVE_SUMMARY = f"""WITH {SOURCES}, {RANKED},
m AS (SELECT COUNT(*) AS total_days, AVG(drm_keys_needed) AS mean, STDDEV_SAMP(drm_keys_needed) AS sd,
             MIN(drm_keys_needed)::BIGINT AS min_keys, MAX(drm_keys_needed)::BIGINT AS max_keys FROM daily)
SELECT total_days, {rnd('mean')} AS mean_daily_keys, {rnd('sd')} AS std_dev, min_keys, max_keys,
       q1, median, q3,
       {rnd('max_keys * 100.0 / 334000', 2)} AS peak_utilization_pct,
       {rnd('(mean + 2 * sd) * 1.2')} AS recommended_safe_ceiling
FROM m, quartiles"""

WEEKDAY_PROFILE = f"""WITH {SOURCES}
SELECT day_of_week_name, day_of_week_num, {MOMENTS.format(days='sample_days')}
FROM daily GROUP BY day_of_week_name, day_of_week_num ORDER BY day_of_week_num"""

MONTHLY_TREND = f"""WITH {SOURCES},
g AS (SELECT month_name, month_num, {MOMENTS.format(days='days_in_month')}, AVG(drm_keys_needed) AS mean
      FROM daily GROUP BY month_name, month_num)
SELECT month_name, month_num, days_in_month, avg_keys, std_dev, min_keys, max_keys,
       {rnd('(mean - LAG(mean) OVER (ORDER BY month_num)) * 100.0 / NULLIF(LAG(mean) OVER (ORDER BY month_num), 0)', 1)} AS mom_change_pct
FROM g ORDER BY month_num"""

MONTHLY_TREND_BY_YEAR = f"""WITH {SOURCES},
g AS (SELECT YEAR(date)::INT AS year, month_num, month_name, {MOMENTS.format(days='days_in_month')},
             AVG(drm_keys_needed) AS mean
      FROM daily GROUP BY YEAR(date), month_num, month_name)
SELECT year, month_num, month_name, days_in_month, avg_keys, std_dev, min_keys, max_keys,
       {rnd('(mean - LAG(mean) OVER (ORDER BY year, month_num)) * 100.0 / NULLIF(LAG(mean) OVER (ORDER BY year, month_num), 0)', 1)} AS mom_change_pct
FROM g ORDER BY year, month_num"""

WEEKEND_SPLIT = f"""WITH {SOURCES}
SELECT CASE WHEN day_of_week_num IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       COUNT(*) AS sample_days,
       {rnd('AVG(drm_keys_needed)')} AS avg_keys,
       {rnd('STDDEV_SAMP(drm_keys_needed)')} AS std_dev
FROM daily GROUP BY 1"""

WEEKEND_PREMIUM = f"""WITH {SOURCES},
m AS (SELECT AVG(drm_keys_needed) FILTER (WHERE day_of_week_num IN (2, 3, 4, 5))::DOUBLE AS baseline_avg,
             AVG(drm_keys_needed) FILTER (WHERE day_of_week_num IN (1, 7))::DOUBLE AS weekend_avg
      FROM daily)
SELECT baseline_avg, weekend_avg,
       (weekend_avg - baseline_avg) * 100.0 / NULLIF(baseline_avg, 0) AS premium_pct
FROM m"""

PEAK_DAY = f"""WITH {SOURCES}
SELECT (SELECT MIN(date) FROM daily WHERE drm_keys_needed = (SELECT MAX(drm_keys_needed) FROM daily)) AS peak_date,
       MAX(drm_keys_needed)::BIGINT AS peak_keys,
       STDDEV_SAMP(drm_keys_needed) * 100.0 / NULLIF(AVG(drm_keys_needed), 0) AS cv_pct
FROM daily"""

WEEKLY_SUMMARY = f"""WITH {SOURCES}
SELECT DATE_TRUNC('week', date)::DATE AS week_start, {MOMENTS.format(days='days')}
FROM daily GROUP BY 1 ORDER BY 1"""

ROLLING_AVERAGE = f"""WITH {SOURCES}
SELECT date, drm_keys_needed, day_of_week_name,
       {rnd('AVG(drm_keys_needed) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS rolling_7day_avg,
       {rnd('AVG(drm_keys_needed) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)')} AS rolling_14day_avg
FROM daily ORDER BY date"""

PERIOD_COMPARISON = f"""WITH {SOURCES}
SELECT CASE WHEN date < DATE '2020-04-23' THEN 'Pre-Reopening (Lockdown)' ELSE 'Post-Reopening' END AS period,
       {MOMENTS.format(days='days')}
FROM daily GROUP BY 1"""

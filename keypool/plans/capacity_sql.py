"""Independent SQL (DuckDB dialect) for the capacity jobs."""

from keypool.plans.demand_sql import IN_WINDOW, LISTED, SOURCES
from keypool.plans.outliers_sql import FLAGGED, TOTAL_FENCES
from keypool.plans.statistics_sql import rnd

CAPACITY_SUMMARY = f"""WITH {SOURCES},
m AS (SELECT AVG(drm_keys_needed) AS mean, STDDEV_SAMP(drm_keys_needed) AS sd,
             MAX(drm_keys_needed)::BIGINT AS peak FROM daily)
SELECT {rnd('mean')} AS avg_daily_demand, {rnd('sd')} AS std_deviation, peak AS peak_day_ever,
       334000::BIGINT AS keys_currently_held, 380000::BIGINT AS total_quota,
       {rnd('peak * 100.0 / 334000', 2)} AS peak_utilization_pct,
       {rnd('(mean + 2 * sd) * 1.2')} AS recommended_ceiling,
       334000 - {rnd('(mean + 2 * sd) * 1.2')} AS estimated_excess_keys,
       {rnd('(334000 - (mean + 2 * sd) * 1.2) * 100.0 / 334000', 1)} AS excess_pct
FROM m"""

CEILING_COVERAGE = f"""WITH {SOURCES},
m AS (SELECT AVG(drm_keys_needed) + 2 * STDDEV_SAMP(drm_keys_needed) AS lvl FROM daily)
SELECT COUNT(*) AS days,
       CASE WHEN MAX(lvl) IS NULL THEN NULL
            ELSE COUNT(*) FILTER (WHERE drm_keys_needed <= lvl) * 100.0 / COUNT(*) END AS sigma_coverage_pct,
       CASE WHEN MAX(lvl) IS NULL THEN NULL
            ELSE COUNT(*) FILTER (WHERE drm_keys_needed <= lvl * 1.2) * 100.0 / COUNT(*) END AS ceiling_coverage_pct
FROM daily, m"""

DRAWDOWN_UTILIZATION = f"""WITH {SOURCES},
tiers AS (SELECT UNNEST([334000, 80000, 40000, 20000])::BIGINT AS tier)
SELECT t.tier,
       AVG(d.drm_keys_needed) * 100.0 / t.tier AS avg_utilization_pct,
       MAX(d.drm_keys_needed) * 100.0 / t.tier AS peak_utilization_pct,
       COUNT(*) FILTER (WHERE d.drm_keys_needed > t.tier) AS days_over
FROM tiers t, daily d GROUP BY t.tier"""

DASHBOARD_FEED = f"""WITH {SOURCES}, {TOTAL_FENCES}, {FLAGGED}
SELECT date, drm_keys_needed,
       {rnd('AVG(drm_keys_needed) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS rolling_7day_avg,
       sigma2_flag, iqr_flag,
       {rnd('drm_keys_needed * 100.0 / 334000', 2)} AS utilization_pct,
       (334000 - drm_keys_needed)::BIGINT AS headroom_keys
FROM flagged ORDER BY date"""

DRAWDOWN_MONITOR = f"""WITH {SOURCES},
days AS (SELECT UNNEST(GENERATE_SERIES(DATE '2020-04-03', DATE '2020-06-01', INTERVAL 1 DAY))::DATE AS date),
filled AS (SELECT days.date, COALESCE(drm_keys_needed, 0) AS n FROM days LEFT JOIN daily ON daily.date = days.date),
stages (stage, keys_held, first_day, last_day, next_held) AS (VALUES
  (1, 334000::BIGINT, DATE '2020-04-03', DATE '2020-04-17', 80000),
  (2, 80000, DATE '2020-04-18', DATE '2020-05-02', 40000),
  (3, 40000, DATE '2020-05-03', DATE '2020-05-17', 20000),
  (4, 20000, DATE '2020-05-18', DATE '2020-06-01', NULL))
SELECT stage, keys_held, first_day, last_day,
       AVG(n * 100.0 / keys_held) AS avg_utilization_pct, MAX(n * 100.0 / keys_held) AS peak_utilization_pct,
       COUNT(*) FILTER (WHERE n > keys_held) AS days_over,
       (AVG(n) + 2 * STDDEV_SAMP(n)) * 1.2 AS safe_ceiling,
       (AVG(n) + 2 * STDDEV_SAMP(n)) * 1.2 <= next_held AS next_cut_safe
FROM stages JOIN filled ON date BETWEEN first_day AND last_day
GROUP BY stage, keys_held, first_day, last_day, next_held"""

KEY_USES = f"""used AS (
  SELECT CustomerID, Mac, StartTime, EndTime FROM play_sessions
  WHERE MovieID IN (SELECT id FROM title_catalog WHERE isDRM = 1)
  UNION ALL
  SELECT CustomerID, Mac, StartTime, EndTime FROM key_sessions
  WHERE CustomerID <> 0 AND CustomerID IN (SELECT CustomerID FROM service_subscriptions WHERE ServiceID IN {LISTED})
),
named AS (
  SELECT UPPER(regexp_replace(Mac, '[\\s:.\\-]', '', 'g')) AS device, CAST(StartTime AT TIME ZONE 'UTC' AS DATE) AS day,
         CustomerID, epoch_us(StartTime) AS began, epoch_us(greatest(StartTime, coalesce(EndTime, StartTime))) AS ended
  FROM used
),
devices AS (
  SELECT * FROM named WHERE regexp_full_match(device, '[0-9A-F]{{12}}') AND device <> '000000000000'
)"""

IDLE_KEY_DEVICES = f"""WITH {KEY_USES}
SELECT device, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(DISTINCT day) AS active_days,
       COUNT(DISTINCT CustomerID) AS customers, DATE '2020-12-31' - MAX(day) AS idle_days
FROM devices WHERE day BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
GROUP BY device"""

# Overlapping uses of a device are merged over its whole history, and keys held are carried over midnight.
CONCURRENT_KEY_DEMAND = f"""WITH {KEY_USES},
dates AS (SELECT CAST(d AS DATE) AS date, epoch_us(d) AS midnight FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) AS days(d)),
opened AS (
  SELECT *, began > MAX(ended) OVER (PARTITION BY device ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apart FROM devices
),
numbered AS (
  SELECT *, SUM(CASE WHEN coalesce(apart, TRUE) THEN 1 ELSE 0 END) OVER (PARTITION BY device ORDER BY began, ended ROWS UNBOUNDED PRECEDING) AS hold FROM opened
),
holds AS (SELECT device, MIN(began) AS began, MAX(ended) AS ended FROM numbered GROUP BY device, hold),
changes AS (
  SELECT began AS moment, 1 AS change FROM holds UNION ALL SELECT ended + 1, -1 FROM holds UNION ALL SELECT midnight, 0 FROM dates
),
moments AS (SELECT moment, SUM(change) AS change FROM changes GROUP BY moment),
running AS (SELECT moment, SUM(change) OVER (ORDER BY moment) AS keys FROM moments),
daily AS (
  SELECT CAST(make_timestamp(moment) AS DATE) AS date, MAX(keys) AS peak_keys, arg_min(moment, (-keys, moment)) AS peak FROM running GROUP BY 1
)
SELECT date, CAST(peak_keys AS BIGINT) AS peak_keys, CASE WHEN peak_keys > 0 THEN make_timestamp(peak) END AS peak_time
FROM dates JOIN daily USING (date) ORDER BY date"""

KEY_RECLAIM_PLAN = f"""WITH {KEY_USES},
active AS (SELECT DISTINCT device, day FROM devices WHERE day BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'),
spaced AS (SELECT *, day - LAG(day) OVER (PARTITION BY device ORDER BY day) AS since FROM active),
limits AS (SELECT unnest([0, 7, 30, 90, 365])::INT AS idle_limit_days),
issued AS (
  SELECT idle_limit_days, COUNT(*) FILTER (WHERE device IS NOT NULL AND (since IS NULL OR since > idle_limit_days)) AS issues,
         COUNT(*) FILTER (WHERE since > idle_limit_days) AS reissues
  FROM limits LEFT JOIN spaced ON TRUE GROUP BY 1
),
dates AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) AS days(d)),
held AS (
  SELECT idle_limit_days, date, COUNT(DISTINCT device) AS keys
  FROM limits CROSS JOIN dates LEFT JOIN active ON date BETWEEN day AND day + idle_limit_days GROUP BY 1, 2
)
SELECT idle_limit_days, MAX(keys) AS peak_keys, CASE WHEN MAX(keys) > 0 THEN arg_min(date, (-keys, date)) END AS peak_date,
       AVG(keys) AS avg_keys, ANY_VALUE(issues) AS issues, ANY_VALUE(reissues) AS reissues
FROM held JOIN issued USING (idle_limit_days) GROUP BY idle_limit_days ORDER BY idle_limit_days"""

UNLOCK_SAVINGS = f"""WITH {SOURCES},
played AS (
  SELECT DISTINCT CustomerID, MovieID, CAST(Date AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT CustomerID, MovieID, Date FROM view_log_a UNION ALL SELECT CustomerID, MovieID, Date FROM view_log_b)
  WHERE CustomerID IS NOT NULL AND MovieID IN (SELECT id FROM locked) AND CAST(Date AT TIME ZONE 'UTC' AS DATE) {IN_WINDOW}
)
SELECT t.id AS title_id, t.toptitle, COUNT(*) AS customer_days,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM played o WHERE o.CustomerID = p.CustomerID AND o.day = p.day AND o.MovieID <> p.MovieID)
                          AND NOT EXISTS (SELECT 1 FROM validated v WHERE v.CustomerID = p.CustomerID AND v.view_date = p.day)) AS keys_saved
FROM played p JOIN title_catalog t ON t.id = p.MovieID
GROUP BY t.id, t.toptitle"""

FULL_YEAR_CONFIRMATION = f"""WITH {KEY_USES},
series AS (
  SELECT CAST(d AS DATE) AS date, COUNT(DISTINCT CustomerID) AS n
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) AS days(d) LEFT JOIN named ON day = CAST(d AS DATE)
  GROUP BY 1
),
study AS (SELECT AVG(n) AS m, (AVG(n) + 2 * STDDEV_SAMP(n)) * 1.2 AS c FROM series WHERE date {IN_WINDOW}),
months AS (
  SELECT date_trunc('month', date)::DATE AS month, AVG(n) AS avg_keys, MAX(n) AS peak_keys, COUNT(*) FILTER (WHERE n > c) AS over,
         ANY_VALUE(m) AS m, AVG(n) FILTER (WHERE isodow(date) IN (6, 7)) AS w, AVG(n) FILTER (WHERE isodow(date) <= 4) AS b
  FROM series, study GROUP BY 1
)
SELECT month, avg_keys, peak_keys, (avg_keys - m) * 100 / NULLIF(m, 0) AS vs_study_pct, (w - b) * 100 / NULLIF(b, 0) AS weekend_premium_pct,
       over AS days_over_ceiling
FROM months ORDER BY month"""

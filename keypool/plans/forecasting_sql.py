"""Independent SQL (DuckDB dialect) for the forecast and regression jobs.

The seasonal AR(1) recurrence is unrolled: for a step ``h`` the forecast is
``y[T+h-7] + c * (1 + phi + ... + phi^(h-1)) + phi^h * z[T]``.
"""

from keypool.plans.demand_sql import LISTED, SOURCES

FORECAST_OF = """{name}_days AS (
  SELECT s.seg, d.date, COALESCE(x.n, 0)::DOUBLE AS y
  FROM (SELECT DISTINCT {seg} AS seg FROM {src}) s
  CROSS JOIN (SELECT UNNEST(GENERATE_SERIES(DATE '2020-04-03', DATE '2020-06-01', INTERVAL 1 DAY))::DATE AS date) d
  LEFT JOIN (SELECT {seg} AS seg, date, drm_keys_needed AS n FROM {src}) x ON x.seg = s.seg AND x.date = d.date
),
{name}_z AS (
  SELECT seg, date, y, y - LAG(y, 7) OVER (PARTITION BY seg ORDER BY date) AS z FROM {name}_days
),
{name}_zz AS (
  SELECT *, LAG(z, 1) OVER (PARTITION BY seg ORDER BY date) AS z_prev FROM {name}_z
),
{name}_fit AS (
  SELECT seg,
         CASE WHEN VAR_POP(z_prev) FILTER (WHERE z IS NOT NULL AND z_prev IS NOT NULL) > 0
              THEN REGR_SLOPE(z, z_prev) END AS phi,
         REGR_INTERCEPT(z, z_prev) AS c,
         MAX(date) AS last_date,
         ARG_MAX(z, date) AS z_last
  FROM {name}_zz GROUP BY seg
),
{name} AS (
  SELECT f.seg, h.step::INT AS step, (f.last_date + h.step::INT) AS date,
         CASE WHEN f.phi IS NULL THEN b.y
              ELSE b.y + f.c * (CASE WHEN f.phi = 1 THEN h.step
                                     ELSE (1 - POW(f.phi, h.step)) / (1 - f.phi) END)
                       + POW(f.phi, h.step) * f.z_last END AS forecast_keys
  FROM {name}_fit f
  CROSS JOIN (SELECT UNNEST(RANGE(1, 8)) AS step) h
  JOIN {name}_days b ON b.seg = f.seg AND b.date = f.last_date + (h.step::INT - 7)
)"""

SEASONAL_AR1_FORECAST = f"""WITH {SOURCES},
{FORECAST_OF.format(name="fc", seg="'all'", src="daily")}
SELECT date, step, forecast_keys FROM fc ORDER BY step"""

SEASONAL_AR1_FORECAST_BY_SOURCE = f"""WITH {SOURCES},
per_source AS (
  SELECT source, view_date AS date, COUNT(DISTINCT CustomerID) AS drm_keys_needed
  FROM source_rows GROUP BY source, view_date
),
{FORECAST_OF.format(name="fc", seg="source", src="per_source")}
SELECT seg AS source, step, date, forecast_keys FROM fc ORDER BY source, step"""

SUBSCRIBER_REGRESSION = f"""WITH {SOURCES},
contracts AS (
  SELECT DISTINCT CustomerID, ServiceID, Date FROM service_subscriptions
  WHERE ServiceID IN {LISTED} AND CustomerID IS NOT NULL AND Date IS NOT NULL
),
pts AS (
  SELECT d.date, d.drm_keys_needed::DOUBLE AS y,
         (SELECT COUNT(*) FROM contracts c WHERE c.Date <= d.date)::DOUBLE AS x
  FROM daily d
),
fit AS (
  SELECT COUNT(*) AS days,
         CASE WHEN VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
         CASE WHEN VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
         CASE WHEN VAR_POP(x) > 0 THEN (CASE WHEN VAR_POP(y) = 0 THEN 1.0 ELSE REGR_R2(y, x) END) END AS r2,
         ARG_MAX(x, date) AS x_last
  FROM pts
)
SELECT days, slope, intercept, r2, intercept + slope * 1.1 * x_last AS projected_keys FROM fit"""

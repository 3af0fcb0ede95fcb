"""Independent SQL (DuckDB dialect) for the outlier jobs."""

from keypool.plans.demand_sql import SOURCES
from keypool.plans.statistics_sql import rnd

# Parameters and fences of a series, by segment `seg` (a constant for one series).
FENCES_OF = """{name}_ranked AS (
  SELECT {seg} AS seg, drm_keys_needed AS n,
         CUME_DIST() OVER (PARTITION BY {seg} ORDER BY drm_keys_needed) AS cd
  FROM {src}
),
{name} AS (
  SELECT seg,
         AVG(n) AS mean_val, STDDEV_SAMP(n) AS std_val,
         MIN(n) FILTER (WHERE cd >= 0.25)::BIGINT AS q1,
         MIN(n) FILTER (WHERE cd >= 0.5)::BIGINT AS median_val,
         MIN(n) FILTER (WHERE cd >= 0.75)::BIGINT AS q3,
         AVG(n) + 2 * STDDEV_SAMP(n) AS sigma2_upper,
         AVG(n) - 2 * STDDEV_SAMP(n) AS sigma2_lower,
         (MIN(n) FILTER (WHERE cd >= 0.75) + 1.5 * (MIN(n) FILTER (WHERE cd >= 0.75) - MIN(n) FILTER (WHERE cd >= 0.25)))::DOUBLE AS iqr_upper,
         (MIN(n) FILTER (WHERE cd >= 0.25) - 1.5 * (MIN(n) FILTER (WHERE cd >= 0.75) - MIN(n) FILTER (WHERE cd >= 0.25)))::DOUBLE AS iqr_lower
  FROM {name}_ranked GROUP BY seg
)"""

TOTAL_FENCES = FENCES_OF.format(name="fences", seg="'all'", src="daily")


def flag(n: str, lower: str, upper: str) -> str:
    return f"CASE WHEN {n} > {upper} THEN 'HIGH' WHEN {n} < {lower} THEN 'LOW' ELSE 'Normal' END"


FLAGGED = f"""flagged AS (
  SELECT d.date, d.day_of_week_name, d.drm_keys_needed,
         {flag('d.drm_keys_needed', 'f.sigma2_lower', 'f.sigma2_upper')} AS sigma2_flag,
         {flag('d.drm_keys_needed', 'f.iqr_lower', 'f.iqr_upper')} AS iqr_flag,
         f.sigma2_upper, f.sigma2_lower, f.iqr_upper, f.iqr_lower, f.mean_val, f.median_val
  FROM daily d, fences f
)"""

OUTLIER_FENCES = f"""WITH {SOURCES}, {TOTAL_FENCES}
SELECT mean_val, std_val, q1, median_val, q3, sigma2_upper, sigma2_lower, iqr_upper, iqr_lower FROM fences"""

OUTLIER_PARAMS = f"""WITH {SOURCES}, {TOTAL_FENCES}
SELECT mean_val, std_val, q1, median_val, q3 FROM fences"""

OUTLIER_FLAGS = f"""WITH {SOURCES}, {TOTAL_FENCES}, {FLAGGED}
SELECT date, day_of_week_name, drm_keys_needed, sigma2_flag, iqr_flag,
       {rnd('sigma2_upper')} AS sigma2_upper, {rnd('sigma2_lower')} AS sigma2_lower,
       {rnd('iqr_upper')} AS iqr_upper, {rnd('iqr_lower')} AS iqr_lower,
       {rnd('mean_val')} AS mean_val, {rnd('median_val')} AS median_val
FROM flagged"""

OUTLIER_SUMMARY = f"""WITH {SOURCES}, {TOTAL_FENCES}, {FLAGGED}
SELECT sigma2_flag, iqr_flag, COUNT(*) AS day_count, {rnd('AVG(drm_keys_needed)')} AS avg_keys_on_flagged_days
FROM flagged WHERE sigma2_flag <> 'Normal' OR iqr_flag <> 'Normal'
GROUP BY sigma2_flag, iqr_flag ORDER BY sigma2_flag, iqr_flag"""

OUTLIER_REPORT = f"""WITH {SOURCES}, {TOTAL_FENCES}, {FLAGGED}
SELECT date, day_of_week_name, drm_keys_needed, sigma2_flag, iqr_flag,
       CASE WHEN sigma2_flag <> iqr_flag THEN 'METHODS DISAGREE — investigate'
            ELSE 'BOTH FLAG — strong outlier' END AS analysis_note,
       {rnd('sigma2_upper')} AS sigma2_upper, {rnd('sigma2_lower')} AS sigma2_lower,
       {rnd('iqr_upper')} AS iqr_upper, {rnd('iqr_lower')} AS iqr_lower
FROM flagged WHERE sigma2_flag <> 'Normal' OR iqr_flag <> 'Normal'
ORDER BY date"""

OUTLIER_FLAGS_BY_SOURCE = f"""WITH {SOURCES},
per_source AS (
  SELECT source, view_date AS date, COUNT(DISTINCT CustomerID) AS drm_keys_needed
  FROM source_rows GROUP BY source, view_date
),
{FENCES_OF.format(name="sf", seg="source", src="per_source")}
SELECT p.source, p.date, p.drm_keys_needed,
       {flag('p.drm_keys_needed', 'f.sigma2_lower', 'f.sigma2_upper')} AS sigma2_flag,
       {flag('p.drm_keys_needed', 'f.iqr_lower', 'f.iqr_upper')} AS iqr_flag
FROM per_source p JOIN sf f ON f.seg = p.source"""

OUTLIER_DAYS_BY_SOURCE = f"""WITH {SOURCES}, {TOTAL_FENCES}, {FLAGGED},
per_source AS (
  SELECT view_date AS date,
         COUNT(DISTINCT CustomerID) FILTER (WHERE source = 'view_log_a') AS a,
         COUNT(DISTINCT CustomerID) FILTER (WHERE source = 'view_log_b') AS b,
         COUNT(DISTINCT CustomerID) FILTER (WHERE source = 'key_requests') AS r
  FROM source_rows GROUP BY view_date
),
singles AS (
  SELECT view_date AS date, COUNT(*) AS only_one_source FROM (
    SELECT CustomerID, view_date FROM source_rows WHERE CustomerID IS NOT NULL
    GROUP BY CustomerID, view_date HAVING COUNT(DISTINCT source) = 1
  ) GROUP BY view_date
)
SELECT f.date, f.drm_keys_needed, f.sigma2_flag, f.iqr_flag,
       COALESCE(p.a, 0) AS view_a_customers, COALESCE(p.b, 0) AS view_b_customers,
       COALESCE(p.r, 0) AS request_customers, COALESCE(s.only_one_source, 0) AS only_one_source
FROM flagged f LEFT JOIN per_source p ON p.date = f.date LEFT JOIN singles s ON s.date = f.date
WHERE f.sigma2_flag <> 'Normal' OR f.iqr_flag <> 'Normal'"""


WEEKDAY_ADJUSTED_OUTLIERS = f"""WITH {SOURCES},
levels AS (
  SELECT DAYOFWEEK(date) AS dow, QUANTILE_DISC(drm_keys_needed, 0.5) AS lvl FROM daily GROUP BY 1
),
devs AS (
  SELECT d.date, DAYNAME(d.date) AS day_of_week_name, d.drm_keys_needed, l.lvl::BIGINT AS weekday_level,
         (d.drm_keys_needed - l.lvl)::BIGINT AS deviation
  FROM daily d JOIN levels l ON l.dow = DAYOFWEEK(d.date)
),
f AS (
  SELECT AVG(deviation) AS m, STDDEV_SAMP(deviation) AS sd,
         QUANTILE_DISC(deviation, 0.25) AS q1, QUANTILE_DISC(deviation, 0.75) AS q3 FROM devs
)
SELECT date, day_of_week_name, drm_keys_needed, weekday_level, deviation,
       {flag('deviation', 'm - 2 * sd', 'm + 2 * sd')} AS sigma2_flag,
       {flag('deviation', 'q1 - 1.5 * (q3 - q1)', 'q3 + 1.5 * (q3 - q1)')} AS iqr_flag
FROM devs, f"""

"""Independent SQL (DuckDB dialect) stating what the demand jobs return.

Each constant is a complete query over the five input tables, registered as
views under their own names.  The tests run them in DuckDB and compare the
results with the Spark jobs of :mod:`keypool.plans.demand`.
"""

# Request day: the trimmed Date text, yyyy-mm-dd alone or followed by a
# space or T and a clock time, naming a real calendar date.
REQUEST_DAY = (
    "TRY_STRPTIME(NULLIF(REGEXP_EXTRACT(REGEXP_REPLACE(Date, '^\\s+|\\s+$', '', 'g'), "
    "'^(\\d{4}-\\d{2}-\\d{2})(?:[ T](?:[01]\\d|2[0-3]):[0-5]\\d(?::[0-5]\\d(?:\\.\\d{1,9})?)?)?$', 1), ''), '%Y-%m-%d')::DATE"
)

IN_WINDOW = "BETWEEN DATE '2020-04-03' AND DATE '2020-06-01'"
LISTED = "(60, 89, 148, 149, 150, 154)"

# Shared common table expressions: the three sources and the daily series.
SOURCES = f"""
locked AS (SELECT id FROM title_catalog WHERE isDRM = 1),
view_rows AS (
  SELECT 'view_log_a' AS source, CustomerID, (Date AT TIME ZONE 'UTC')::DATE AS view_date
  FROM view_log_a WHERE MovieID IN (SELECT id FROM locked)
  UNION ALL
  SELECT 'view_log_b', CustomerID, (Date AT TIME ZONE 'UTC')::DATE
  FROM view_log_b WHERE MovieID IN (SELECT id FROM locked)
),
req_rows AS (
  SELECT CustomerID, {REQUEST_DAY} AS view_date, Mac FROM key_requests
),
req_in AS (
  SELECT * FROM req_rows
  WHERE view_date {IN_WINDOW} AND CustomerID IS NOT NULL AND CustomerID <> 0
),
listed AS (
  SELECT DISTINCT CustomerID FROM service_subscriptions
  WHERE ServiceID IN {LISTED} AND CustomerID IS NOT NULL
),
validated AS (
  SELECT DISTINCT CustomerID, view_date FROM req_in WHERE CustomerID IN (SELECT CustomerID FROM listed)
),
source_rows AS (
  SELECT source, CustomerID, view_date FROM view_rows WHERE view_date {IN_WINDOW}
  UNION ALL
  SELECT 'key_requests', CustomerID, view_date FROM validated
),
daily AS (
  SELECT view_date AS date,
         COUNT(DISTINCT CustomerID) AS drm_keys_needed,
         (DAYOFWEEK(view_date) + 1)::INT AS day_of_week_num,
         DAYNAME(view_date) AS day_of_week_name,
         MONTH(view_date)::INT AS month_num,
         MONTHNAME(view_date) AS month_name
  FROM source_rows GROUP BY view_date
)"""

LOCKED_VIEWERS_A = f"""WITH {SOURCES}
SELECT DISTINCT CustomerID, view_date FROM view_rows
WHERE source = 'view_log_a' AND view_date {IN_WINDOW}"""

LOCKED_VIEWERS_B = f"""WITH {SOURCES}
SELECT DISTINCT CustomerID, view_date FROM view_rows
WHERE source = 'view_log_b' AND view_date {IN_WINDOW}"""

REQUEST_CUSTOMER_DAYS = f"""WITH {SOURCES}
SELECT DISTINCT CustomerID, view_date, Mac FROM req_in"""

VALIDATED_REQUESTERS = f"""WITH {SOURCES}
SELECT CustomerID, view_date FROM validated"""

ALL_VIEWERS = f"""WITH {SOURCES}
SELECT DISTINCT CustomerID, view_date FROM source_rows"""

DAILY_KEY_DEMAND = f"""WITH {SOURCES}
SELECT * FROM daily ORDER BY date"""

GAP_FILLED_DEMAND = f"""WITH {SOURCES},
days AS (SELECT UNNEST(GENERATE_SERIES(DATE '2020-04-03', DATE '2020-06-01', INTERVAL 1 DAY))::DATE AS date)
SELECT d.date,
       COALESCE(daily.drm_keys_needed, 0)::BIGINT AS drm_keys_needed,
       (DAYOFWEEK(d.date) + 1)::INT AS day_of_week_num,
       DAYNAME(d.date) AS day_of_week_name,
       MONTH(d.date)::INT AS month_num,
       MONTHNAME(d.date) AS month_name
FROM days d LEFT JOIN daily ON daily.date = d.date
ORDER BY d.date"""

DEMAND_BY_SOURCE = f"""WITH {SOURCES}
SELECT source, view_date AS date, COUNT(DISTINCT CustomerID) AS drm_keys_needed
FROM source_rows GROUP BY source, view_date"""

DEVICE_DEMAND = f"""WITH {SOURCES}
SELECT view_date AS date, COUNT(DISTINCT Mac) AS devices, COUNT(DISTINCT CustomerID) AS customers
FROM req_in WHERE CustomerID IN (SELECT CustomerID FROM listed)
GROUP BY view_date"""

ACTIVE_SUBSCRIPTION_DEMAND = f"""WITH {SOURCES}
SELECT r.view_date AS date, COUNT(DISTINCT r.CustomerID) AS drm_keys_needed
FROM (SELECT DISTINCT CustomerID, view_date FROM req_in) r
WHERE EXISTS (
  SELECT 1 FROM service_subscriptions s
  WHERE s.CustomerID = r.CustomerID AND s.ServiceID IN {LISTED} AND s.Date <= r.view_date
)
GROUP BY r.view_date"""

UNVALIDATED_REQUESTERS = f"""WITH {SOURCES}
SELECT view_date AS date, COUNT(DISTINCT CustomerID) AS unvalidated_customers
FROM req_in WHERE CustomerID NOT IN (SELECT CustomerID FROM listed)
GROUP BY view_date"""

SOURCE_OVERLAP = f"""WITH {SOURCES},
tags AS (
  SELECT CustomerID, view_date, STRING_AGG(DISTINCT source, '+' ORDER BY source) AS sources
  FROM source_rows WHERE CustomerID IS NOT NULL GROUP BY CustomerID, view_date
)
SELECT sources, COUNT(*) AS customer_days FROM tags GROUP BY sources"""

GHOST_REQUESTERS = f"""WITH {SOURCES}
SELECT CustomerID,
       COUNT(DISTINCT view_date) AS request_days,
       COUNT(DISTINCT Mac) AS devices,
       MIN(view_date) AS first_day,
       MAX(view_date) AS last_day
FROM req_in WHERE CustomerID NOT IN (SELECT CustomerID FROM listed)
GROUP BY CustomerID"""

DEMAND_BY_PACKAGE = f"""WITH {SOURCES},
packages AS (
  SELECT DISTINCT CustomerID, ServiceID AS package FROM service_subscriptions
  WHERE ServiceID IN {LISTED} AND CustomerID IS NOT NULL
)
SELECT p.package, r.view_date AS date, COUNT(*) AS drm_keys_needed
FROM (SELECT DISTINCT CustomerID, view_date FROM req_in) r JOIN packages p ON p.CustomerID = r.CustomerID
GROUP BY p.package, r.view_date
ORDER BY p.package, date"""


def _country_values() -> str:
    from keypool.functions.catalog import COUNTRY_NAMES

    return ", ".join(f"('{k}', '{v}')" for k, v in COUNTRY_NAMES.items())


DEMAND_BY_ORIGIN_COUNTRY = f"""WITH names(spelling, country) AS (VALUES {_country_values()}),
titles AS (
  SELECT c.id,
         CASE WHEN c.PublishCountry IS NULL OR TRIM(c.PublishCountry) = '' THEN 'Unknown'
              ELSE COALESCE(n.country, TRIM(c.PublishCountry)) END AS country
  FROM title_catalog c LEFT JOIN names n ON n.spelling = LOWER(TRIM(c.PublishCountry))
  WHERE c.isDRM = 1
),
plays AS (
  SELECT CustomerID, MovieID, (Date AT TIME ZONE 'UTC')::DATE AS view_date FROM view_log_a
  UNION ALL
  SELECT CustomerID, MovieID, (Date AT TIME ZONE 'UTC')::DATE FROM view_log_b
)
SELECT t.country, p.view_date AS date, COUNT(DISTINCT p.CustomerID) AS drm_keys_needed
FROM plays p JOIN titles t ON t.id = p.MovieID
WHERE p.view_date {IN_WINDOW}
GROUP BY t.country, p.view_date
ORDER BY t.country, date"""

DEMAND_BY_RELEASE_DECADE = f"""WITH titles AS (
  SELECT id,
         CASE WHEN release IS NULL OR isnan(release) OR release <= 0 THEN 'Unknown'
              ELSE CAST(CAST(FLOOR(release / 10) * 10 AS INTEGER) AS VARCHAR) || 's' END AS decade
  FROM title_catalog WHERE isDRM = 1
),
plays AS (
  SELECT CustomerID, MovieID, (Date AT TIME ZONE 'UTC')::DATE AS view_date FROM view_log_a
  UNION ALL
  SELECT CustomerID, MovieID, (Date AT TIME ZONE 'UTC')::DATE FROM view_log_b
)
SELECT t.decade, p.view_date AS date, COUNT(DISTINCT p.CustomerID) AS drm_keys_needed
FROM plays p JOIN titles t ON t.id = p.MovieID
WHERE p.view_date {IN_WINDOW}
GROUP BY t.decade, p.view_date
ORDER BY t.decade, date"""

DEVICE_IDENTITY_AUDIT = f"""WITH {SOURCES},
rows AS (
  SELECT DISTINCT CustomerID, view_date, Mac FROM req_in
  WHERE CustomerID IN (SELECT CustomerID FROM listed)
),
norm AS (
  SELECT *, CASE WHEN regexp_full_match(UPPER(regexp_replace(Mac, '[\\s:.\\-]', '', 'g')), '[0-9A-F]{{12}}')
                 THEN UPPER(regexp_replace(Mac, '[\\s:.\\-]', '', 'g')) END AS digits
  FROM rows
)
SELECT view_date AS date,
       COUNT(DISTINCT Mac) AS raw_devices,
       COUNT(DISTINCT digits) FILTER (WHERE digits <> '000000000000') AS normalized_devices,
       COUNT(*) FILTER (WHERE digits = '000000000000') AS placeholder_rows,
       COUNT(*) FILTER (WHERE Mac IS NULL) AS null_mac_rows
FROM norm GROUP BY view_date ORDER BY date"""


def _content_values() -> str:
    from keypool.functions.catalog import CONTENT_TYPES

    return ", ".join(f"('{k}', '{v}')" for k, v in CONTENT_TYPES.items())


DEMAND_BY_CONTENT_TYPE = f"""WITH names(spelling, content_type) AS (VALUES {_content_values()}),
plays AS (
  SELECT CustomerID, MovieID, FType, (Date AT TIME ZONE 'UTC')::DATE AS view_date FROM view_log_a
  UNION ALL
  SELECT CustomerID, MovieID, FType, (Date AT TIME ZONE 'UTC')::DATE FROM view_log_b
),
typed AS (
  SELECT p.CustomerID, p.view_date,
         CASE WHEN p.FType IS NULL OR TRIM(p.FType) = '' THEN 'Unknown'
              ELSE COALESCE(n.content_type, LOWER(TRIM(p.FType))) END AS content_type
  FROM plays p LEFT JOIN names n ON n.spelling = LOWER(TRIM(p.FType))
  WHERE p.MovieID IN (SELECT id FROM title_catalog WHERE isDRM = 1) AND p.view_date {IN_WINDOW}
)
SELECT content_type, view_date AS date, COUNT(DISTINCT CustomerID) AS drm_keys_needed
FROM typed GROUP BY content_type, view_date ORDER BY content_type, date"""

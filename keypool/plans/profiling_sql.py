"""Independent SQL (DuckDB dialect) for the load checks and audits."""

from keypool.plans.demand_sql import REQUEST_DAY
from keypool.plans.statistics_sql import rnd

TABLES = ("title_catalog", "service_subscriptions", "key_requests", "view_log_a", "view_log_b")
COLUMNS = {
    "title_catalog": (
        "id", "toptitle", "titleEN", "release", "actors", "directors",
        "Producers", "PublishCountry", "Duration", "isDRM",
    ),
    "service_subscriptions": ("CustomerID", "ServiceID", "Amount", "Date"),
    "key_requests": ("CustomerID", "Date", "Mac"),
    "view_log_a": ("CustomerID", "MovieID", "FType", "Date"),
    "view_log_b": ("CustomerID", "MovieID", "FType", "Date"),
}

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(f"SELECT '{t}' AS tbl, COUNT(*) AS rows FROM {t}" for t in TABLES)

LOCKED_CONTENT_SHARE = f"""SELECT isDRM, COUNT(*) AS content_count,
       {rnd('COUNT(*) * 100.0 / SUM(COUNT(*)) OVER ()', 1)} AS pct
FROM title_catalog GROUP BY isDRM"""

REQUEST_LOG_PROFILE = f"""WITH r AS (SELECT CustomerID, Mac, {REQUEST_DAY} AS d FROM key_requests)
SELECT MIN(d) AS earliest, MAX(d) AS latest, COUNT(DISTINCT d) AS distinct_days,
       COUNT(DISTINCT CustomerID) AS unique_customers, COUNT(DISTINCT Mac) AS unique_devices
FROM r"""

DEVICES_PER_CUSTOMER = f"""WITH t AS (SELECT COUNT(DISTINCT Mac) AS unique_devices, COUNT(DISTINCT CustomerID) AS unique_customers
           FROM key_requests)
SELECT unique_devices, unique_customers,
       {rnd('unique_devices::DOUBLE / NULLIF(unique_customers, 0)', 2)} AS devices_per_customer
FROM t"""

NULL_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"COUNT(*) AS total_rows FROM {t}"
    for t in TABLES
    for c in COLUMNS[t]
)

_DAYS = {
    "service_subscriptions": "Date",
    "key_requests": REQUEST_DAY,
    "view_log_a": "(Date AT TIME ZONE 'UTC')::DATE",
    "view_log_b": "(Date AT TIME ZONE 'UTC')::DATE",
}

DATE_RANGE_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tbl, MIN(d) AS earliest, MAX(d) AS latest,
       COUNT(*) FILTER (WHERE d < DATE '2020-04-03') AS rows_before,
       COUNT(*) FILTER (WHERE d BETWEEN DATE '2020-04-03' AND DATE '2020-06-01') AS rows_in_window,
       COUNT(*) FILTER (WHERE d > DATE '2020-06-01') AS rows_after,
       COUNT(*) FILTER (WHERE d IS NULL) AS rows_undated
FROM (SELECT {day} AS d FROM {t})"""
    for t, day in _DAYS.items()
)

BAD_REQUEST_DATES = f"SELECT CustomerID, Date, Mac FROM key_requests WHERE {REQUEST_DAY} IS NULL"

UNKNOWN_TITLE_VIEWS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, d AS date, unknown_plays, plays, unknown_customers FROM (
  SELECT (v.Date AT TIME ZONE 'UTC')::DATE AS d,
         COUNT(*) FILTER (WHERE c.id IS NULL) AS unknown_plays,
         COUNT(*) AS plays,
         COUNT(DISTINCT v.CustomerID) FILTER (WHERE c.id IS NULL) AS unknown_customers
  FROM {t} v LEFT JOIN (SELECT DISTINCT id FROM title_catalog) c ON c.id = v.MovieID
  GROUP BY 1
) WHERE unknown_plays > 0"""
    for t in ("view_log_a", "view_log_b")
)

DUPLICATE_ROW_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tbl, (SELECT COUNT(*) FROM {t}) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
    for t in TABLES
)

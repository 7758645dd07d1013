"""DuckDB reference queries for the :mod:`navledger.plans.audits` jobs with default options."""

from navledger.plans.shared_sql import (
    CUTOFF,
    DATED_PRICES,
    DOCUMENT,
    FINITE_NAV,
    LANDED_FILES,
    LOADED_CODES,
    PRICES,
)

NAV_DATE_BOUNDS = f"""
SELECT scheme_code, min(nav_date) AS first_date, max(nav_date) AS last_date,
       min(recent) AS lookback_first_date, count(recent) AS lookback_rows,
       count(DISTINCT recent) AS lookback_days
FROM (SELECT *, if(nav_date >= {CUTOFF}, nav_date, NULL) AS recent FROM nav_history)
WHERE scheme_code IS NOT NULL GROUP BY 1
"""

NAV_GAPS = f"""
WITH {PRICES}
SELECT scheme_code, nav_date - gap_days AS date_before, nav_date AS date_after, gap_days,
       len(list_filter(range(1, gap_days), lambda n: isodow(nav_date - n::INT) <= 5))::INT
           AS missing_weekdays
FROM steps WHERE gap_days > 14
"""

STALE_SCHEMES = f"""
WITH {PRICES}, last_rows AS (
    SELECT * FROM usable WHERE nav_date <= DATE '2024-12-31'
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY scheme_code)
)
SELECT scheme_code, max(nav_date) AS last_date, (DATE '2024-12-31' - last_date)::INT AS days_stale,
       count(DISTINCT load_date) FILTER (is_live) AS live_loads
FROM schemes LEFT JOIN last_rows USING (scheme_code) WHERE scheme_code IS NOT NULL
GROUP BY 1 HAVING last_date IS NULL OR days_stale > 7
"""

SCHEME_SURVIVAL = f"""
WITH {PRICES}, lives AS (
    SELECT year(min(nav_date)) AS launch_year, year(max(nav_date)) AS final_year
    FROM usable WHERE nav_date <= DATE '2024-12-31' GROUP BY scheme_code
)
SELECT launch_year::INT AS launch_year, nav_year::INT AS nav_year, count(*) AS launched,
       count(*) FILTER (final_year >= nav_year) AS surviving, surviving / launched AS survival_share
FROM (SELECT *, unnest(range(launch_year, 2025)) AS nav_year FROM lives) GROUP BY 1, 2
"""

RECONCILE_TABLES = f"""
WITH {LOADED_CODES}, codes AS (
    SELECT scheme_code FROM schemes UNION SELECT scheme_code FROM scheme_metadata
    UNION SELECT scheme_code FROM historical_data_status UNION SELECT scheme_code FROM nav_history
)
SELECT scheme_code,
       EXISTS (FROM schemes WHERE scheme_code = c.scheme_code) AS is_listed,
       EXISTS (FROM scheme_metadata WHERE scheme_code = c.scheme_code) AS has_metadata,
       scheme_code IN (FROM loaded_codes) AS has_status,
       coalesce(history, 0) AS history_rows, coalesce(live, 0) AS live_rows,
       scheme_code IN (FROM loaded_codes INTERSECT SELECT scheme_code FROM schemes)
           AND history_rows = 0 AS missed_backfill
FROM codes c LEFT JOIN (
    SELECT scheme_code, count(*) FILTER (NOT is_live) AS history, count(*) FILTER (is_live) AS live
    FROM nav_history GROUP BY 1) USING (scheme_code)
WHERE scheme_code IS NOT NULL
"""

NAV_RESTATEMENTS = f"""
WITH {DATED_PRICES}
SELECT scheme_code, nav_date, count(DISTINCT nav) AS versions, min(load_date) AS first_load,
       max(load_date) AS last_load, first(nav ORDER BY load_date, nav DESC) AS first_nav,
       first(nav ORDER BY load_date DESC, nav DESC) AS current_nav, min(nav) AS min_nav,
       max(nav) AS max_nav
FROM dated WHERE nav IS NOT NULL GROUP BY 1, 2 HAVING versions > 1
"""

NAV_JUMPS = f"""
WITH {PRICES}
SELECT scheme_code, nav_date, previous_nav, nav, next_nav,
       next_nav IS NOT NULL
           AND greatest(next_nav, previous_nav) <= 2 * least(next_nav, previous_nav) AS reverts
FROM steps WHERE greatest(nav, previous_nav) > 2 * least(nav, previous_nav)
"""

HISTORY_RELOAD_DIFF = f"""
WITH {LANDED_FILES}, reloads AS (
    SELECT scheme_code, file_id FROM newest_per_slot WHERE NOT is_live
), fresh AS (
    SELECT scheme_code, nav_date, max(nav) AS nav FROM reloads JOIN file_points USING (file_id)
    WHERE nav_date IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT scheme_code, nav_date, max({FINITE_NAV}) AS nav FROM nav_history
    WHERE NOT is_live AND nav_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT scheme_code,
           CASE WHEN k.nav_date IS NULL THEN 'added' WHEN f.nav_date IS NULL THEN 'removed'
                WHEN f.nav IS DISTINCT FROM k.nav THEN 'changed' ELSE 'same' END AS kind
    FROM fresh f FULL JOIN kept k USING (scheme_code, nav_date)
)
SELECT scheme_code, file_id, count(*) FILTER (kind = 'added') AS days_added,
       count(*) FILTER (kind = 'removed') AS days_removed,
       count(*) FILTER (kind = 'changed') AS days_changed,
       count(*) FILTER (kind = 'same') AS days_same
FROM reloads LEFT JOIN days USING (scheme_code) GROUP BY ALL
"""

METADATA_DRIFT = f"""
WITH {LANDED_FILES}, newest_live AS (
    SELECT scheme_code, doc FROM valid_files WHERE is_live
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY landed_at DESC, file_id DESC) = 1
), fields AS (
    FROM scheme_metadata UNPIVOT INCLUDE NULLS (
        stored_value FOR field_name IN (fund_house, scheme_type, scheme_category, scheme_name))
)
SELECT scheme_code, field_name, stored_value, doc ->> ('$.meta.' || field_name) AS live_value
FROM fields JOIN newest_live USING (scheme_code)
WHERE live_value IS NOT NULL AND live_value IS DISTINCT FROM stored_value
"""

PAYLOAD_KEY_CENSUS = f"""
WITH documents AS (
    SELECT file_id, landed_at::DATE AS day, {DOCUMENT} AS doc FROM landed_files
    WHERE ends_with(file_name, '.json') AND json_type(doc) = 'OBJECT'
), seen AS (
    SELECT file_id, day, 'top' AS place, unnest(json_keys(doc)) AS key_name FROM documents
    UNION SELECT file_id, day, 'meta', unnest(json_keys(doc, '$.meta')) FROM documents
    UNION SELECT file_id, day, 'data', unnest(flatten(json_keys(doc, '$.data[*]'))) FROM documents
)
SELECT place, key_name, count(*) AS file_count, min(day) AS first_seen, max(day) AS last_seen
FROM seen GROUP BY ALL
"""

FAILING_FETCH_STREAKS = """
WITH failing AS (
    SELECT url_path, requested_at::DATE AS day, count(*) AS attempts,
           last(http_status ORDER BY requested_at, response_id) AS last_status
    FROM nav_responses GROUP BY 1, 2
    HAVING count(*) FILTER (http_status = 200 AND json_valid(body)) = 0
), streaks AS (
    SELECT *, day - row_number() OVER (PARTITION BY url_path ORDER BY day)::INT AS streak
    FROM failing
)
SELECT url_path, min(day) AS first_day, max(day) AS last_day, sum(attempts)::BIGINT AS attempts,
       last(last_status ORDER BY day) AS last_status
FROM streaks GROUP BY url_path, streak HAVING count(*) >= 2
"""

"""DuckDB SQL equivalents of :mod:`navledger.plans.loading` with default options."""

from navledger.plans.shared_sql import (
    CUTOFF,
    DATED_PRICES,
    FINITE_NAV,
    LANDED_FILES,
    POINT_COUNT,
)

INGEST_PAYLOADS = f"""
WITH {LANDED_FILES}
SELECT scheme_code, nav_date, nav, is_live, run_date
FROM newest_per_slot JOIN file_points USING (file_id)
"""

RESUME_INTERRUPTED_INGEST = f"""
WITH {LANDED_FILES}, counted AS (
    SELECT scheme_code, is_live,
           if(file_id IN (SELECT file_id FROM newest_per_name), {POINT_COUNT}, 0) AS points
    FROM valid_files
)
SELECT scheme_code, sum(if(is_live, 0, points))::BIGINT AS history_rows,
       sum(if(is_live, points, 0))::BIGINT AS live_rows,
       bool_or(NOT is_live)::BIGINT AS metadata_rows, count(*) AS status_rows
FROM counted GROUP BY 1
"""

VALIDATE_LANDED_FILES = f"""
WITH {LANDED_FILES}, counts AS (
    SELECT file_id, count(*) AS points, count(*) - count(nav) AS null_prices
    FROM file_points GROUP BY 1
)
SELECT file_id, file_name, verdict, if(verdict = 'valid', is_live, NULL) AS is_live, points,
       null_prices
FROM checked LEFT JOIN counts USING (file_id)
"""

REPLACE_NAV_HISTORY = f"""
WITH {LANDED_FILES}, reloads AS (FROM newest_per_slot WHERE NOT is_live)
SELECT scheme_code, nav_date, {FINITE_NAV} AS nav, is_live, load_date FROM nav_history h
WHERE is_live OR NOT EXISTS (FROM reloads r WHERE r.scheme_code = h.scheme_code)
UNION ALL
SELECT scheme_code, nav_date, nav, false, landed_at::DATE
FROM reloads JOIN file_points USING (file_id)
"""

APPEND_LIVE_PRICES = f"""
WITH {LANDED_FILES}, loads AS (FROM newest_per_slot WHERE is_live)
SELECT scheme_code, nav_date, {FINITE_NAV} AS nav, load_date FROM nav_history h
WHERE is_live AND NOT EXISTS (
    FROM loads l WHERE l.scheme_code = h.scheme_code AND l.run_date = h.load_date)
UNION ALL
SELECT scheme_code, nav_date, nav, run_date FROM loads JOIN file_points USING (file_id)
"""

UPSERT_SCHEME_METADATA = f"""
WITH {LANDED_FILES}, incoming AS (
    SELECT scheme_code, doc ->> '$.meta.fund_house' AS fund_house,
           doc ->> '$.meta.scheme_type' AS scheme_type,
           doc ->> '$.meta.scheme_category' AS scheme_category,
           doc ->> '$.meta.scheme_name' AS scheme_name
    FROM newest_per_slot WHERE NOT is_live
), changed AS (FROM incoming EXCEPT FROM scheme_metadata)
SELECT *, if(scheme_code IN (SELECT scheme_code FROM scheme_metadata), 'updated', 'inserted')
    AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM scheme_metadata ANTI JOIN changed USING (scheme_code)
"""

APPEND_CRAWL_STATUS = f"""
WITH {LANDED_FILES}
SELECT scheme_code, crawled_historical_data, count(*) AS row_count
FROM (FROM historical_data_status UNION ALL SELECT scheme_code, true FROM valid_files) GROUP BY ALL
"""

WRITE_PARTITIONED_STATUS = (
    "SELECT scheme_code, crawled_historical_data FROM historical_data_status"
)

COMPACT_NAV_HISTORY = f"WITH {DATED_PRICES} SELECT * FROM winners"

_LOADED_STORE = f"""{LANDED_FILES},
stored_prices AS (
    SELECT scheme_code, nav_date, {FINITE_NAV} AS nav, is_live FROM nav_history h
    WHERE NOT EXISTS (
        FROM newest_per_slot n WHERE n.scheme_code = h.scheme_code
            AND n.run_date IS NOT DISTINCT FROM if(h.is_live, h.load_date, NULL))
    UNION ALL
    SELECT scheme_code, nav_date, nav, is_live FROM newest_per_slot JOIN file_points USING (file_id)
), new_metadata AS (
    SELECT scheme_code, doc ->> '$.meta.fund_house' AS fund_house,
           doc ->> '$.meta.scheme_name' AS scheme_name
    FROM newest_per_slot WHERE NOT is_live
), stored_metadata AS (
    FROM new_metadata UNION ALL SELECT scheme_code, fund_house, scheme_name
    FROM scheme_metadata ANTI JOIN new_metadata USING (scheme_code)
), stored_status AS (
    SELECT scheme_code FROM historical_data_status UNION ALL SELECT scheme_code FROM valid_files
)"""

LOAD_AND_COMPACT = f"""
WITH {_LOADED_STORE}
SELECT scheme_code, count(*) FILTER (NOT is_live) AS history_rows,
       count(*) FILTER (is_live) AS live_rows, count(is_status) AS status_rows,
       max(nav_date) AS last_date, sum(nav) FILTER (nav > 0) AS nav_sum,
       max(scheme_name) AS scheme_name
FROM (FROM stored_prices UNION ALL BY NAME FROM stored_metadata
      UNION ALL BY NAME SELECT scheme_code, true AS is_status FROM stored_status)
GROUP BY 1
"""

QUERY_LOADED_STORE = f"""
WITH {_LOADED_STORE}, days AS (
    SELECT scheme_code, nav_date, max(nav) AS nav, count(*) AS copies FROM stored_prices
    WHERE nav_date >= {CUTOFF} AND scheme_code IN (SELECT scheme_code FROM schemes) GROUP BY ALL
), lookback AS (
    SELECT scheme_code, sum(copies)::BIGINT AS lookback_rows,
           first(nav ORDER BY nav_date) AS start_nav, last(nav ORDER BY nav_date) AS latest_nav
    FROM days GROUP BY 1
)
SELECT scheme_code, fund_house, lookback_rows,
       (SELECT count(*) FROM stored_status s WHERE s.scheme_code = l.scheme_code) AS status_rows,
       start_nav, latest_nav,
       (latest_nav - start_nav) / nullif(start_nav, 0) * 100 AS return_percentage
FROM lookback l LEFT JOIN stored_metadata USING (scheme_code)
"""

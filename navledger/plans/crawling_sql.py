"""DuckDB SQL equivalents of :mod:`navledger.plans.crawling` with default options."""

from navledger.plans.shared_sql import (
    DOCUMENT,
    SUCCESSFUL_REPLIES,
    HAS_BAD_DATE,
    LIST_ENTRIES,
    LOADED_CODES,
    POINT_COUNT,
    POINT_DATE,
    POINT_NAV,
    PRICES,
    QUEUED_TASKS,
    STATED_CODE,
)

_TASKS = f"""{LOADED_CODES},
tasks AS (
    SELECT DISTINCT scheme_code, scheme_code NOT IN (FROM loaded_codes) AS crawl_historical
    FROM schemes WHERE scheme_code IS NOT NULL
)"""

PLAN_CRAWL = f"""
WITH {_TASKS}
SELECT scheme_code, DATE '2025-01-06' AS run_date, crawl_historical,
       json_object('scheme_code', scheme_code::VARCHAR,
                   'crawl_historical', crawl_historical)::VARCHAR AS message
FROM tasks
"""

LIMIT_CRAWL_TASKS = f"""
WITH {_TASKS} SELECT * FROM tasks ORDER BY crawl_historical DESC, scheme_code LIMIT 50
"""

PLAN_REPAIR_CRAWL = f"""
WITH {_TASKS}, {PRICES}, holes AS (
    SELECT scheme_code, count(*) FILTER (isodow(nav_date - back::INT) <= 5) AS missing_weekdays
    FROM (SELECT *, unnest(range(1, gap_days)) AS back FROM steps WHERE gap_days > 14) GROUP BY 1
), histories AS (
    SELECT DISTINCT scheme_code, true AS has_history FROM nav_history WHERE NOT is_live
)
SELECT scheme_code, if(has_history, 'holes', 'no_history') AS reason, missing_weekdays,
       '{{"scheme_code":"' || scheme_code || '","crawl_historical":true}}' AS message
FROM tasks LEFT JOIN holes USING (scheme_code) LEFT JOIN histories USING (scheme_code)
WHERE NOT crawl_historical AND (has_history IS NULL OR missing_weekdays IS NOT NULL)
"""

DECODE_CRAWL_TASKS = f"""
WITH {QUEUED_TASKS} SELECT message_id, scheme_code, fetch_date, url_path, file_name FROM queued
"""

CRAWL_AND_LAND = f"""
WITH {QUEUED_TASKS}, {SUCCESSFUL_REPLIES}
SELECT message_id, scheme_code, url_path, file_name,
       CASE WHEN scheme_code IS NULL THEN 'bad_task'
            WHEN response_id IS NULL THEN 'failed' ELSE 'landed' END AS outcome,
       response_id
FROM queued LEFT JOIN good_replies USING (url_path, fetch_date)
"""

CRAWL_LIVE_SERVICE = CRAWL_AND_LAND

CRAWL_PLANNED_TASKS = f"""
WITH {LIST_ENTRIES}, {LOADED_CODES}, {SUCCESSFUL_REPLIES}, paths AS (
    SELECT scheme_code, count(DISTINCT fetch_date) AS task_count, min(fetch_date) AS first_planned,
           scheme_code IN (FROM loaded_codes) AS is_live
    FROM entries WHERE scheme_code IS NOT NULL AND fetch_date <= DATE '2025-01-06' GROUP BY 1
)
SELECT url_path, scheme_code, task_count, first_planned,
       scheme_code || if(is_live, '_2025-01-06.live', '') || '.json' AS file_name,
       if(response_id IS NULL, 'failed', 'landed') AS outcome, response_id
FROM (SELECT *, '/mf/' || scheme_code || if(is_live, '/latest', '') AS url_path FROM paths)
LEFT JOIN (FROM good_replies WHERE fetch_date = DATE '2025-01-06') USING (url_path)
"""

REPAIR_NAV_HISTORY = f"""
WITH {_TASKS}, {PRICES}, reasons AS (
    SELECT scheme_code, CASE
        WHEN NOT EXISTS (FROM nav_history h WHERE h.scheme_code = t.scheme_code AND NOT is_live)
            THEN 'missing'
        WHEN scheme_code IN (SELECT scheme_code FROM steps WHERE gap_days > 14) THEN 'gap'
        WHEN scheme_code IN (
            SELECT scheme_code FROM (FROM nav_history EXCEPT FROM usable) WHERE NOT is_live)
            THEN 'bad_row' END AS reason
    FROM tasks t WHERE NOT crawl_historical
), newest AS (
    SELECT url_path, {DOCUMENT} AS doc FROM nav_responses
    WHERE http_status = 200 AND json_valid(body) QUALIFY row_number() OVER (
        PARTITION BY url_path ORDER BY requested_at DESC, response_id DESC) = 1
), repairs AS MATERIALIZED (
    SELECT scheme_code, reason, doc, CASE WHEN url_path IS NULL THEN 'failed'
        WHEN {STATED_CODE} = scheme_code AND {POINT_COUNT} > 0 AND NOT {HAS_BAD_DATE} THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM reasons LEFT JOIN newest ON url_path = '/mf/' || scheme_code WHERE reason IS NOT NULL
), old_days AS (
    SELECT DISTINCT scheme_code, nav_date FROM usable
), new_days AS (
    SELECT scheme_code, nav_date FROM usable JOIN repairs USING (scheme_code)
    WHERE is_live OR outcome <> 'loaded'
    UNION SELECT scheme_code, {POINT_DATE} AS nav_date
    FROM (SELECT scheme_code, unnest(json_extract(doc, '$.data[*]')) AS point
          FROM repairs WHERE outcome = 'loaded')
    WHERE nav_date IS NOT NULL AND {POINT_NAV} > 0
), gained AS (FROM new_days EXCEPT FROM old_days)
SELECT scheme_code, reason, outcome,
       (SELECT count(*) FROM old_days d WHERE d.scheme_code = r.scheme_code) AS days_before,
       (SELECT count(*) FROM new_days d WHERE d.scheme_code = r.scheme_code) AS days_after,
       (SELECT count(*) FROM gained d WHERE d.scheme_code = r.scheme_code) AS days_gained
FROM repairs r
"""

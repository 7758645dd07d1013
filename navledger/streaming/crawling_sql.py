"""DuckDB SQL queries for the final results of :mod:`navledger.streaming.crawling`."""

from navledger.plans.shared_sql import (
    SUCCESSFUL_REPLIES,
    LIST_ENTRIES,
    LOADED_CODES,
    QUEUED_TASKS,
)

STREAM_CRAWL_TASKS = f"""
WITH {QUEUED_TASKS}, {SUCCESSFUL_REPLIES}
SELECT file_name, scheme_code, arg_max(fetch_date, sent_at) AS fetch_date,
       arg_max(response_id, sent_at) AS response_id, count(*) AS task_count
FROM queued JOIN good_replies USING (url_path, fetch_date) GROUP BY 1, 2
"""

STREAM_PLAN_ON_NEW_LIST = f"""
WITH {LIST_ENTRIES}, {LOADED_CODES}
SELECT DISTINCT fetch_date AS run_date, scheme_code,
       scheme_code NOT IN (FROM loaded_codes) AS crawl_historical
FROM entries WHERE scheme_code IS NOT NULL
"""

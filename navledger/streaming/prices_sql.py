"""DuckDB SQL queries for the final results of :mod:`navledger.streaming.prices`."""

from navledger.plans.shared_sql import (
    DOCUMENT,
    LANDED_FILES,
    POINT_DATE,
    POINT_NAV,
    SCHEME_RETURNS,
    STATED_CODE,
    code,
)

_PATH_CODE = code("regexp_extract(url_path, '^/mf/([0-9]+)(/latest)?$', 1)")

STREAM_INGEST_AND_ARCHIVE = f"""
WITH {LANDED_FILES}
SELECT scheme_code, nav_date, nav, is_live, run_date
FROM newest_per_name JOIN file_points USING (file_id)
"""

STREAM_UPSERT_PRICES = f"""
WITH replies AS (
    SELECT *, {DOCUMENT} AS doc, {_PATH_CODE} AS scheme_code
    FROM nav_responses WHERE http_status = 200
), points AS (
    SELECT scheme_code, requested_at, response_id, unnest(json_extract(doc, '$.data[*]')) AS point
    FROM replies WHERE {STATED_CODE} = scheme_code
)
SELECT scheme_code, {POINT_DATE} AS nav_date, {POINT_NAV} AS nav, response_id FROM points
WHERE nav_date IS NOT NULL AND nav > 0
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date ORDER BY requested_at DESC, response_id DESC, nav DESC) = 1
"""

STREAM_SCHEME_RETURNS = f"WITH {SCHEME_RETURNS} SELECT * FROM scheme_returns"

"""DuckDB SQL equivalents of :mod:`navledger.plans.pricing` with default options."""

from navledger.plans.shared_sql import DOCUMENT, POINT_DATE, POINT_NAV, code

_FRAME = f"""
histories AS (
    SELECT *, {DOCUMENT} AS doc, {code("url_path[5:]")} AS scheme_code,
           coalesce(http_status = 200 AND json_type(doc, '$.data') = 'ARRAY', false) AS is_usable
    FROM nav_responses WHERE regexp_full_match(url_path, '/mf/[0-9]{{1,18}}')
), latest AS (
    SELECT scheme_code, json_extract(doc, '$.data[*]') AS points,
           doc ->> '$.meta.fund_house' AS fund_house, doc ->> '$.meta.scheme_type' AS scheme_type,
           doc ->> '$.meta.scheme_category' AS scheme_category,
           doc ->> '$.meta.scheme_name' AS scheme_name
    FROM histories WHERE is_usable QUALIFY row_number() OVER (
        PARTITION BY scheme_code ORDER BY requested_at DESC, response_id DESC) = 1
), frame AS (
    SELECT {POINT_DATE} AS nav_date, {POINT_NAV} AS nav, * EXCLUDE point
    FROM (SELECT * EXCLUDE points, unnest(points) AS point,
                 unnest(range(len(points)))::INT AS point_index
          FROM latest)
)"""

FAILED_HISTORY_REQUESTS = f"""
WITH {_FRAME}
SELECT response_id, scheme_code, http_status,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_' || http_status
            WHEN doc IS NULL THEN 'bad_json'
            WHEN is_usable THEN 'empty_data' ELSE 'no_data' END AS reason
FROM histories WHERE NOT is_usable OR json_array_length(doc, '$.data') = 0
"""

BUILD_PRICING_FRAME = f"WITH {_FRAME} SELECT * EXCLUDE point_index FROM frame"

PRICING_COLUMN_COUNTS = f"""
WITH {_FRAME}
SELECT count(nav_date) AS nav_date_count, count(nav) AS nav_count,
       count(scheme_code) AS scheme_code_count, count(fund_house) AS fund_house_count,
       count(scheme_type) AS scheme_type_count, count(scheme_category) AS scheme_category_count,
       count(scheme_name) AS scheme_name_count
FROM frame
"""

PRICING_FOR_YEAR = f"{BUILD_PRICING_FRAME} WHERE year(nav_date) = 2009"

PREVIEW_PRICING = (
    f"WITH {_FRAME} SELECT * FROM frame ORDER BY scheme_code, point_index LIMIT 5"
)

"""DuckDB SQL equivalents of :mod:`navledger.plans.daily` with default options."""

from navledger.plans.shared_sql import (
    SUCCESSFUL_REPLIES,
    HAS_BAD_DATE,
    LIST_ENTRIES,
    LOADED_CODES,
    POINT_COUNT,
    POINT_DATE,
    STATED_CODE,
)

_OUTCOMES = f"""
outcomes AS (
    SELECT t.*, doc,
           CASE WHEN response_id IS NULL THEN 'failed'
                WHEN {STATED_CODE} = scheme_code AND {POINT_COUNT} > 0 AND NOT {HAS_BAD_DATE}
                THEN 'loaded' ELSE 'rejected' END AS outcome
    FROM tasks t LEFT JOIN good_replies r ON r.fetch_date = t.run_date
        AND r.url_path = '/mf/' || scheme_code || if(crawl_historical, '', '/latest')
)"""

DAILY_REFRESH = f"""
WITH {LIST_ENTRIES}, {LOADED_CODES}, {SUCCESSFUL_REPLIES}, fetched AS (
    SELECT scheme_code FROM entries WHERE fetch_date = DATE '2025-01-06'
), tasks AS (
    SELECT DISTINCT scheme_code, DATE '2025-01-06' AS run_date,
           scheme_code NOT IN (FROM loaded_codes) AS crawl_historical
    FROM (FROM fetched UNION ALL SELECT scheme_code FROM schemes WHERE NOT EXISTS (FROM fetched))
    WHERE scheme_code IS NOT NULL
), {_OUTCOMES}, afterwards AS (
    SELECT scheme_code, nav_date FROM nav_history h WHERE NOT EXISTS (
        FROM outcomes o WHERE o.scheme_code = h.scheme_code AND outcome = 'loaded'
            AND if(crawl_historical, NOT is_live, is_live AND load_date = run_date))
    UNION ALL
    SELECT scheme_code, {POINT_DATE}
    FROM (SELECT scheme_code, unnest(json_extract(doc, '$.data[*]')) AS point
          FROM outcomes WHERE outcome = 'loaded')
)
SELECT o.scheme_code, crawl_historical, outcome, count(a.scheme_code) AS stored_rows,
       max(nav_date) AS last_date
FROM outcomes o LEFT JOIN afterwards a ON a.scheme_code = o.scheme_code GROUP BY ALL
"""

BACKFILL_THEN_INCREMENTAL = f"""
WITH {LOADED_CODES}, {SUCCESSFUL_REPLIES}, scheme_days AS (
    SELECT scheme_code,
           unnest((SELECT list(DISTINCT requested_at::DATE) FROM nav_responses)) AS run_date
    FROM (SELECT DISTINCT scheme_code FROM schemes WHERE scheme_code IS NOT NULL)
), tasks AS (
    SELECT *, unnest([true, false]) AS crawl_historical FROM scheme_days
), {_OUTCOMES}, backfills AS (
    SELECT scheme_code, min(run_date) AS backfilled_on FROM outcomes
    WHERE crawl_historical AND outcome = 'loaded' GROUP BY 1
)
SELECT scheme_code, run_date, crawl_historical, outcome,
       if(outcome = 'loaded', {POINT_COUNT}, 0) AS points
FROM outcomes LEFT JOIN backfills USING (scheme_code)
WHERE crawl_historical = (
    scheme_code NOT IN (FROM loaded_codes) AND coalesce(run_date <= backfilled_on, true))
"""

"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries favor simplicity over scalability so that they serve as an independent check on the
Spark plans.
"""

CUTOFF = "DATE '2024-12-31' - 1825"


def code(expr: str) -> str:
    """Return SQL that parses ``expr`` as a scheme code."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN ({expr})::BIGINT END"


def parse_day_first_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a ``d-M-yyyy`` date."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"
    )


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a ``yyyy-MM-dd`` date."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_cast({expr} AS DATE) END"
    )


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite decimal number."""
    number = f"try_cast({expr} AS DOUBLE)"
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"if(regexp_full_match({expr}, {pattern}) AND isfinite({number}), {number}, NULL)"


DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END"
FINITE_NAV = "CASE WHEN isfinite(nav) THEN nav END"
POINT_DATE = parse_day_first_date_sql("(point ->> '$.date')")
POINT_NAV = parse_price_sql("(point ->> '$.nav')")
STATED_CODE = code("(doc ->> '$.meta.scheme_code')")
POINT_COUNT = "coalesce(json_array_length(doc, '$.data'), 0)::BIGINT"
HAS_BAD_DATE = f"""len(list_filter(
    json_extract(doc, '$.data[*]'),
    lambda point: (point ->> '$.date') IS NOT NULL AND {POINT_DATE} IS NULL)) > 0"""

DATED_PRICES = f"""
dated AS (
    SELECT scheme_code, nav_date, {FINITE_NAV} AS nav, load_date
    FROM nav_history WHERE scheme_code IS NOT NULL AND nav_date IS NOT NULL
), winners AS (
    SELECT *, count(*) OVER (PARTITION BY scheme_code, nav_date) AS copies FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY scheme_code, nav_date ORDER BY load_date DESC, nav DESC NULLS LAST) = 1
)"""

SCHEME_RETURNS = f"""{DATED_PRICES},
starts AS (
    SELECT * FROM winners w WHERE nav_date = (
        SELECT min(nav_date) FROM winners
        WHERE scheme_code = w.scheme_code AND nav_date >= {CUTOFF})
), ends AS (
    SELECT * FROM winners QUALIFY nav_date = max(nav_date) OVER (PARTITION BY scheme_code)
), scheme_returns AS (
    SELECT scheme_code, s.nav_date AS start_date, s.nav AS start_nav, e.nav_date AS latest_date,
           e.nav AS latest_nav, (e.nav - s.nav) / nullif(s.nav, 0) * 100 AS return_percentage
    FROM ends e LEFT JOIN starts s USING (scheme_code)
), listed_returns AS (
    SELECT * FROM (SELECT scheme_code, max(scheme_name) AS scheme_name FROM schemes GROUP BY 1)
    JOIN scheme_returns USING (scheme_code) WHERE start_date IS NOT NULL
)"""

PRICES = """
usable AS (
    SELECT * FROM nav_history
    WHERE scheme_code IS NOT NULL AND nav_date IS NOT NULL AND isfinite(nav) AND nav > 0
), prices AS (
    SELECT scheme_code, nav_date, nav FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY scheme_code, nav_date ORDER BY load_date DESC, nav DESC) = 1
), steps AS (
    SELECT *, lag(nav) OVER w AS previous_nav, lead(nav) OVER w AS next_nav,
           (nav_date - lag(nav_date) OVER w)::INT AS gap_days
    FROM prices WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date)
), day_returns AS (
    SELECT scheme_code, nav_date, nav / previous_nav - 1 AS r FROM steps WHERE gap_days <= 5
)"""

LANDED_FILES = rf"""
named AS (
    SELECT *, {DOCUMENT} AS doc, file_name LIKE '%.live.json' AS is_live,
           regexp_extract(file_name, '^([0-9]+)(?:_([0-9-]+)\.live)?\.json$',
                          ['code', 'day']) AS part
    FROM landed_files
), checked AS (
    SELECT *, {code("part.code")} AS scheme_code, {parse_iso_date_sql("part.day")} AS run_date,
           CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
                WHEN scheme_code IS NULL OR (is_live AND run_date IS NULL) THEN 'bad_name'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN {STATED_CODE} IS DISTINCT FROM scheme_code THEN 'bad_code'
                WHEN {POINT_COUNT} = 0 THEN 'no_data'
                WHEN {HAS_BAD_DATE} THEN 'bad_date'
                ELSE 'valid' END AS verdict
    FROM named
), valid_files AS (
    SELECT * FROM checked WHERE verdict = 'valid'
), newest_per_name AS (
    SELECT * FROM valid_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
), newest_per_slot AS (
    SELECT * FROM valid_files QUALIFY row_number() OVER (
        PARTITION BY scheme_code, run_date ORDER BY landed_at DESC, file_id DESC) = 1
), file_points AS (
    SELECT file_id, {POINT_DATE} AS nav_date, {POINT_NAV} AS nav
    FROM (SELECT file_id, unnest(json_extract(doc, '$.data[*]')) AS point FROM valid_files)
)"""

LIST_ENTRIES = f"""
pages AS (
    SELECT *, {DOCUMENT} AS doc FROM list_responses
), good_lists AS (
    SELECT fetch_date FROM pages GROUP BY 1
    HAVING bool_and(coalesce(http_status = 200 AND json_array_length(doc) > 0, false))
), entries AS (
    SELECT fetch_date, response_id, place, {code("(entry ->> '$.schemeCode')")} AS scheme_code,
           entry ->> '$.schemeName' AS scheme_name
    FROM (SELECT fetch_date, response_id, unnest(json_extract(doc, '$[*]')) AS entry,
                 unnest(range(json_array_length(doc)::BIGINT)) AS place
          FROM pages JOIN good_lists USING (fetch_date))
)"""

LOADED_CODES = """
loaded_codes AS (
    SELECT DISTINCT scheme_code FROM historical_data_status
    WHERE scheme_code IS NOT NULL AND crawled_historical_data IS NOT NULL
)"""

SUCCESSFUL_REPLIES = f"""
good_replies AS (
    SELECT url_path, requested_at::DATE AS fetch_date, response_id, {DOCUMENT} AS doc
    FROM nav_responses WHERE http_status = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY url_path, requested_at::DATE ORDER BY response_id) = 1
)"""

QUEUED_TASKS = f"""
queued AS (
    SELECT message_id, sent_at, sent_at::DATE AS fetch_date,
           {code("(doc ->> '$.scheme_code')")} AS scheme_code,
           coalesce(json_extract(doc, '$.crawl_historical')::VARCHAR = 'true', false)
               AS wants_history,
           '/mf/' || scheme_code || if(wants_history, '', '/latest') AS url_path,
           scheme_code || if(wants_history, '', '_' || fetch_date || '.live') || '.json'
               AS file_name
    FROM (SELECT DISTINCT message_id, sent_at, {DOCUMENT} AS doc FROM crawl_messages)
)"""

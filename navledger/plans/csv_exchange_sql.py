"""DuckDB SQL equivalents of :mod:`navledger.plans.csv_exchange` with default options."""

from navledger.plans.shared_sql import (
    FINITE_NAV,
    SCHEME_RETURNS,
    code,
    parse_iso_date_sql,
    parse_price_sql,
)

_RECORDS = rf"""
lines AS (
    SELECT file_path, split_part(file_path, '/', 1) AS folder, unnest(regexp_extract_all(
        regexp_replace(content, '^[^\n]*', ''), '("[^"]*"|[^"\r\n])+')) AS line
    FROM csv_files
), records AS (
    SELECT file_path, folder, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM lines
), nav_records AS (
    SELECT file_path, {code("f[1]")} AS scheme_code, {parse_iso_date_sql("f[2]")} AS nav_date,
           {parse_price_sql("f[3]")} AS nav
    FROM records WHERE folder = 'nav_history'
), metadata_records AS (
    SELECT file_path, f[1] AS fund_house, f[2] AS scheme_type, f[3] AS scheme_category,
           {code("f[4]")} AS scheme_code, f[5] AS scheme_name
    FROM records WHERE folder = 'scheme_metadata'
), scheme_records AS (
    SELECT file_path, {code("f[1]")} AS scheme_code, f[2] AS scheme_name
    FROM records WHERE folder = 'schemes'
), status_records AS (
    SELECT file_path, {code("f[1]")} AS scheme_code,
           CASE lower(f[2]) WHEN 'true' THEN true WHEN 'false' THEN false END
               AS crawled_historical_data
    FROM records WHERE folder = 'historical_data_status'
)"""


def _build_column_counts_sql(table_name: str, records_cte: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, column_name, row_count, non_null FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE file_path)) FROM {records_cte})
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE non_null)"""


REGISTER_TABLES = f"""
WITH {_RECORDS}
{_build_column_counts_sql("schemes", "scheme_records")} UNION ALL
{_build_column_counts_sql("historical_data_status", "status_records")} UNION ALL
{_build_column_counts_sql("nav_history", "nav_records")} UNION ALL
{_build_column_counts_sql("scheme_metadata", "metadata_records")}
"""

IMPORT_NAV_CSV = f"""
WITH {_RECORDS} SELECT *, ends_with(file_path, '.live.csv') AS is_live FROM nav_records
"""

IMPORT_METADATA_CSV = f"WITH {_RECORDS} SELECT * FROM metadata_records"

EXPORT_NAV_CSV = f"""
SELECT scheme_code, nav_date, {FINITE_NAV} AS nav,
       'nav_history_' || scheme_code || if(is_live, '_' || load_date || '.live', '') || '.csv'
           AS source_name
FROM nav_history
"""

EXPORT_METADATA_CSV = """
SELECT nullif(fund_house, '') AS fund_house, nullif(scheme_type, '') AS scheme_type,
       nullif(scheme_category, '') AS scheme_category, scheme_code,
       nullif(scheme_name, '') AS scheme_name,
       'scheme_metadata_' || scheme_code || '.csv' AS source_name
FROM scheme_metadata
"""

EXPORT_QUERY_RESULT = """
WITH mentions AS (
    SELECT scheme_code, nav_date, true AS is_price FROM nav_history
    UNION ALL BY NAME SELECT scheme_code FROM scheme_metadata
    UNION ALL BY NAME SELECT scheme_code FROM schemes WHERE scheme_code IS NOT NULL
)
SELECT nullif(fund_house, '') AS fund_house, count(DISTINCT scheme_code) AS scheme_count,
       count(is_price) AS price_rows, max(nav_date) AS last_date
FROM mentions LEFT JOIN scheme_metadata USING (scheme_code) GROUP BY 1
"""

EXPORT_SCHEME_RETURNS = f"""
WITH {SCHEME_RETURNS} SELECT * REPLACE (nullif(scheme_name, '') AS scheme_name) FROM listed_returns
"""

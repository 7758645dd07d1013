"""DuckDB SQL equivalents of :mod:`navledger.plans.lists` with default options."""

from navledger.plans.shared_sql import LIST_ENTRIES

_LISTINGS = f"""{LIST_ENTRIES},
lists AS (
    SELECT fetch_date, row_number() OVER w AS list_number, lead(fetch_date) OVER w AS next_date
    FROM good_lists WINDOW w AS (ORDER BY fetch_date)
), listings AS (
    SELECT lists.*, scheme_code, max(scheme_name) AS scheme_name
    FROM entries JOIN lists USING (fetch_date) WHERE scheme_code IS NOT NULL GROUP BY ALL
)"""

REFRESH_SCHEME_LIST = f"""
WITH {LIST_ENTRIES}
SELECT scheme_code, nullif(scheme_name, '') AS scheme_name FROM entries
WHERE fetch_date = (SELECT max(fetch_date) FROM good_lists)
UNION ALL
SELECT scheme_code, nullif(scheme_name, '') FROM schemes WHERE NOT EXISTS (FROM good_lists)
"""

SCHEMES_BY_POSITION = f"""
WITH {LIST_ENTRIES}
SELECT row_number() OVER (ORDER BY response_id, place) - 1 AS list_position,
       scheme_code, scheme_name
FROM entries WHERE fetch_date = (SELECT max(fetch_date) FROM good_lists)
QUALIFY list_position <= 9 OR list_position = 245
"""

SCHEME_LIST_CHANGES = f"""
WITH {_LISTINGS}
SELECT coalesce(n.fetch_date, o.next_date) AS fetch_date,
       coalesce(n.scheme_code, o.scheme_code) AS scheme_code,
       CASE WHEN o.scheme_code IS NULL THEN 'added'
            WHEN n.scheme_code IS NULL THEN 'removed' ELSE 'renamed' END AS change_kind,
       o.scheme_name AS old_name, n.scheme_name AS new_name
FROM (FROM listings WHERE next_date IS NOT NULL) o
FULL JOIN (FROM listings WHERE list_number > 1) n
    ON n.scheme_code = o.scheme_code AND n.fetch_date = o.next_date
WHERE o.scheme_code IS NULL OR n.scheme_code IS NULL OR o.scheme_name IS DISTINCT FROM n.scheme_name
"""

SCHEME_NAME_HISTORY = f"""
WITH {_LISTINGS}, runs AS (
    SELECT *, list_number - row_number() OVER (
        PARTITION BY scheme_code, scheme_name ORDER BY list_number) AS run
    FROM listings
)
SELECT scheme_code, min(fetch_date) AS valid_from, last(next_date ORDER BY fetch_date) AS valid_to,
       scheme_name
FROM runs GROUP BY scheme_code, scheme_name, run
"""

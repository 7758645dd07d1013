"""DuckDB SQL equivalents of :mod:`navledger.plans.comparisons` with default options."""

from navledger.plans.shared_sql import CUTOFF, PRICES, SCHEME_RETURNS

_CATEGORY_RETURNS = f"""{PRICES},
members AS (
    SELECT scheme_code, fund_house, scheme_category, nav_date, r
    FROM day_returns JOIN scheme_metadata USING (scheme_code) WHERE scheme_category IS NOT NULL
)"""

_SIBLING_PAIRS = f"""{_CATEGORY_RETURNS},
pairs AS MATERIALIZED (
    SELECT a.scheme_code AS code_a, b.scheme_code AS code_b, count(*) AS common_days,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM members a JOIN members b USING (fund_house, scheme_category, nav_date)
    WHERE a.scheme_code < b.scheme_code GROUP BY 1, 2 HAVING count(*) >= 100
)"""

FUND_HOUSE_RETURNS = f"""
WITH {SCHEME_RETURNS}
SELECT CASE grouping(fund_house, scheme_category) WHEN 0 THEN 'category' WHEN 1 THEN 'house'
            ELSE 'all' END AS grain,
       fund_house, scheme_category, count(*) AS scheme_count,
       count(*) FILTER (return_percentage < 0) AS losing_count,
       median(return_percentage) AS median_return, max(return_percentage) AS best_return,
       first(scheme_code ORDER BY return_percentage DESC, scheme_code) AS best_scheme_code
FROM scheme_returns JOIN scheme_metadata USING (scheme_code) WHERE return_percentage IS NOT NULL
GROUP BY ROLLUP (fund_house, scheme_category) HAVING count(*) > 0
"""

CATEGORY_INDEX = f"""
WITH {_CATEGORY_RETURNS}, days AS (
    SELECT scheme_category, nav_date, count(*) AS scheme_count, 1 + median(r) AS day_growth
    FROM members GROUP BY ALL
)
SELECT *,
       100 * product(day_growth) OVER (PARTITION BY scheme_category ORDER BY nav_date)
           AS index_level
FROM days
"""

BETA_TO_CATEGORY = f"""
WITH {_CATEGORY_RETURNS}, against AS (
    SELECT *, median(r) OVER (PARTITION BY scheme_category, nav_date) AS benchmark
    FROM members WHERE nav_date BETWEEN {CUTOFF} AND DATE '2024-12-31'
)
SELECT scheme_code, scheme_category, count(*) AS return_days,
       if(min(benchmark) < max(benchmark),
          covar_samp(r, benchmark) / var_samp(benchmark), NULL) AS beta,
       stddev_samp(r - benchmark) * sqrt(252) AS tracking_error
FROM against GROUP BY ALL HAVING count(*) >= 60
"""

QUARTILE_PERSISTENCE = f"""
WITH {PRICES}, closes AS (
    SELECT scheme_code, scheme_category, year(nav_date) AS nav_year, arg_max(nav, nav_date) AS nav
    FROM prices JOIN scheme_metadata USING (scheme_code) WHERE scheme_category IS NOT NULL
    GROUP BY ALL
), growths AS (
    SELECT y.scheme_code, y.scheme_category, y.nav_year, y.nav / b.nav AS growth
    FROM closes y JOIN closes b ON b.scheme_code = y.scheme_code AND b.nav_year = y.nav_year - 1
), quartiles AS (
    SELECT *, (4 * (row_number() OVER (peers ORDER BY growth DESC, scheme_code) - 1)
               // count(*) OVER peers + 1)::INT AS quartile
    FROM growths WINDOW peers AS (PARTITION BY scheme_category, nav_year)
)
SELECT a.scheme_category, a.quartile AS from_quartile, b.quartile AS to_quartile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.scheme_category, a.quartile) AS move_share
FROM quartiles a JOIN quartiles b ON b.scheme_code = a.scheme_code AND b.nav_year = a.nav_year + 1
GROUP BY 1, 2, 3
"""

DIRECT_REGULAR_GAP = f"""
WITH {PRICES}, plans AS (
    SELECT scheme_code, fund_house,
           list_transform(regexp_extract_all(scheme_name, '[A-Za-z0-9]+'), lambda w: lower(w))
               AS words,
           list_contains(words, 'direct') AS is_direct,
           list_contains(words, 'regular') AS is_regular,
           list_filter(words, lambda w: w NOT IN ('direct', 'regular')) AS stem
    FROM scheme_metadata
), pairs AS MATERIALIZED (
    SELECT d.scheme_code AS direct_code, r.scheme_code AS regular_code
    FROM plans d JOIN plans r USING (fund_house, stem)
    WHERE len(stem) > 0 AND d.is_direct AND NOT d.is_regular AND r.is_regular AND NOT r.is_direct
), direct_prices AS MATERIALIZED (
    SELECT pairs.*, nav_date, nav FROM pairs JOIN prices ON scheme_code = direct_code
)
SELECT direct_code, regular_code, min(d.nav_date) AS start_date, max(d.nav_date) AS end_date,
       arg_max(d.nav, d.nav_date) / arg_min(d.nav, d.nav_date) AS direct_growth,
       arg_max(r.nav, d.nav_date) / arg_min(r.nav, d.nav_date) AS regular_growth,
       direct_growth / regular_growth AS growth_ratio
FROM direct_prices d JOIN prices r ON r.scheme_code = regular_code AND r.nav_date = d.nav_date
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIBLING_CORRELATIONS = f"WITH {_SIBLING_PAIRS} SELECT * FROM pairs"

SIBLING_SCHEME_GROUPS = f"""
WITH RECURSIVE {_SIBLING_PAIRS}, links AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS source, unnest([code_b, code_a]) AS target
    FROM pairs WHERE correlation >= 0.95
), reached AS (
    SELECT scheme_code, scheme_code AS member FROM scheme_metadata
    UNION SELECT scheme_code, target FROM reached JOIN links ON source = member
)
SELECT scheme_code, min(member) AS group_code, count(*) AS group_size FROM reached GROUP BY 1
"""

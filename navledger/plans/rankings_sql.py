"""DuckDB SQL equivalents of the :mod:`navledger.plans.rankings` plans with default options."""

from navledger.plans.shared_sql import CUTOFF, DATED_PRICES, PRICES, SCHEME_RETURNS

_ENDPOINT_ROWS = f"""{DATED_PRICES},
start_rows AS (
    SELECT scheme_code, nav_date, nav AS start_nav FROM dated WHERE nav_date >= {CUTOFF}
    QUALIFY nav_date = min(nav_date) OVER (PARTITION BY scheme_code)
), latest_rows AS (
    SELECT scheme_code, nav_date, nav AS latest_nav FROM dated
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY scheme_code)
)"""

TOP_RETURNS = f"""
WITH {SCHEME_RETURNS}
SELECT scheme_code, scheme_name, return_percentage FROM listed_returns
ORDER BY return_percentage DESC NULLS LAST, scheme_code LIMIT 5
"""

TOP_RETURNS_KEEP_TIES = f"""
WITH {_ENDPOINT_ROWS}
SELECT scheme_code, scheme_name,
       (latest_nav - start_nav) / nullif(start_nav, 0) * 100 AS return_percentage
FROM start_rows JOIN latest_rows USING (scheme_code) JOIN schemes USING (scheme_code)
ORDER BY return_percentage DESC NULLS LAST, scheme_code, scheme_name NULLS LAST LIMIT 5
"""

TOP_RETURNS_ADJUSTED = f"""
WITH {PRICES}, moves AS (
    SELECT *, nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS ratio,
           round(log10(ratio)) AS nearest,
           if(ratio / pow(10, nearest) BETWEEN 0.8 AND 1.25, nearest, 0) AS places
    FROM prices WHERE nav_date BETWEEN {CUTOFF} AND DATE '2024-12-31'
)
SELECT scheme_code, scheme_name,
       (product(coalesce(ratio / pow(10, places), 1)) - 1) * 100 AS return_percentage,
       (product(coalesce(ratio, 1)) - 1) * 100 AS stored_percentage,
       count(*) FILTER (places <> 0) AS corrections
FROM moves JOIN (SELECT scheme_code, max(scheme_name) AS scheme_name FROM schemes GROUP BY 1)
    USING (scheme_code)
GROUP BY ALL ORDER BY return_percentage DESC, scheme_code LIMIT 5
"""

TOP_RETURNS_BY_CATEGORY = f"""
WITH {SCHEME_RETURNS}
SELECT scheme_category,
       row_number() OVER (
           PARTITION BY scheme_category ORDER BY return_percentage DESC, scheme_code)::INT AS place,
       scheme_code, l.scheme_name, return_percentage
FROM listed_returns l LEFT JOIN scheme_metadata USING (scheme_code)
WHERE return_percentage IS NOT NULL QUALIFY place <= 5
"""

TOP_RETURNS_EACH_YEAR = f"""
WITH {PRICES}, year_ends AS (
    SELECT scheme_code, year(nav_date)::INT AS nav_year, arg_max(nav, nav_date) AS end_nav,
           make_date(nav_year, 12, 31) - 1825 AS cutoff
    FROM prices GROUP BY 1, 2
), returns AS (
    SELECT nav_year, y.scheme_code, (end_nav - p.nav) / p.nav * 100 AS return_percentage
    FROM year_ends y ASOF JOIN prices p ON y.scheme_code = p.scheme_code AND y.cutoff <= p.nav_date
)
SELECT nav_year,
       row_number() OVER (
           PARTITION BY nav_year ORDER BY return_percentage DESC, scheme_code)::INT AS place,
       scheme_code, return_percentage
FROM returns QUALIFY place <= 5
"""

BACKTEST_TOP_PICKS = f"""
WITH {PRICES}, closes AS (
    SELECT scheme_code, last_day(nav_date) AS month_end, arg_max(nav, nav_date) AS close_nav,
           month_end - 1825 AS cutoff
    FROM prices GROUP BY 1, 2
), ranked AS MATERIALIZED (
    SELECT c.scheme_code, c.month_end + 1 AS month_start,
           coalesce(n.close_nav / c.close_nav, 1) AS growth,
           row_number() OVER (PARTITION BY c.month_end
                              ORDER BY c.close_nav / p.nav DESC, c.scheme_code) <= 5 AS held
    FROM closes c ASOF JOIN prices p ON c.scheme_code = p.scheme_code AND c.cutoff <= p.nav_date
    LEFT JOIN closes n ON n.scheme_code = c.scheme_code AND n.month_end = last_day(c.month_end + 1)
    WHERE c.month_end < DATE '2024-12-01'
), months AS (
    SELECT r.month_start, count(*) FILTER (r.held AND b.held IS NOT TRUE)::INT AS new_holdings,
           avg(r.growth) FILTER (r.held) AS portfolio_growth, median(r.growth) AS market_growth
    FROM ranked r LEFT JOIN ranked b
        ON b.scheme_code = r.scheme_code AND last_day(b.month_start) + 1 = r.month_start
    GROUP BY 1
)
SELECT *, 100 * product(portfolio_growth) OVER (ORDER BY month_start) AS portfolio_level,
       100 * product(market_growth) OVER (ORDER BY month_start) AS market_level
FROM months
"""

NAV_ON_OR_AFTER = f"WITH {_ENDPOINT_ROWS} SELECT * FROM start_rows"

LATEST_NAV = f"WITH {_ENDPOINT_ROWS} SELECT * FROM latest_rows"

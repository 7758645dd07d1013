"""DuckDB SQL equivalents of :mod:`navledger.plans.charts` with default options."""

from navledger.plans.shared_sql import DATED_PRICES, PRICES

SCHEME_NAV_SERIES = f"""
WITH {DATED_PRICES}
SELECT row_number() OVER (ORDER BY nav_date, nav NULLS LAST) AS point_number, nav_date, nav
FROM dated WHERE scheme_code = 100035
"""

MONTHLY_NAV_BARS = f"""
WITH {PRICES}
SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month_start,
       arg_min(nav, nav_date) AS open_nav, max(nav) AS high_nav, min(nav) AS low_nav,
       arg_max(nav, nav_date) AS close_nav, avg(nav) AS mean_nav, count(*)::INT AS priced_days
FROM prices GROUP BY ALL
"""

MOVING_AVERAGES = f"""
WITH {PRICES}
SELECT *, if(count(*) OVER short = 50, avg(nav) OVER short, NULL) AS mean_50,
       if(count(*) OVER long = 200, avg(nav) OVER long, NULL) AS mean_200,
       max(nav) OVER past_year AS year_high, min(nav) OVER past_year AS year_low
FROM prices
WINDOW short AS (PARTITION BY scheme_code ORDER BY nav_date ROWS 49 PRECEDING),
       long AS (PARTITION BY scheme_code ORDER BY nav_date ROWS 199 PRECEDING),
       past_year AS (PARTITION BY scheme_code ORDER BY nav_date RANGE INTERVAL 364 DAYS PRECEDING)
"""

FORWARD_FILLED_NAV = f"""
WITH {PRICES}, calendar AS (
    SELECT scheme_code,
           unnest(generate_series(min(nav_date), max(nav_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM prices GROUP BY 1
)
SELECT c.scheme_code, calendar_date, nav_date, nav, nav_date < calendar_date AS is_filled
FROM calendar c ASOF JOIN prices p ON c.scheme_code = p.scheme_code AND calendar_date >= nav_date
WHERE calendar_date - nav_date <= 14
"""

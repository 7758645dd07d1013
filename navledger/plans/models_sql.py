"""DuckDB SQL equivalent of the only plan in :mod:`navledger.plans.models` expressible in SQL."""

from navledger.plans.shared_sql import CUTOFF, PRICES

FORECAST_NAV_TREND = f"""
WITH {PRICES}, timed AS (
    SELECT *, nav_date - ({CUTOFF}) AS t FROM prices
), fits AS (
    SELECT scheme_code, regr_intercept(ln(nav), t) AS a, regr_slope(ln(nav), t) AS b,
           count(*) AS train_days
    FROM timed WHERE t >= 0 AND nav_date <= DATE '2024-11-30' GROUP BY 1 HAVING count(*) >= 30
)
SELECT scheme_code, nav_date, nav, exp(a + b * t) AS forecast_nav, exp(365 * b) AS annual_growth,
       train_days
FROM timed JOIN fits USING (scheme_code)
WHERE nav_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

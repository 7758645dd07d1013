"""DuckDB SQL equivalents of :mod:`navledger.plans.performance` with default options."""

from navledger.plans.shared_sql import CUTOFF, PRICES

DAILY_RETURNS = f"""
WITH {PRICES}
SELECT scheme_code, nav_date, nav, previous_nav, gap_days,
       (nav - previous_nav) / previous_nav * 100 AS return_percentage
FROM steps WHERE previous_nav IS NOT NULL
"""

CALENDAR_YEAR_RETURNS = f"""
WITH {PRICES}, years AS (
    SELECT scheme_code, year(nav_date)::INT AS nav_year, min(nav_date) AS first_date,
           arg_min(nav, nav_date) AS first_nav, max(nav_date) AS end_date,
           arg_max(nav, nav_date) AS end_nav
    FROM prices GROUP BY ALL
)
SELECT y.scheme_code, y.nav_year, coalesce(b.end_date, y.first_date) AS base_date,
       coalesce(b.end_nav, y.first_nav) AS base_nav, y.end_date, y.end_nav,
       (y.end_nav - base_nav) / base_nav * 100 AS return_percentage
FROM years y LEFT JOIN years b ON b.scheme_code = y.scheme_code AND b.nav_year = y.nav_year - 1
"""

TRAILING_RETURNS = f"""
WITH {PRICES}, spans AS (
    SELECT scheme_code, lookback_days, min(nav_date) AS start_date, max(nav_date) AS end_date,
           arg_min(nav, nav_date) AS s, arg_max(nav, nav_date) AS e
    FROM (SELECT *, unnest([30, 365, 1095, 1825]) AS lookback_days FROM prices)
    WHERE nav_date BETWEEN DATE '2024-12-31' - lookback_days AND DATE '2024-12-31' GROUP BY ALL
)
SELECT * EXCLUDE (s, e), (e - s) / s * 100 AS return_percentage,
       CASE WHEN end_date - start_date >= 360
            THEN (pow(e / s, 365 / (end_date - start_date)) - 1) * 100 END AS annual_percentage
FROM spans
"""

ROLLING_YEAR_RETURNS = f"""
WITH {PRICES}, periods AS (
    SELECT e.scheme_code, e.nav < s.nav AS is_loss, (e.nav - s.nav) / s.nav * 100 AS r
    FROM prices e
    ASOF JOIN prices s ON e.scheme_code = s.scheme_code AND e.nav_date - 365 <= s.nav_date
    WHERE s.nav_date <= e.nav_date - 358
)
SELECT scheme_code, count(*) AS periods, count(*) FILTER (is_loss) AS losing_periods,
       min(r) AS worst_return, median(r) AS median_return, max(r) AS best_return
FROM periods GROUP BY 1
"""

SCHEME_RISK = f"""
WITH {PRICES}
SELECT scheme_code, count(*) AS return_days, stddev_samp(r) * sqrt(252) AS volatility,
       sqrt(252 * sum(if(r < 0, r * r, 0)) / count(*)) AS downside_deviation,
       CASE WHEN volatility >= 1e-9 THEN 252 * avg(r) / volatility END AS reward_to_risk,
       min(r) AS worst_day, list(r ORDER BY r)[(count(*) + 19) // 20] AS fifth_percentile
FROM day_returns WHERE nav_date BETWEEN {CUTOFF} AND DATE '2024-12-31'
GROUP BY 1 HAVING count(*) >= 30
"""

MAX_DRAWDOWN = f"""
WITH {PRICES}, falls AS (
    SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS peak,
           (peak - nav) / peak * 100 AS drawdown
    FROM prices
), troughs AS (
    SELECT scheme_code, drawdown, peak, if(drawdown > 0, nav_date, NULL) AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY drawdown DESC, nav_date) = 1
)
SELECT scheme_code, drawdown AS drawdown_percentage,
       max(nav_date) FILTER (nav_date < trough_date AND nav = peak) AS peak_date, trough_date,
       min(nav_date) FILTER (nav_date > trough_date AND nav >= peak) AS recovery_date
FROM troughs JOIN prices USING (scheme_code) GROUP BY ALL
"""

"""Per-scheme performance: returns over various periods and risk metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.functions.finance import DAYS_PER_YEAR, return_percentage
from navledger.operators import returns, series
from navledger.operators.prices import (
    daily_prices,
    get_lookback_start,
    compute_daily_returns,
    with_previous_price,
)
from navledger.sources.tables import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's returns between consecutive price dates, regardless of gap length."""
    lagged_prices = with_previous_price(
        daily_prices(read_table(spark, data_dir, "nav_history"))
    )
    return lagged_prices.filter(col("previous_nav").isNotNull()).withColumn(
        "return_percentage", return_percentage(col("previous_nav"), col("nav"))
    )


def calendar_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's return per calendar year; consecutive years compound."""
    return returns.compute_calendar_year_returns(
        read_table(spark, data_dir, "nav_history")
    )


def trailing_returns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookbacks: tuple[int, ...] = (30, 365, 1095, 1825),
) -> DataFrame:
    """Compute each scheme's total and annualised trailing returns (default: 1M, 1Y, 3Y and 5Y).

    Periods shorter than 360 days are not annualised.
    """
    nav_history = read_table(spark, data_dir, "nav_history")
    return returns.compute_trailing_returns(nav_history, as_of, lookbacks)


def rolling_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scheme's rolling one-year returns, with a window ending on each price date."""
    nav_history = read_table(spark, data_dir, "nav_history")
    return returns.summarise_rolling_returns(
        nav_history, period_days=DAYS_PER_YEAR, slack_days=7
    )


def monthly_investment_yield(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2020, 1, 1),
    as_of: date = AS_OF,
    instalment: float = 1000.0,
    min_purchases: int = 12,
) -> DataFrame:
    """Compute the final value and equivalent annual growth factor of a fixed monthly investment.

    An ``annual_growth`` of 1.08 means 8 percent a year.
    """
    nav_history = read_table(spark, data_dir, "nav_history")
    return returns.compute_instalment_returns(
        nav_history, start_date, as_of, instalment, min_purchases
    )


def scheme_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    min_observations: int = 30,
) -> DataFrame:
    """Compute each scheme's volatility and downside risk over the lookback, as fractions."""
    nav_history = read_table(spark, data_dir, "nav_history")
    lookback_returns = compute_daily_returns(
        nav_history, get_lookback_start(as_of, lookback_days), as_of
    )
    return series.compute_risk_metrics(lookback_returns, min_observations)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scheme's maximum drawdown and its recovery date."""
    return series.compute_max_drawdowns(
        daily_prices(read_table(spark, data_dir, "nav_history"))
    )

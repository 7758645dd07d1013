"""Rank schemes by return and look up the start and end prices used to compute those returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navledger.defaults import AS_OF, LOOKBACK_DAYS, TOP_COUNT
from navledger.operators import returns
from navledger.operators.backtest import backtest_momentum_strategy
from navledger.operators.price_checks import compute_adjusted_returns
from navledger.operators.prices import (
    daily_prices,
    filter_dated_rows,
    filter_date_range,
    get_lookback_start,
)
from navledger.operators.ranks import top_n_per_group
from navledger.sources.tables import read_prices_since, read_table


def _read_lookback_inputs(
    spark: SparkSession, data_dir: str, as_of: date, lookback_days: int
) -> tuple[DataFrame, DataFrame, date]:
    """Return the prices on or after the lookback start, the scheme list, and the start date."""
    cutoff = get_lookback_start(as_of, lookback_days)
    schemes = read_table(spark, data_dir, "schemes")
    return read_prices_since(spark, data_dir, cutoff), schemes, cutoff


def top_returns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Find the listed schemes with the highest return over the lookback, five years by default.

    Returns run from the first price in the lookback to the latest price, and are not annualised.
    Schemes with a shorter history use their first price. ``as_of`` only determines the start.
    """
    scheme_returns = returns.listed_returns(
        *_read_lookback_inputs(spark, data_dir, as_of, lookback_days)
    )
    return returns.select_top_returns(scheme_returns, count)


def top_returns_keep_ties(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Rank returns from the raw stored rows, matching the semantics of a plain SQL join.

    Nothing is deduplicated, so a scheme with duplicate rows can fill the entire ranking.
    """
    lookback_inputs = _read_lookback_inputs(spark, data_dir, as_of, lookback_days)
    return returns.select_top_returns_with_duplicates(*lookback_inputs, count)


def top_returns_adjusted(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Rank listed schemes by return to ``as_of``, adjusted for decimal errors and redenominations.

    A misplaced decimal point at either endpoint would otherwise rank first with a 900% return.
    Only price ratios of 0.8 to 1.25 times a power of ten are corrected.
    """
    nav_history, schemes, _ = _read_lookback_inputs(
        spark, data_dir, as_of, lookback_days
    )
    prices = daily_prices(filter_date_range(nav_history, last=as_of))
    adjusted_returns = returns.deduplicate_schemes(schemes).join(
        compute_adjusted_returns(prices), "scheme_code"
    )
    return adjusted_returns.orderBy(*returns.ranking_order()).limit(count)


def top_returns_by_category(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Find the top listed schemes by return per category; uncategorised ones form a null group."""
    scheme_returns = returns.listed_returns(
        *_read_lookback_inputs(spark, data_dir, as_of, lookback_days)
    )
    scheme_returns = scheme_returns.filter(col("return_percentage").isNotNull())
    metadata = read_table(spark, data_dir, "scheme_metadata")
    candidates = scheme_returns.join(
        metadata.select("scheme_code", "scheme_category"), "scheme_code", "left"
    )
    return top_n_per_group(
        candidates, ["scheme_category"], returns.ranking_order(), count
    ).select(
        "scheme_category", "place", "scheme_code", "scheme_name", "return_percentage"
    )


def top_returns_each_year(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Compute point-in-time rankings at each year end, without look-ahead or survivorship bias."""
    year_end_returns = returns.compute_year_end_returns(
        read_table(spark, data_dir, "nav_history"), lookback_days
    )
    top_schemes = top_n_per_group(
        year_end_returns, ["nav_year"], returns.ranking_order(), count
    )
    return top_schemes.select("nav_year", "place", "scheme_code", "return_percentage")


def backtest_top_picks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Backtest a momentum strategy that holds each month's top schemes for the following month.

    Compounded growth is benchmarked against the median scheme, up to the month of ``as_of``.
    """
    return backtest_momentum_strategy(
        read_table(spark, data_dir, "nav_history"), as_of, lookback_days, count
    )


def nav_on_or_after(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each scheme's rows for its earliest date on or after the lookback start."""
    lookback_prices = read_prices_since(
        spark, data_dir, get_lookback_start(as_of, lookback_days)
    )
    start_rows = returns.select_endpoint_rows(
        filter_dated_rows(lookback_prices), "start"
    )
    return start_rows.select("scheme_code", "nav_date", col("nav").alias("start_nav"))


def latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's rows for its latest date, including duplicate and conflicting rows."""
    dated_rows = filter_dated_rows(read_table(spark, data_dir, "nav_history"))
    latest_rows = returns.select_endpoint_rows(dated_rows, "latest")
    return latest_rows.select("scheme_code", "nav_date", col("nav").alias("latest_nav"))

"""Compare schemes with their category, fund house and sibling plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.operators import fund_plans, peers, siblings
from navledger.operators.prices import (
    daily_prices,
    get_lookback_start,
    compute_daily_returns,
)
from navledger.operators.returns import compute_returns_since
from navledger.sources.tables import read_table


def _read_prices_and_metadata(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    nav_history = read_table(spark, data_dir, "nav_history")
    return nav_history, read_table(spark, data_dir, "scheme_metadata")


def fund_house_returns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Roll up scheme returns by fund house and category, by fund house, and overall."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    returns = compute_returns_since(
        nav_history, get_lookback_start(as_of, lookback_days)
    )
    return peers.rollup_returns_by_house(returns, metadata)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily benchmark per category by compounding the median return of its schemes."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    return peers.compute_median_index(compute_daily_returns(nav_history), metadata)


def beta_to_category(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    min_returns: int = 60,
) -> DataFrame:
    """Compute each scheme's beta and tracking error against its category benchmark."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    returns = compute_daily_returns(
        nav_history, get_lookback_start(as_of, lookback_days), as_of
    )
    return peers.compute_category_betas(
        returns, metadata, lookback_days + 1, min_returns
    )


def quartile_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year quartile transitions per category to measure performance persistence."""
    return peers.count_quartile_transitions(*_read_prices_and_metadata(spark, data_dir))


def direct_regular_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fund's direct and regular plans by name and compare their growth."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    return fund_plans.compare_plan_growth(daily_prices(nav_history), metadata)


def sibling_correlations(
    spark: SparkSession, data_dir: str, min_days: int = 100
) -> DataFrame:
    """Correlate scheme returns within each fund house and category to find redundant holdings."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    return siblings.compute_sibling_correlations(
        compute_daily_returns(nav_history), metadata, min_days
    )


def best_siblings(
    spark: SparkSession, data_dir: str, min_days: int = 100, count: int = 3
) -> DataFrame:
    """Find each scheme's ``count`` most correlated schemes in the same fund house and category.

    The search is exact. It compares the same pairs as ``sibling_correlations``, but its output
    grows only linearly with the number of siblings.
    """
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    return siblings.find_most_correlated_siblings(
        compute_daily_returns(nav_history), metadata, min_days, count
    )


def sibling_scheme_groups(
    spark: SparkSession,
    data_dir: str,
    min_days: int = 100,
    min_correlation: float = 0.95,
) -> DataFrame:
    """Group highly correlated schemes so that rankings can deduplicate plans of the same fund."""
    nav_history, metadata = _read_prices_and_metadata(spark, data_dir)
    returns = compute_daily_returns(nav_history)
    return siblings.find_correlated_groups(returns, metadata, min_days, min_correlation)

"""Approximate queries over the full price table, where exact results would be too expensive."""

from pyspark.sql import DataFrame, SparkSession

from navledger.defaults import AS_OF
from navledger.operators import sketches
from navledger.operators.neighbours import find_nearest_neighbours
from navledger.operators.prices import compute_daily_returns
from navledger.operators.profiles import build_monthly_profiles
from navledger.sources.tables import read_table


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of daily returns per category and year."""
    returns = compute_daily_returns(read_table(spark, data_dir, "nav_history"))
    return sketches.estimate_return_quantiles(
        returns, read_table(spark, data_dir, "scheme_metadata")
    )


def approx_active_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of priced schemes per month and trailing 12-month window."""
    return sketches.estimate_active_schemes(read_table(spark, data_dir, "nav_history"))


def approx_heavy_schemes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter schemes in the price table, which can indicate excessive reloads."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "nav_history"), min_share
    )


def approx_similar_schemes(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year, count: int = 5
) -> DataFrame:
    """Find each scheme's approximate nearest neighbours by monthly returns in ``year``."""
    profiles = build_monthly_profiles(read_table(spark, data_dir, "nav_history"), year)
    return find_nearest_neighbours(profiles, count)

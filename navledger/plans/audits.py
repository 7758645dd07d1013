"""Data quality checks for the stored tables, the landed files and the crawl."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navledger.defaults import AS_OF, JUMP_FACTOR, LOOKBACK_DAYS
from navledger.operators import coverage, payloads, price_checks, replies
from navledger.operators.prices import daily_prices, get_lookback_start
from navledger.session import materialize, ensure_parallelism
from navledger.sources.tables import read_table


def nav_date_bounds(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each scheme's date range and its coverage of the lookback window."""
    nav_history = read_table(spark, data_dir, "nav_history")
    return coverage.compute_date_bounds(
        nav_history, get_lookback_start(as_of, lookback_days)
    )


def nav_gaps(spark: SparkSession, data_dir: str, max_gap_days: int = 14) -> DataFrame:
    """Find gaps in each price series as candidates for a backfill."""
    return coverage.find_price_gaps(
        read_table(spark, data_dir, "nav_history"), max_gap_days
    )


def stale_schemes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, max_age_days: int = 7
) -> DataFrame:
    """Find listed schemes with stale prices and count the fetches that repeated the last price."""
    schemes = read_table(spark, data_dir, "schemes")
    nav_history = read_table(spark, data_dir, "nav_history")
    return coverage.find_stale_listings(schemes, nav_history, as_of, max_age_days)


def scheme_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Track survival by launch-year cohort to show survivorship bias in current rankings."""
    return coverage.survival_by_launch_year(
        read_table(spark, data_dir, "nav_history"), as_of
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the four stored tables to find schemes marked as loaded that have no history.

    These are flagged as ``missed_backfill``; the planner would never request their history again.
    """
    return coverage.check_table_presence(
        read_table(spark, data_dir, "schemes"),
        read_table(spark, data_dir, "scheme_metadata"),
        read_table(spark, data_dir, "historical_data_status"),
        read_table(spark, data_dir, "nav_history"),
    )


def nav_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a scheme has conflicting stored prices."""
    return price_checks.find_restated_days(read_table(spark, data_dir, "nav_history"))


def nav_jumps(
    spark: SparkSession, data_dir: str, factor: float = JUMP_FACTOR
) -> DataFrame:
    """Flag implausible price moves, distinguishing one-day spikes from permanent unit changes."""
    prices = daily_prices(read_table(spark, data_dir, "nav_history"))
    return price_checks.detect_price_jumps(prices, factor)


def history_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each reload would add, remove or change before histories are overwritten."""
    files = ensure_parallelism(
        payloads.filter_history_files(read_table(spark, data_dir, "landed_files"))
    )
    latest_files = payloads.get_latest_files(
        payloads.valid_files(payloads.check_files(files)), "scheme_code"
    )
    reloads = materialize(
        latest_files.select("scheme_code", "file_id", "points"), "reloads"
    )
    return price_checks.diff_histories(
        reloads, read_table(spark, data_dir, "nav_history")
    )


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored metadata that differs from the latest live file; only backfills refresh it."""
    files = ensure_parallelism(
        payloads.filter_live_files(read_table(spark, data_dir, "landed_files"))
    )
    live_metadata = payloads.metadata_rows(
        payloads.valid_files(payloads.check_files(files))
    )
    return payloads.diff_metadata(
        read_table(spark, data_dir, "scheme_metadata"), live_metadata
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys in landed files to detect upstream schema drift."""
    return payloads.count_json_keys(
        ensure_parallelism(read_table(spark, data_dir, "landed_files"))
    )


def failing_fetch_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """Find requests that fail on consecutive days: discontinued schemes and stuck backfills."""
    return replies.find_failure_streaks(
        read_table(spark, data_dir, "nav_responses"), min_days
    )

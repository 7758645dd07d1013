"""NAV time series for charting and valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from navledger.operators import series
from navledger.operators.prices import daily_prices, filter_dated_rows
from navledger.operators.ranks import with_positions
from navledger.sources.tables import read_table


def scheme_nav_series(
    spark: SparkSession, data_dir: str, scheme_code: int = 100035
) -> DataFrame:
    """Return one scheme's NAV rows as chart points numbered by date, including duplicates."""
    dated_rows = filter_dated_rows(read_table(spark, data_dir, "nav_history"))
    scheme_rows = dated_rows.filter(col("scheme_code") == scheme_code).select(
        "scheme_code", "nav_date", "nav"
    )
    order_by = ["nav_date", asc_nulls_last("nav")]
    numbered = with_positions(
        scheme_rows, ["scheme_code"], order_by, largest_group=scheme_rows.count()
    )
    return numbered.select(
        (col("position") + 1).alias("point_number"), "nav_date", "nav"
    )


def monthly_nav_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scheme's prices into monthly open, high, low, close and mean."""
    return series.aggregate_monthly_bars(
        daily_prices(read_table(spark, data_dir, "nav_history"))
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 50- and 200-period moving averages and the rolling one-year high and low to prices."""
    return series.with_rolling_stats(
        daily_prices(read_table(spark, data_dir, "nav_history"))
    )


def forward_filled_nav(
    spark: SparkSession, data_dir: str, max_age_days: int = 14
) -> DataFrame:
    """Forward-fill each scheme's prices so that holdings can be valued on any calendar day.

    Filling covers weekends and holidays, but stops after ``max_age_days`` and never extends past
    the scheme's last price.
    """
    prices = daily_prices(read_table(spark, data_dir, "nav_history"))
    return series.forward_fill(prices, max_age_days)

"""Build a wide table of prices and scheme metadata directly from the history responses.

The table is for exploring raw API data, so invalid dates and prices are nulled, not rejected.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from navledger.operators import replies
from navledger.operators.prices import filter_date_range
from navledger.session import new_scratch_path, materialize, ensure_parallelism
from navledger.sources.batch_table import PARQUET
from navledger.sources.exports import publish
from navledger.sources.tables import read_table


def _read_history_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.history_replies(
        ensure_parallelism(read_table(spark, data_dir, "nav_responses"))
    )


def _build_wide_prices(history_responses: DataFrame) -> DataFrame:
    return replies.flatten_histories(
        replies.get_latest_histories(history_responses)
    ).drop("point_index")


def _read_pricing_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_wide_prices(_read_history_replies(spark, data_dir))


def failed_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full-history requests that returned no prices, with the failure reason."""
    return replies.failed_histories(_read_history_replies(spark, data_dir))


def build_pricing_frame(
    spark: SparkSession, data_dir: str, failures_dir: str | None = None
) -> DataFrame:
    """Flatten each scheme's latest history response into a wide table of prices and metadata.

    Failed history requests are written to a table at ``failures_dir``. Each response body is
    parsed once for both outputs.
    """
    failures_dir = failures_dir or new_scratch_path(spark, "failed-histories")
    parsed_responses = materialize(
        _read_history_replies(spark, data_dir), "history-replies"
    )
    publish(replies.failed_histories(parsed_responses), failures_dir, PARQUET)
    return _build_wide_prices(parsed_responses)


def pricing_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the wide price table."""
    prices = _read_pricing_frame(spark, data_dir)
    return prices.agg(
        *[F.count(column).alias(f"{column}_count") for column in prices.columns]
    )


def pricing_for_year(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """Filter the wide price table to one calendar year."""
    return filter_date_range(
        _read_pricing_frame(spark, data_dir), date(year, 1, 1), date(year, 12, 31)
    )


def preview_pricing(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first rows of the wide price table, ordered by scheme code and point index."""
    histories = replies.get_latest_histories(_read_history_replies(spark, data_dir))
    # Each non-empty history yields at least one row, so only the first `count` need flattening.
    first_histories = (
        histories.filter(size("document.data") > 0).orderBy("scheme_code").limit(count)
    )
    return (
        replies.flatten_histories(first_histories)
        .orderBy("scheme_code", "point_index")
        .limit(count)
    )

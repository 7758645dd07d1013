"""Price consistency checks: restatements, jumps and differences between reloads and stored data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    log10,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from navledger.functions.finance import return_percentage
from navledger.functions.values import finite_or_null
from navledger.operators.frames import union_tables
from navledger.operators.joins import join_lookup
from navledger.operators.prices import (
    scheme_date_window,
    filter_dated_rows,
    with_previous_price,
)
from navledger.session import materialize

# Largest real price change, as a ratio in either direction, allowed alongside a decimal shift.
DECIMAL_SHIFT_TOLERANCE = 1.25


def find_restated_days(nav_history: DataFrame) -> DataFrame:
    """Find days where a scheme has conflicting finite prices, with the first and current values.

    A cheap aggregation finds these rare days first. If they can be broadcast, Spark filters to
    their rows before the detailed aggregation. Otherwise duplicates are aggregated before the join.
    """
    day_keys = ["scheme_code", "nav_date"]
    prices = filter_dated_rows(nav_history).filter(col("nav").isNotNull())
    is_restated = (F.min("nav") < F.max("nav")).alias("differs")
    restated_days = prices.groupBy(*day_keys).agg(is_restated).filter("differs")
    versions = (
        prices.groupBy(*day_keys, "nav")
        .agg(
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
        .join(materialize(restated_days, "disputed-days"), day_keys, "left_semi")
    )
    return (
        versions.groupBy(*day_keys)
        .agg(
            count("*").alias("versions"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.max(struct(-unix_date("first_load"), "nav"))["nav"].alias("first_nav"),
            F.max(struct("last_load", "nav"))["nav"].alias("current_nav"),
            F.min("nav").alias("min_nav"),
            F.max("nav").alias("max_nav"),
        )
        .filter(col("versions") > 1)
    )


def _exceeds_ratio(left: str, right: str, factor: float) -> Column:
    return (col(left) > factor * col(right)) | (col(right) > factor * col(left))


def detect_price_jumps(prices: DataFrame, factor: float) -> DataFrame:
    """Find prices that rise or fall from the previous price by a ratio greater than ``factor``.

    ``reverts`` flags a one-day outlier: the next price is within ``factor`` of the previous one.
    """
    return (
        prices.select(
            "scheme_code",
            "nav_date",
            lag("nav").over(scheme_date_window()).alias("previous_nav"),
            "nav",
            lead("nav").over(scheme_date_window()).alias("next_nav"),
        )
        .filter(_exceeds_ratio("nav", "previous_nav", factor))
        .withColumn(
            "reverts",
            _exceeds_ratio("next_nav", "previous_nav", factor).eqNullSafe(False),
        )
    )


def compute_adjusted_returns(
    prices: DataFrame, tolerance: float = DECIMAL_SHIFT_TOLERANCE
) -> DataFrame:
    """Compute each scheme's return from first to last price, corrected for decimal shifts.

    A price ratio within a factor of ``tolerance`` of a power of ten is divided by that power. This
    corrects unit changes as well as one-day decimal errors and their reversals, while preserving
    the real daily change. Any other change, such as a drop to a third, is treated as real.
    """
    log_ratio = log10("nav") - log10("previous_nav")
    is_decimal_shift = F.abs(log_ratio - F.round(log_ratio)) <= math.log10(tolerance)
    shift = when(is_decimal_shift, F.round(log_ratio)).otherwise(0.0)
    start_nav = min_by("nav", "nav_date")
    end_nav = max_by("nav", "nav_date")
    return (
        with_previous_price(prices)
        .groupBy("scheme_code")
        .agg(
            return_percentage(start_nav, end_nav / F.pow(10.0, F.sum(shift))).alias(
                "return_percentage"
            ),
            return_percentage(start_nav, end_nav).alias("stored_percentage"),
            count_if(shift != 0).alias("corrections"),
        )
    )


def diff_histories(history_files: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged days for each scheme's new history file.

    ``history_files`` is a materialized table with one validated file per scheme. Both sides are
    unioned, and a single aggregation takes each side's maximum price per day.
    """
    new_prices = history_files.select("scheme_code", "file_id", inline("points"))
    historical_prices = nav_history.filter(~col("is_live")).select(
        "scheme_code", "nav_date", finite_or_null(col("nav")).alias("stored_nav")
    )
    stored_prices = join_lookup(
        historical_prices, history_files.select("scheme_code"), ["scheme_code"], "semi"
    )
    daily_diff = (
        union_tables(new_prices, stored_prices)
        .groupBy("scheme_code", "nav_date")
        .agg(
            F.max("file_id").alias("file_id"),
            bool_or(col("file_id").isNull()).alias("in_store"),
            F.max("nav").eqNullSafe(F.max("stored_nav")).alias("agrees"),
        )
    )
    in_file = col("file_id").isNotNull()
    in_store = col("in_store")
    nav_matches = col("agrees")
    conditions = {
        "days_added": in_file & ~in_store,
        "days_removed": in_store & ~in_file,
        "days_changed": in_file & in_store & ~nav_matches,
        "days_same": in_file & in_store & nav_matches,
    }
    has_date = col("nav_date").isNotNull()
    return daily_diff.groupBy("scheme_code").agg(
        F.max("file_id").alias("file_id"),
        *[
            count_if(has_date & condition).alias(name)
            for name, condition in conditions.items()
        ],
    )

"""Per-scheme time series operators: OHLC bars, forward fill, rolling statistics and risk metrics.

All functions expect one price per scheme and day, so a scheme's row count is bounded by its date
range.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    element_at,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    trunc,
    when,
)

from navledger.functions.finance import DAYS_PER_YEAR, TRADING_DAYS_PER_YEAR
from navledger.operators.prices import scheme_date_window
from navledger.session import register_module_by_value

register_module_by_value(__name__)

NEGLIGIBLE_VOLATILITY = 1e-9


def aggregate_monthly_bars(prices: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and mean price per scheme and calendar month."""
    return prices.groupBy(
        "scheme_code", trunc("nav_date", "month").alias("month_start")
    ).agg(
        min_by("nav", "nav_date").alias("open_nav"),
        F.max("nav").alias("high_nav"),
        F.min("nav").alias("low_nav"),
        max_by("nav", "nav_date").alias("close_nav"),
        avg("nav").alias("mean_nav"),
        count("*").cast("int").alias("priced_days"),
    )


def forward_fill(prices: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill missing dates between consecutive prices, for at most ``max_age_days``."""
    days_to_next = datediff(lead("nav_date").over(scheme_date_window()), "nav_date")
    fill_days = least(coalesce(days_to_next - 1, lit(0)), lit(max_age_days))
    return (
        prices.withColumn("carried", fill_days)
        .withColumn("age", explode(sequence(lit(0), "carried")))
        .select(
            "scheme_code",
            date_add("nav_date", col("age")).alias("calendar_date"),
            "nav_date",
            "nav",
            (col("age") > 0).alias("is_filled"),
        )
    )


def with_rolling_stats(prices: DataFrame) -> DataFrame:
    """Add the moving averages ``mean_50`` and ``mean_200``, plus ``year_high`` and ``year_low``.

    Spark recomputes a sliding window frame for every row, about 770 steps per price for these four
    columns. Vectorising the computation over a sorted partition is several times faster.
    """
    stats_schema = "mean_50 DOUBLE, mean_200 DOUBLE, year_high DOUBLE, year_low DOUBLE"
    sorted_df = prices.repartition("scheme_code").sortWithinPartitions(
        "scheme_code", "nav_date"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(_append_rolling_stats, _rebatch_by_scheme(batches)),
        f"{prices.schema.toDDL()}, {stats_schema}",
    )


def _rebatch_by_scheme(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no scheme spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        codes = combined["scheme_code"].to_numpy()
        last_scheme_start = int(np.searchsorted(codes, codes[-1]))
        if last_scheme_start:
            yield combined[:last_scheme_start]
        pending = [combined[last_scheme_start:]]
    yield from pending


def _append_rolling_stats(rows: pa.RecordBatch) -> pa.RecordBatch:
    codes = rows["scheme_code"].to_numpy()
    navs = rows["nav"].to_numpy()
    index = np.arange(len(rows))
    scheme_start = np.searchsorted(codes, codes)

    def compute_moving_average(window_size: int) -> pa.Array:
        sums = np.convolve(navs, np.ones(window_size))[: len(rows)]
        return pa.array(sums / window_size, mask=index - scheme_start < window_size - 1)

    # Build one ascending key, with a large offset between schemes so no window spans two of them.
    sort_key = (scheme_start << 33) + rows["nav_date"].cast(pa.int32()).to_numpy()
    year_start = np.searchsorted(sort_key, sort_key - DAYS_PER_YEAR, side="right")
    # Interleave each trailing year's start and end indices; every second reduceat slice is unused.
    bounds = np.column_stack([year_start, index + 1]).ravel()[:-1]
    return (
        rows.append_column("mean_50", compute_moving_average(50))
        .append_column("mean_200", compute_moving_average(200))
        .append_column("year_high", pa.array(np.maximum.reduceat(navs, bounds)[::2]))
        .append_column("year_low", pa.array(np.minimum.reduceat(navs, bounds)[::2]))
    )


def compute_risk_metrics(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute annualised volatility and downside risk metrics per scheme from daily returns."""
    annualisation_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    loss = least("day_return", lit(0.0))
    volatility = col("volatility")
    return (
        returns.groupBy("scheme_code")
        .agg(
            count("*").alias("return_days"),
            (avg("day_return") * TRADING_DAYS_PER_YEAR).alias("reward"),
            (stddev_samp("day_return") * annualisation_factor).alias("volatility"),
            (sqrt(avg(loss * loss)) * annualisation_factor).alias("downside_deviation"),
            sort_array(collect_list("day_return")).alias("ascending"),
        )
        .filter(col("return_days") >= min_returns)
        .select(
            "scheme_code",
            "return_days",
            "volatility",
            "downside_deviation",
            when(volatility >= NEGLIGIBLE_VOLATILITY, col("reward") / volatility).alias(
                "reward_to_risk"
            ),
            element_at("ascending", 1).alias("worst_day"),
            element_at("ascending", ceil(col("return_days") / 20).cast("int")).alias(
                "fifth_percentile"
            ),
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each scheme's maximum drawdown, with its peak, trough and recovery dates."""
    running_window = scheme_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = scheme_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nav = col("nav")
    peak = col("peak")
    nav_date = col("nav_date")
    drawdown = col("drawdown")
    trough = col("trough")
    is_max_drawdown = (drawdown > 0) & (drawdown == F.max("drawdown").over(full_window))
    # The drawdown starts at the last peak before the trough and ends at the first peak after it.
    return (
        prices.withColumn("peak", F.max("nav").over(running_window))
        .withColumn("drawdown", (peak - nav) / peak * 100)
        .withColumn("trough", when(is_max_drawdown, nav_date))
        .withColumn("trough", F.min("trough").over(full_window))
        .groupBy("scheme_code")
        .agg(
            F.max("drawdown").alias("drawdown_percentage"),
            F.max(when((nav == peak) & (nav_date < trough), nav_date)).alias(
                "peak_date"
            ),
            F.min("trough").alias("trough_date"),
            F.min(when((nav == peak) & (nav_date > trough), nav_date)).alias(
                "recovery_date"
            ),
        )
    )

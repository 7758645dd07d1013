"""Aggregations over the full price table that need a small, fixed amount of state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
    year,
)

from navledger.operators.prices import filter_valid_prices

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of an estimated quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def estimate_return_quantiles(returns: DataFrame, metadata: DataFrame) -> DataFrame:
    """Estimate daily return quantiles per category and year. A null category is its own group."""
    estimates = percentile_approx(
        "day_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        returns.join(metadata, "scheme_code", "left")
        .groupBy("scheme_category", year("nav_date").alias("nav_year"))
        .agg(
            count("*").alias("return_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_active_schemes(nav_history: DataFrame) -> DataFrame:
    """Estimate the distinct count of priced schemes per month and trailing twelve months.

    Each task shuffles only one HyperLogLog sketch per month; a year is the union of twelve.
    """
    monthly_sketches = (
        filter_valid_prices(nav_history)
        .groupBy(trunc("nav_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("scheme_code", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        # Union each sketch with itself, since an unmerged sketch's estimate depends on row order.
        .withColumn("sketch", hll_union("sketch", "sketch"))
    )
    is_same_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", col("months_later")).alias("month_start"))
        .agg(
            F.sum(when(is_same_month, col("rows"))).alias("row_count"),
            F.sum(when(is_same_month, hll_sketch_estimate("sketch"))).alias(
                "month_schemes"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_schemes"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_heavy_hitters(nav_history: DataFrame, min_share: float) -> DataFrame:
    """Find schemes that account for more than ``min_share`` of all rows with a non-null code.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    rows_with_code = nav_history.filter(col("scheme_code").isNotNull())
    return (
        rows_with_code.groupBy("scheme_code")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", rows_with_code.select(count("*")).scalar())
        .filter(col("estimated_rows") > min_share * col("total_rows"))
    )

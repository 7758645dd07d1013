"""Compare schemes with their peers by category and fund house.

Category sizes can be heavily skewed. Each function derives an upper bound on group size from
the metadata and passes it to :mod:`navledger.operators.ranks`, which range-partitions groups
that are too large for a single task.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_samp,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    product,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from navledger.functions.finance import TRADING_DAYS_PER_YEAR
from navledger.operators.prices import aggregate_yearly_prices
from navledger.operators.ranks import (
    compute_exact_medians,
    is_median_row,
    with_positions,
)

CATEGORY_DAY = ["scheme_category", "nav_date"]
INDEX_BASE = 100
MAX_BROADCAST_BENCHMARK_ROWS = 250_000


class CategorySizes(NamedTuple):
    """The number of categories and the scheme count of the largest one."""

    categories: int
    largest: int

    def broadcast_if_small(self, benchmark: DataFrame, days: int) -> DataFrame:
        """Add a broadcast hint if one row per category and day fits within the row limit."""
        is_small = self.categories * days <= MAX_BROADCAST_BENCHMARK_ROWS
        return broadcast(benchmark) if is_small else benchmark


def filter_categorised_schemes(metadata: DataFrame) -> DataFrame:
    """Return ``scheme_code, scheme_category`` for schemes that have a category."""
    return metadata.select("scheme_code", "scheme_category").dropna()


def compute_category_sizes(metadata: DataFrame) -> CategorySizes:
    """Compute the category count and largest category size with one small aggregation."""
    sizes = filter_categorised_schemes(metadata).groupBy("scheme_category").count()
    num_categories, max_size = sizes.agg(count("*"), F.max("count")).first()
    return CategorySizes(num_categories, max_size or 0)


def compute_median_index(returns: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compound each category's median daily return into an index with base 100."""
    category_returns = returns.join(filter_categorised_schemes(metadata), "scheme_code")
    medians = compute_exact_medians(
        category_returns,
        CATEGORY_DAY,
        "day_return",
        compute_category_sizes(metadata).largest,
    )
    cumulative_window = Window.partitionBy("scheme_category").orderBy("nav_date")
    return medians.select(
        *CATEGORY_DAY,
        col("group_size").alias("scheme_count"),
        (1 + col("median")).alias("day_growth"),
    ).withColumn(
        "index_level", INDEX_BASE * product("day_growth").over(cumulative_window)
    )


def compute_category_betas(
    returns: DataFrame, metadata: DataFrame, period_days: int, min_returns: int
) -> DataFrame:
    """Compute each scheme's beta and tracking error against its category's median daily return.

    ``returns`` spans at most ``period_days`` days, which bounds the size of the benchmark.
    """
    sizes = compute_category_sizes(metadata)
    category_returns = returns.join(filter_categorised_schemes(metadata), "scheme_code")
    benchmark = compute_exact_medians(
        category_returns, CATEGORY_DAY, "day_return", sizes.largest
    )
    beta = try_divide(covar_samp("day_return", "median"), var_samp("median"))
    daily_tracking_error = stddev_samp(col("day_return") - col("median"))
    return (
        category_returns.join(
            sizes.broadcast_if_small(benchmark, period_days), CATEGORY_DAY
        )
        .groupBy("scheme_code", "scheme_category")
        .agg(
            count("*").alias("return_days"),
            when(F.min("median") < F.max("median"), beta).alias("beta"),
            (daily_tracking_error * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "tracking_error"
            ),
        )
        .filter(col("return_days") >= min_returns)
    )


def count_quartile_transitions(
    nav_history: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count year-over-year transitions between growth quartiles within each category."""
    yearly_growth = (
        aggregate_yearly_prices(nav_history)
        .filter(col("year_before").isNotNull())
        .withColumn("growth", col("last.nav") / col("year_before.nav"))
        .select("scheme_code", "nav_year", "growth")
        .join(filter_categorised_schemes(metadata), "scheme_code")
    )
    ranked = with_positions(
        yearly_growth,
        ["scheme_category", "nav_year"],
        [desc("growth"), "scheme_code"],
        compute_category_sizes(metadata).largest,
    )
    year_window = Window.partitionBy("scheme_code").orderBy("nav_year")
    has_next_year = lead("nav_year").over(year_window) == col("nav_year") + 1
    from_quartile_window = Window.partitionBy("scheme_category", "from_quartile")
    return (
        ranked.withColumn("from_quartile", expr("int(4 * position div group_size) + 1"))
        .withColumn(
            "to_quartile", when(has_next_year, lead("from_quartile").over(year_window))
        )
        .filter(col("to_quartile").isNotNull())
        .groupBy("scheme_category", "from_quartile", "to_quartile")
        .agg(count("*").alias("moves"))
        .withColumn(
            "move_share", col("moves") / F.sum("moves").over(from_quartile_window)
        )
    )


def rollup_returns_by_house(returns: DataFrame, metadata: DataFrame) -> DataFrame:
    """Roll up one return per scheme by fund house and category, by fund house, and overall."""
    group_keys = ["grain", "fund_house", "scheme_category"]
    grain = col("grain")
    return_pct = col("return_percentage")
    returns_by_grain = (
        returns.filter(return_pct.isNotNull())
        .join(metadata, "scheme_code")
        .withColumn("grain", explode(lit(["category", "house", "all"])))
        .select(
            "grain",
            when(grain != "all", col("fund_house")).alias("fund_house"),
            when(grain == "category", col("scheme_category")).alias("scheme_category"),
            "scheme_code",
            "return_percentage",
        )
    )
    ranked = with_positions(
        returns_by_grain,
        group_keys,
        [return_pct.desc(), "scheme_code"],
        metadata.count(),
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("scheme_count"),
        count_if(return_pct < 0).alias("losing_count"),
        avg(when(is_median_row(), return_pct)).alias("median_return"),
        F.max(return_pct).alias("best_return"),
        min_by("scheme_code", "position").alias("best_scheme_code"),
    )

"""Deduplicate stored price rows, including restatements, to one price per scheme and day.

Deduplication keeps the row with the latest load date, breaking ties by highest price.

Raw rows can be heavily skewed towards one scheme, so a hot scheme's rows are only combined by
aggregations with a map-side combine. After :func:`daily_prices`, a scheme has at most one row per
calendar day, which bounds the size of every per-scheme window and array in this package.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    max_by,
    struct,
    unix_date,
    when,
    year,
)

from navledger.functions.values import finite_or_null

# A daily return may span a long weekend, but not a full week.
MAX_DAILY_GAP_DAYS = 5

# This exceeds fifty years of daily prices, so a scheme with more rows is mostly duplicates.
HOT_SCHEME_ROWS = 20_000
# Maximum number of hot schemes to filter by code. Above this, all schemes are treated as hot.
MAX_HOT_SCHEMES = 10_000


def _has_key() -> Column:
    return col("scheme_code").isNotNull() & col("nav_date").isNotNull()


def filter_dated_rows(nav_history: DataFrame) -> DataFrame:
    """Keep rows with a scheme code and a date, replacing non-finite prices with null."""
    return nav_history.filter(_has_key()).withColumn("nav", finite_or_null(col("nav")))


def is_valid_price() -> Column:
    """Return whether ``nav`` is finite and positive, or null if ``nav`` is null."""
    # NaN sorts above infinity, and simple comparisons are pushed down to the Parquet reader.
    return (col("nav") > 0) & (col("nav") < math.inf)


def filter_valid_prices(nav_history: DataFrame) -> DataFrame:
    """Keep rows with a scheme code, a date and a finite, positive price."""
    return nav_history.filter(_has_key() & is_valid_price())


def get_lookback_start(as_of: date, lookback_days: int) -> date:
    """Return the first day of a lookback period."""
    return as_of - timedelta(days=lookback_days)


def filter_date_range(
    rows: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep rows with ``nav_date`` from ``first`` to ``last`` inclusive. Each bound is optional."""
    if first is not None:
        rows = rows.filter(col("nav_date") >= first)
    if last is not None:
        rows = rows.filter(col("nav_date") <= last)
    return rows


def first_price(among: Column | None = None) -> Column:
    """Aggregate a group to its first deduplicated price, a struct with ``nav_date`` and ``nav``.

    Works on raw rows, optionally filtered by ``among``. Taking the ``max`` of several such structs
    gives the overall first price.
    """
    price = struct(
        (-unix_date("nav_date")).alias("earliness"), "load_date", "nav", "nav_date"
    )
    return F.max(price if among is None else when(among, price))


def last_price() -> Column:
    """Aggregate a group to its last deduplicated price, a struct with ``nav_date`` and ``nav``.

    Works on raw rows. Taking the ``max`` of several such structs gives the overall last price.
    """
    return F.max(struct("nav_date", "load_date", "nav"))


def deduplicate_daily_prices(rows: DataFrame) -> DataFrame:
    """Return the latest ``nav`` and ``load_date`` per scheme and day, with the input row count."""
    return (
        rows.groupBy("scheme_code", "nav_date")
        .agg(
            F.max(struct("load_date", "nav")).alias("winner"),
            count("*").alias("copies"),
        )
        .select("scheme_code", "nav_date", "winner.nav", "winner.load_date", "copies")
    )


def _deduplicate_skewed_schemes(nav_history: DataFrame) -> DataFrame:
    """Return valid prices, with hot schemes pre-aggregated across the cluster to one row per day.

    Detecting hot schemes runs one count over the scheme code column.
    """
    row_counts = (
        nav_history.select("scheme_code").dropna().groupBy("scheme_code").count()
    )
    hot_schemes = row_counts.filter(col("count") > HOT_SCHEME_ROWS).take(
        MAX_HOT_SCHEMES + 1
    )
    valid_prices = filter_valid_prices(nav_history).select(
        "scheme_code", "nav_date", "nav", "load_date"
    )
    if not hot_schemes:
        return valid_prices
    if len(hot_schemes) > MAX_HOT_SCHEMES:
        return deduplicate_daily_prices(valid_prices)

    # With mostly duplicates, two hash aggregations are faster than deduplicate_daily_prices' sort.
    is_hot = expr(
        f"scheme_code IN ({', '.join(f'{row.scheme_code}L' for row in hot_schemes)})"
    )
    deduplicated = (
        valid_prices.filter(is_hot)
        .groupBy("scheme_code", "nav_date", "load_date")
        .agg(F.max("nav").alias("nav"))
        .groupBy("scheme_code", "nav_date")
        .agg(
            max_by("nav", "load_date").alias("nav"),
            F.max("load_date").alias("load_date"),
        )
    )
    return valid_prices.filter(~is_hot).unionByName(deduplicated)


def daily_prices(nav_history: DataFrame) -> DataFrame:
    """Return one valid price per scheme and day as ``scheme_code, nav_date, nav``.

    The result is partitioned by scheme and sorted by date, so downstream per-scheme windows and
    aggregations need no extra shuffle or sort. Only the rows of hot schemes are shuffled more
    than once. Calling this eagerly runs the count that detects those schemes.
    """
    dedup_window = Window.partitionBy("scheme_code").orderBy(
        "nav_date", "load_date", "nav"
    )
    return (
        _deduplicate_skewed_schemes(nav_history)
        .withColumn("next_date", lead("nav_date").over(dedup_window))
        .filter(~col("next_date").eqNullSafe(col("nav_date")))
        .select("scheme_code", "nav_date", "nav")
    )


def scheme_date_window() -> WindowSpec:
    """Return a window over daily rows, partitioned by scheme and ordered by date."""
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Add ``previous_nav`` and the ``gap_days`` since it. Both are null on a scheme's first day."""
    return prices.withColumns(
        {
            "previous_nav": lag("nav").over(scheme_date_window()),
            "gap_days": datediff(
                "nav_date", lag("nav_date").over(scheme_date_window())
            ),
        }
    )


def compute_daily_returns(
    nav_history: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Compute fractional daily returns in a date range as ``scheme_code, nav_date, day_return``.

    The previous price may fall before the start of the range.
    """
    lookback_start = first and first - timedelta(days=MAX_DAILY_GAP_DAYS)
    lagged_prices = with_previous_price(
        daily_prices(filter_date_range(nav_history, lookback_start, last))
    )
    day_return = (col("nav") / col("previous_nav") - 1).alias("day_return")
    return (
        filter_date_range(lagged_prices, first)
        .filter(col("gap_days") <= MAX_DAILY_GAP_DAYS)
        .select("scheme_code", "nav_date", day_return)
    )


def aggregate_yearly_prices(nav_history: DataFrame) -> DataFrame:
    """Return the ``first``, ``last`` and ``year_before`` prices per scheme and ``nav_year``.

    ``year_before`` is the last price of the previous calendar year, or null if that year has none.
    """
    year_window = Window.partitionBy("scheme_code").orderBy("nav_year")
    has_previous_year = lag("nav_year").over(year_window) == col("nav_year") - 1
    return (
        filter_valid_prices(nav_history)
        .groupBy("scheme_code", year("nav_date").alias("nav_year"))
        .agg(first_price().alias("first"), last_price().alias("last"))
        .withColumn(
            "year_before", when(has_previous_year, lag("last").over(year_window))
        )
    )

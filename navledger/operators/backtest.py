"""Monthly backtest of a momentum strategy, without look-ahead bias."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    lit,
    product,
    trunc,
    when,
)

from navledger.operators.peers import INDEX_BASE
from navledger.operators.prices import first_price, last_price, filter_valid_prices
from navledger.operators.ranks import compute_exact_medians, top_n_per_group
from navledger.session import materialize


def compute_monthly_momentum(nav_history: DataFrame, lookback_days: int) -> DataFrame:
    """Compute momentum and forward growth for each ``month`` in which a scheme has a price.

    ``momentum`` is the month's close divided by the first price in the lookback period. ``growth``
    is the next month's close divided by this month's, or 1 if the next month has no close.

    Daily prices are pre-aggregated into segments that fall in the same lookback periods. There are
    at most two per month, so the number of months bounds each scheme's window partition.
    """
    nav_month = trunc("nav_date", "month").alias("own_month")
    until_month = add_months(
        trunc(date_add("nav_date", lookback_days + 1), "month"), -1
    )
    segments = (
        filter_valid_prices(nav_history)
        .groupBy("scheme_code", nav_month, until_month.alias("until"))
        .agg(first_price().alias("first"), last_price().alias("last"))
    )
    # A segment can supply its own month's close and the lookback start of months up to ``until``.
    month = col("month")
    latest_first = Window.partitionBy("scheme_code").orderBy(month.desc())
    has_next_month = lag(month).over(latest_first) == add_months(month, 1)
    next_close = when(has_next_month, lag("close").over(latest_first))
    return (
        segments.withColumn("month", explode(array("own_month", "until")))
        .repartition("scheme_code")
        .groupBy("scheme_code", "month")
        .agg(
            F.max(when(month == col("until"), col("first"))).alias("first"),
            F.max(when(month == col("own_month"), col("last")))["nav"].alias("close"),
        )
        .select(
            "scheme_code",
            "month",
            (col("close") / F.max("first").over(latest_first)["nav"]).alias("momentum"),
            coalesce(next_close / col("close"), lit(1.0)).alias("growth"),
        )
        .filter(col("momentum").isNotNull())
    )


def backtest_momentum_strategy(
    nav_history: DataFrame, as_of: date, lookback_days: int, top_n: int
) -> DataFrame:
    """Compare portfolio and market growth for each holding month through the month of ``as_of``.

    Portfolio growth is the mean over the previous month's ``top_n`` schemes by momentum. Market
    growth is the median over all schemes ranked that month. Both are also compounded from 100.
    """
    momentum = compute_monthly_momentum(nav_history, lookback_days)
    candidates = materialize(
        momentum.filter(col("month") < as_of.replace(day=1)), "standings"
    )
    max_month_rows = (
        candidates.groupBy("month").count().agg(F.max("count")).first()[0] or 0
    )

    last_held_month = lag("month").over(
        Window.partitionBy("scheme_code").orderBy("month")
    )
    portfolio = (
        top_n_per_group(candidates, ["month"], [desc("momentum"), "scheme_code"], top_n)
        .withColumn("is_new", ~last_held_month.eqNullSafe(add_months("month", -1)))
        .groupBy("month")
        .agg(count_if("is_new").alias("new"), avg("growth").alias("mean"))
    )
    market = compute_exact_medians(candidates, ["month"], "growth", max_month_rows)
    # An unpartitioned window is safe here: its input has only one row per month.
    cumulative_window = Window.orderBy("month")
    return portfolio.join(market, "month").select(
        add_months("month", 1).alias("month_start"),
        col("new").cast("int").alias("new_holdings"),
        col("mean").alias("portfolio_growth"),
        col("median").alias("market_growth"),
        (INDEX_BASE * product("mean").over(cumulative_window)).alias("portfolio_level"),
        (INDEX_BASE * product("median").over(cumulative_window)).alias("market_level"),
    )

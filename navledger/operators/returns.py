"""Compute point-to-point returns and rank schemes by them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    element_at,
    explode,
    floor,
    get,
    least,
    lit,
    rank,
    sequence,
    signum,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from navledger.functions.finance import (
    DAYS_PER_YEAR,
    annual_percentage,
    array_sum,
    solve_annuity_growth,
    return_percentage,
)
from navledger.operators.frames import union_tables
from navledger.operators.joins import is_broadcastable
from navledger.operators.prices import (
    daily_prices,
    filter_dated_rows,
    first_price,
    filter_date_range,
    last_price,
    get_lookback_start,
    filter_valid_prices,
    aggregate_yearly_prices,
)
from navledger.operators.ranks import top_n_per_group
from navledger.session import materialize

MIN_DAYS_TO_ANNUALISE = 360


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: highest return first, nulls last, then lowest code."""
    return [desc_nulls_last("return_percentage"), asc("scheme_code")]


def deduplicate_schemes(schemes: DataFrame) -> DataFrame:
    """Return one row per scheme code, keeping the lexicographically greatest name."""
    return schemes.groupBy("scheme_code").agg(F.max("scheme_name").alias("scheme_name"))


def compute_endpoint_returns(dated_prices: DataFrame, cutoff: date) -> DataFrame:
    """Compute each scheme's first price on or after ``cutoff``, latest price and return.

    Uses a single aggregation with two rows of state per scheme, so it supports batch and streaming.
    The start is null for a scheme with no rows on or after the cutoff.
    """
    return (
        dated_prices.groupBy("scheme_code")
        .agg(
            first_price(among=col("nav_date") >= cutoff).alias("start"),
            last_price().alias("latest"),
        )
        .select(
            "scheme_code",
            col("start.nav_date").alias("start_date"),
            col("start.nav").alias("start_nav"),
            col("latest.nav_date").alias("latest_date"),
            col("latest.nav").alias("latest_nav"),
            return_percentage(col("start.nav"), col("latest.nav")).alias(
                "return_percentage"
            ),
        )
    )


def compute_returns_since(nav_history: DataFrame, cutoff: date) -> DataFrame:
    """Apply :func:`compute_endpoint_returns` to schemes with rows on or after ``cutoff``.

    Their latest prices also fall in that range, so older rows are never read.
    """
    return compute_endpoint_returns(
        filter_date_range(filter_dated_rows(nav_history), cutoff), cutoff
    )


def listed_returns(
    nav_history: DataFrame, schemes: DataFrame, cutoff: date
) -> DataFrame:
    """Return :func:`compute_returns_since` for the listed schemes, with their names."""
    return deduplicate_schemes(schemes).join(
        compute_returns_since(nav_history, cutoff), "scheme_code"
    )


def select_top_returns(returns: DataFrame, n: int) -> DataFrame:
    """Select the top ``n`` rows of :func:`listed_returns` by return."""
    ranked = returns.orderBy(*ranking_order()).limit(n)
    return ranked.select("scheme_code", "scheme_name", "return_percentage")


def select_endpoint_rows(prices: DataFrame, *endpoints: str) -> DataFrame:
    """Select all rows on each scheme's first (``start``) or last (``latest``) day, with duplicates.

    The ``endpoint`` column labels each row. The full table is never shuffled: the endpoint dates
    are broadcast if small enough, and otherwise joined only to each input partition's candidates.
    """
    prices = prices.select("scheme_code", "nav_date", "nav")
    date_bounds = prices.groupBy("scheme_code").agg(
        F.min("nav_date").alias("start"), F.max("nav_date").alias("latest")
    )
    dates = date_bounds.unpivot("scheme_code", endpoints, "endpoint", "nav_date")
    if is_broadcastable(prices) or is_broadcastable(
        dates := materialize(dates, "days")
    ):
        return prices.join(broadcast(dates), ["scheme_code", "nav_date"])
    candidates = union_tables(
        *[_select_partition_endpoints(prices, endpoint) for endpoint in endpoints]
    )
    return candidates.join(dates, ["scheme_code", "nav_date", "endpoint"], "left_semi")


def _select_partition_endpoints(prices: DataFrame, endpoint: str) -> DataFrame:
    """Select endpoint rows within each input partition. Spark filters them before the shuffle."""
    date_order = asc("nav_date") if endpoint == "start" else desc("nav_date")
    partition_window = Window.partitionBy("scheme_code", "partition").orderBy(
        date_order
    )
    return (
        prices.withColumn("partition", spark_partition_id())
        .withColumn("rank", rank().over(partition_window))
        .filter(col("rank") == 1)
        .select(*prices.columns, lit(endpoint).alias("endpoint"))
    )


def select_top_returns_with_duplicates(
    nav_history: DataFrame, schemes: DataFrame, cutoff: date, n: int
) -> DataFrame:
    """Select the top ``n`` combinations of start row, latest row and scheme list row by return.

    Duplicates cause join fan-out, but the full Cartesian product is never built. Identical rows
    collapse into a ``copies`` count, and only prices and names that can reach the top ``n`` remain.
    """
    capped_count = least(count("*"), lit(n)).alias("copies")
    endpoints = select_endpoint_rows(
        filter_date_range(filter_dated_rows(nav_history), cutoff), "start", "latest"
    )
    prices = _collect_extreme_prices(
        endpoints.groupBy("scheme_code", "endpoint", "nav").agg(capped_count), n
    )

    name_order = asc_nulls_last("scheme_name")
    name_counts = schemes.groupBy("scheme_code", "scheme_name").agg(capped_count)
    fan_out = col("start.copies") * col("latest.copies") * col("copies")
    return (
        prices.join(
            top_n_per_group(name_counts, ["scheme_code"], [name_order], n),
            "scheme_code",
        )
        .withColumn("start", explode("start"))
        .withColumn("latest", explode("latest"))
        .withColumn(
            "return_percentage", return_percentage(col("start.nav"), col("latest.nav"))
        )
        .withColumn("repeat", explode(sequence(lit(1), least(fan_out, lit(n)))))
        .orderBy(*ranking_order(), name_order)
        .limit(n)
        .select("scheme_code", "scheme_name", "return_percentage")
    )


def _collect_extreme_prices(prices: DataFrame, n: int) -> DataFrame:
    """Collect arrays of the ``start`` and ``latest`` prices that can yield a scheme's top returns.

    For prices of a given sign, the return is monotonic in each price, so the top ``n`` returns
    come from the ``n`` lowest and ``n`` highest prices of each sign.
    """
    prices_by_direction = prices.select(
        "*", signum("nav").alias("sign"), explode(lit([1, -1])).alias("direction")
    )
    extremes = top_n_per_group(
        prices_by_direction,
        ["scheme_code", "endpoint", "sign", "direction"],
        [col("nav") * col("direction")],
        n,
    )

    def collect_prices(endpoint: str) -> Column:
        price = when(col("endpoint") == endpoint, struct("nav", "copies"))
        return collect_set(price).alias(endpoint)

    return extremes.groupBy("scheme_code").agg(
        collect_prices("start"), collect_prices("latest")
    )


def compute_year_end_returns(nav_history: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each scheme's trailing return as of 31 December for every year it has prices.

    Prices are pre-aggregated into date segments that share the same lookback periods, about two
    per year. Only these segments, not the raw prices, are exploded to each applicable year end.
    """
    price_year = year("nav_date").alias("own_year")
    last_lookback_year = (year(date_add("nav_date", lookback_days + 1)) - 1).alias(
        "until"
    )
    segments = (
        filter_valid_prices(nav_history)
        .groupBy("scheme_code", price_year, last_lookback_year)
        .agg(first_price().alias("first"), last_price().alias("last"))
        .filter(col("own_year") <= col("until"))
    )
    return (
        segments.withColumn("nav_year", explode(sequence("own_year", "until")))
        .groupBy("scheme_code", "nav_year")
        .agg(F.max("first").alias("start"), F.max("last").alias("end"))
        .filter(year("end.nav_date") == col("nav_year"))
        .select(
            "nav_year",
            "scheme_code",
            return_percentage(col("start.nav"), col("end.nav")).alias(
                "return_percentage"
            ),
        )
    )


def compute_calendar_year_returns(nav_history: DataFrame) -> DataFrame:
    """Compute each scheme's calendar-year returns, from the previous year's close if available."""
    base_nav = coalesce("year_before.nav", "first.nav")
    return aggregate_yearly_prices(nav_history).select(
        "scheme_code",
        "nav_year",
        coalesce("year_before.nav_date", "first.nav_date").alias("base_date"),
        base_nav.alias("base_nav"),
        col("last.nav_date").alias("end_date"),
        col("last.nav").alias("end_nav"),
        return_percentage(base_nav, col("last.nav")).alias("return_percentage"),
    )


def compute_trailing_returns(
    nav_history: DataFrame, as_of: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute each scheme's total and annualised return for each lookback ending on ``as_of``.

    Lookbacks are nested, so prices are pre-aggregated by the shortest lookback that contains them,
    and only those few rows are exploded to the longer lookbacks.
    """
    shortest_lookback = coalesce(
        *[
            when(col("nav_date") >= get_lookback_start(as_of, n), n)
            for n in sorted(lookbacks)
        ]
    )
    matching_lookbacks = F.filter(
        lit(list(lookbacks)), lambda days: days >= col("shortest")
    )
    start_nav = col("start.nav")
    end_nav = col("end.nav")
    days = datediff("end.nav_date", "start.nav_date")
    return (
        filter_date_range(
            filter_valid_prices(nav_history),
            get_lookback_start(as_of, max(lookbacks)),
            as_of,
        )
        .groupBy("scheme_code", shortest_lookback.alias("shortest"))
        .agg(first_price().alias("first"), last_price().alias("last"))
        .withColumn("lookback_days", explode(matching_lookbacks))
        .groupBy("scheme_code", "lookback_days")
        .agg(F.max("first").alias("start"), F.max("last").alias("end"))
        .select(
            "scheme_code",
            "lookback_days",
            col("start.nav_date").alias("start_date"),
            col("end.nav_date").alias("end_date"),
            return_percentage(start_nav, end_nav).alias("return_percentage"),
            when(
                days >= MIN_DAYS_TO_ANNUALISE,
                annual_percentage(start_nav, end_nav, days),
            ).alias("annual_percentage"),
        )
    )


def summarise_rolling_returns(
    nav_history: DataFrame, period_days: int, slack_days: int
) -> DataFrame:
    """Summarise each scheme's distribution of rolling returns, one period ending per price date.

    A period starts at the first price on or after the date ``period_days`` before its end. It is
    skipped if that price is more than ``slack_days`` after that date.
    """
    start_window = (
        Window.partitionBy("scheme_code")
        .orderBy(unix_date("nav_date"))
        .rangeBetween(-period_days, slack_days - period_days)
    )
    period_return = return_percentage(col("start_nav"), col("nav"))
    returns = col("returns")
    num_periods = col("periods")
    middle_returns = [
        get(returns, floor((num_periods - offset) / 2).cast("int")) for offset in (1, 0)
    ]
    return (
        daily_prices(nav_history)
        .withColumn("start_nav", F.first("nav").over(start_window))
        .filter(col("start_nav").isNotNull())
        .groupBy("scheme_code")
        .agg(
            count("*").alias("periods"),
            count_if(col("nav") < col("start_nav")).alias("losing_periods"),
            sort_array(collect_list(period_return)).alias("returns"),
        )
        .select(
            "scheme_code",
            "periods",
            "losing_periods",
            element_at(returns, 1).alias("worst_return"),
            (middle_returns[0] / 2 + middle_returns[1] / 2).alias("median_return"),
            element_at(returns, -1).alias("best_return"),
        )
    )


def compute_instalment_returns(
    nav_history: DataFrame,
    first: date,
    last: date,
    instalment: float,
    min_purchases: int,
) -> DataFrame:
    """Compute the final value and annual growth of a monthly investment plan in each scheme.

    The plan invests ``instalment`` at the first price of each month.
    """
    monthly_prices = (
        filter_date_range(filter_valid_prices(nav_history), first, last)
        .groupBy("scheme_code", trunc("nav_date", "month"))
        .agg(first_price().alias("first"), last_price().alias("last"))
    )
    investment_plans = monthly_prices.groupBy("scheme_code").agg(
        sort_array(collect_list(struct("first.nav_date", "first.nav"))).alias("bought"),
        F.max("last").alias("end"),
    )
    end_date = col("end.nav_date")
    end_nav = col("end.nav")

    def sum_growth_factors(purchases: Column) -> Column:
        return array_sum(
            transform(purchases, lambda purchase: end_nav / purchase["nav"])
        )

    # Exclude end-date purchases when solving for the rate: their value equals cost at any rate.
    prior_purchases = F.filter(
        "bought", lambda purchase: purchase["nav_date"] < end_date
    )
    years_held = transform(
        prior_purchases, lambda p: datediff(end_date, p["nav_date"]) / DAYS_PER_YEAR
    )
    return (
        investment_plans.filter(size("bought") >= min_purchases)
        .withColumns(
            {"years": years_held, "worth": sum_growth_factors(prior_purchases)}
        )
        .select(
            "scheme_code",
            size("bought").alias("purchases"),
            end_date.alias("end_date"),
            (sum_growth_factors(col("bought")) * instalment).alias("final_value"),
            solve_annuity_growth(col("years"), col("worth")).alias("annual_growth"),
        )
    )

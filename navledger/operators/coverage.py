"""Scheme coverage checks: date ranges, gaps, staleness and cross-table reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
    year,
)

from navledger.functions.finance import weekdays_between
from navledger.operators.frames import union_tables
from navledger.operators.joins import join_lookup
from navledger.operators.prices import (
    filter_date_range,
    is_valid_price,
    filter_valid_prices,
)


def compute_date_bounds(nav_history: DataFrame, cutoff: date) -> DataFrame:
    """Return each scheme's date range, with row and distinct date counts from ``cutoff`` onward.

    Distinct dates are counted with 64-day bitmaps, so the shuffle carries one row per bitmap
    instead of one per date.
    """
    epoch_day = unix_date("nav_date")
    is_recent = col("nav_date") >= cutoff
    day_bit = expr("shiftleft(1L, unix_date(nav_date) & 63)")
    bitmaps = (
        nav_history.filter(col("scheme_code").isNotNull())
        .groupBy("scheme_code", shiftright(epoch_day, 6))
        .agg(
            F.min("nav_date").alias("first"),
            F.max("nav_date").alias("last"),
            F.min(when(is_recent, col("nav_date"))).alias("first_recent"),
            count_if(is_recent).alias("recent_rows"),
            bit_or(when(is_recent, day_bit).otherwise(0)).alias("recent_days"),
        )
    )
    return bitmaps.groupBy("scheme_code").agg(
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.min("first_recent").alias("lookback_first_date"),
        F.sum("recent_rows").alias("lookback_rows"),
        F.sum(bit_count("recent_days")).alias("lookback_days"),
    )


def find_price_gaps(nav_history: DataFrame, max_gap_days: int) -> DataFrame:
    """Find consecutive price dates of a scheme that are more than ``max_gap_days`` apart.

    Such a gap cannot fit inside a bucket of ``max_gap_days + 1`` days, so only the first and last
    price dates of each bucket are shuffled.
    """
    date_bucket = floor(unix_date("nav_date") / (max_gap_days + 1))
    scheme_window = Window.partitionBy("scheme_code").orderBy("date_after")
    date_before = col("date_before")
    date_after = col("date_after")
    return (
        filter_valid_prices(nav_history)
        .groupBy("scheme_code", date_bucket)
        .agg(F.min("nav_date").alias("date_after"), F.max("nav_date").alias("last"))
        .select(
            "scheme_code",
            lag("last").over(scheme_window).alias("date_before"),
            "date_after",
        )
        .withColumn("gap_days", datediff(date_after, date_before))
        .filter(col("gap_days") > max_gap_days)
        .withColumn("missing_weekdays", weekdays_between(date_before, date_after))
    )


def find_stale_listings(
    schemes: DataFrame, nav_history: DataFrame, as_of: date, max_age_days: int
) -> DataFrame:
    """Find listed schemes whose latest price on or before ``as_of`` is stale or missing.

    ``live_loads`` counts the load dates on which a live load delivered that same price date.
    """
    live_load_date = when(col("is_live"), col("load_date")).alias("live_load")
    max_nav_date = col("reach")
    last_prices = (
        filter_date_range(filter_valid_prices(nav_history), last=as_of)
        .groupBy("scheme_code", live_load_date)
        .agg(F.max("nav_date").alias("reach"))
        .withColumn(
            "last_date", F.max(max_nav_date).over(Window.partitionBy("scheme_code"))
        )
        .groupBy("scheme_code", "last_date")
        .agg(
            count(when(max_nav_date == col("last_date"), col("live_load"))).alias(
                "live_loads"
            )
        )
    )
    return (
        schemes.select("scheme_code")
        .dropna()
        .distinct()
        .join(last_prices, "scheme_code", "left")
        .select(
            "scheme_code",
            "last_date",
            datediff(lit(as_of), "last_date").alias("days_stale"),
            coalesce("live_loads", lit(0)).alias("live_loads"),
        )
        .filter(col("last_date").isNull() | (col("days_stale") > max_age_days))
    )


def count_stored_rows(
    nav_history: DataFrame, metadata: DataFrame, status: DataFrame
) -> DataFrame:
    """Count the history, live, metadata and status rows for each scheme."""
    price_kind = when(col("is_live"), "live").otherwise("history")
    combined = union_tables(
        nav_history.select("scheme_code", price_kind.alias("kind")),
        metadata.select("scheme_code", lit("metadata").alias("kind")),
        status.select("scheme_code", lit("status").alias("kind")),
    )
    kinds = ("history", "live", "metadata", "status")
    return combined.groupBy("scheme_code").agg(
        *[count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in kinds]
    )


def summarize_scheme_data(
    nav_history: DataFrame, metadata: DataFrame, status: DataFrame
) -> DataFrame:
    """Return row counts, latest date, sum of positive prices and name per code, including null."""
    combined = union_tables(
        nav_history,
        metadata.select("scheme_code", "scheme_name"),
        status.select("scheme_code", lit(True).alias("is_status")),
    )
    return combined.groupBy("scheme_code").agg(
        count_if(~col("is_live")).alias("history_rows"),
        count_if("is_live").alias("live_rows"),
        count_if("is_status").alias("status_rows"),
        F.max("nav_date").alias("last_date"),
        F.sum(when(is_valid_price(), col("nav"))).alias("nav_sum"),
        F.max("scheme_name").alias("scheme_name"),
    )


def compare_priced_days(
    before: DataFrame, after: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compare price date counts between two price table snapshots for each scheme in ``codes``.

    ``codes`` must be materialized.
    """
    combined = union_tables(
        before.withColumn("old", lit(True)), after.withColumn("old", lit(False))
    )
    price_dates = filter_valid_prices(combined).select("scheme_code", "nav_date", "old")
    return (
        join_lookup(price_dates, codes.select("scheme_code"), ["scheme_code"], "semi")
        .groupBy("scheme_code", "nav_date")
        .agg(bool_or("old").alias("before"), bool_or(~col("old")).alias("after"))
        .groupBy("scheme_code")
        .agg(
            count_if("before").alias("days_before"),
            count_if("after").alias("days_after"),
            count_if(~col("before")).alias("days_gained"),
        )
    )


def check_table_presence(
    schemes: DataFrame, metadata: DataFrame, status: DataFrame, nav_history: DataFrame
) -> DataFrame:
    """Report which of the four tables contain each scheme code, with its price row counts.

    The tables are unioned and aggregated once, which avoids join fan-out on duplicate keys.
    """
    has_crawl_flag = col("crawled_historical_data").isNotNull()
    combined = union_tables(
        nav_history.select("scheme_code", "is_live"),
        schemes.select("scheme_code", lit(True).alias("is_listed")),
        metadata.select("scheme_code", lit(True).alias("has_metadata")),
        status.select("scheme_code", has_crawl_flag.alias("has_status")),
    )
    missed_backfill = col("is_listed") & col("has_status") & (col("history_rows") == 0)
    return (
        combined.filter(col("scheme_code").isNotNull())
        .groupBy("scheme_code")
        .agg(
            *[
                (count_if(c) > 0).alias(c)
                for c in ("is_listed", "has_metadata", "has_status")
            ],
            count_if(~col("is_live")).alias("history_rows"),
            count_if("is_live").alias("live_rows"),
        )
        .withColumn("missed_backfill", missed_backfill)
    )


def survival_by_launch_year(nav_history: DataFrame, as_of: date) -> DataFrame:
    """Compute yearly survival per launch cohort, counting schemes priced in that year or later."""
    lifetimes = (
        filter_date_range(filter_valid_prices(nav_history), last=as_of)
        .groupBy("scheme_code")
        .agg(
            year(F.min("nav_date")).alias("launch_year"),
            year(F.max("nav_date")).alias("final_year"),
        )
        .groupBy("launch_year", "final_year")
        .count()
    )
    survivor_count = when(col("final_year") >= col("nav_year"), col("count")).otherwise(
        0
    )
    return (
        lifetimes.withColumn(
            "nav_year", explode(sequence("launch_year", lit(as_of.year)))
        )
        .groupBy("launch_year", "nav_year")
        .agg(F.sum("count").alias("launched"), F.sum(survivor_count).alias("surviving"))
        .withColumn("survival_share", col("surviving") / col("launched"))
    )

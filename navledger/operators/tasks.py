"""Plan crawl tasks, convert them to and from queue messages, and map them to API requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    inline,
    lit,
    when,
    xxhash64,
)

from navledger.functions.json_documents import decode_task, encode_task
from navledger.functions.names import landed_file_name, url_path
from navledger.operators.coverage import find_price_gaps
from navledger.operators.prices import is_valid_price


def plan_tasks(listings: DataFrame, status: DataFrame, *extra_keys: str) -> DataFrame:
    """Plan one task per listed scheme code and ``extra_keys`` value, with ``crawl_historical``.

    A scheme needs a full backfill until it has a non-null flag in the status table, regardless of
    the flag's value. Both sides are deduplicated before the join.
    """
    loaded = (
        status.filter(col("crawled_historical_data").isNotNull())
        .select("scheme_code", lit(True).alias("is_loaded"))
        .distinct()
    )
    return (
        listings.filter(col("scheme_code").isNotNull())
        .select("scheme_code", *extra_keys)
        .distinct()
        .join(loaded, "scheme_code", "left")
        .select(
            "scheme_code",
            *extra_keys,
            col("is_loaded").isNull().alias("crawl_historical")
        )
    )


def select_priority_tasks(tasks: DataFrame, max_tasks: int) -> DataFrame:
    """Select the first ``max_tasks`` tasks: backfills before latest prices, then by scheme code."""
    return tasks.orderBy(desc("crawl_historical"), "scheme_code").limit(max_tasks)


def plan_repair_tasks(
    tasks: DataFrame, nav_history: DataFrame, max_gap_days: int
) -> DataFrame:
    """Plan backfills for schemes marked as loaded that have ``no_history`` or gaps (``holes``)."""
    gaps = (
        find_price_gaps(nav_history, max_gap_days)
        .groupBy("scheme_code")
        .agg(F.sum("missing_weekdays").alias("missing_weekdays"))
    )
    history_counts = nav_history.filter(~col("is_live")).groupBy("scheme_code").count()
    reason = (
        when(col("count").isNull(), "no_history")
        .when(col("missing_weekdays").isNotNull(), "holes")
        .alias("reason")
    )
    return (
        tasks.filter(~col("crawl_historical"))
        .join(history_counts, "scheme_code", "left")
        .join(gaps, "scheme_code", "left")
        .select(
            "scheme_code",
            lit(True).alias("crawl_historical"),
            reason,
            "missing_weekdays",
        )
        .dropna(subset="reason")
    )


def plan_damaged_history_tasks(
    tasks: DataFrame, nav_history: DataFrame, max_gap_days: int
) -> DataFrame:
    """Plan backfills for schemes marked as loaded whose history is incomplete or invalid.

    ``reason`` is the first match among ``missing``, ``gap`` and ``bad_row`` (a row with a null
    date or an invalid price).
    """
    is_valid = (col("nav_date").isNotNull() & is_valid_price()).eqNullSafe(True)
    histories = nav_history.filter(~col("is_live")).groupBy("scheme_code")
    gaps = find_price_gaps(nav_history, max_gap_days).groupBy("scheme_code")
    reason = (
        when(col("is_sound").isNull(), "missing")
        .when(col("gaps").isNotNull(), "gap")
        .when(~col("is_sound"), "bad_row")
        .alias("reason")
    )
    return (
        tasks.filter(~col("crawl_historical"))
        .join(
            histories.agg(bool_and(is_valid).alias("is_sound")), "scheme_code", "left"
        )
        .join(gaps.agg(count("*").alias("gaps")), "scheme_code", "left")
        .select("scheme_code", lit(True).alias("crawl_historical"), reason)
        .dropna(subset="reason")
    )


def to_queue_messages(tasks: DataFrame, purpose: str) -> DataFrame:
    """Convert tasks to the ``crawl_messages`` schema, timestamped at the start of ``run_date``.

    The message ID is a hash of the purpose, run date and scheme, so it is stable across reruns.
    """
    return with_messages(tasks).select(
        xxhash64(lit(purpose), "run_date", "scheme_code").alias("message_id"),
        col("run_date").cast("timestamp_ntz").alias("sent_at"),
        col("message").alias("body"),
    )


def with_messages(tasks: DataFrame) -> DataFrame:
    """Add each task's JSON ``message``."""
    return tasks.withColumn(
        "message", encode_task(col("scheme_code"), col("crawl_historical"))
    )


def with_requests(tasks: DataFrame, date_column: str) -> DataFrame:
    """Add each task's ``fetch_date`` (from ``date_column``), ``url_path`` and ``file_name``."""
    code = col("scheme_code")
    is_historical = col("crawl_historical")
    fetch_date = col(date_column).cast("date")
    return tasks.withColumns(
        {
            "fetch_date": fetch_date,
            "url_path": url_path(code, is_historical),
            "file_name": landed_file_name(code, ~is_historical, fetch_date),
        }
    )


def decode_messages(messages: DataFrame, fetch_date: date | None = None) -> DataFrame:
    """Decode and deduplicate messages into tasks with request columns.

    The scheme code, URL path and file name are null if a message cannot be decoded.
    ``fetch_date`` defaults to the date each message was sent.
    """
    tasks = messages.select(
        "message_id",
        "sent_at",
        col("body").alias("message"),
        inline(array(decode_task(col("body")))),
    )
    fetch_date_col = lit(fetch_date) if fetch_date else col("sent_at")
    return with_requests(
        tasks.distinct().withColumn("fetch_date", fetch_date_col), "fetch_date"
    )

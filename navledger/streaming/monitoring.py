"""Streaming jobs that monitor the crawler's request health and task latency."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, unix_date

from navledger.operators.frames import union_tables
from navledger.operators.latency import match_first_replies
from navledger.operators.ranks import top_n_per_group
from navledger.operators.replies import aggregate_hourly_health
from navledger.operators.tasks import decode_messages
from navledger.operators.time_spans import TimeSpan
from navledger.session import run_concurrently, ensure_parallelism
from navledger.sources.batch_table import format_batch_name
from navledger.sources.store import Store
from navledger.sources.tables import FILES_PER_BATCH, stream_table
from navledger.streaming.sinks import (
    UpsertTable,
    process_available_batches,
    upsert_streaming_aggregate,
)

# How long the queue retains an unprocessed task.
QUEUE_RETENTION = timedelta(seconds=86_400)

QUEUED_TASK_SCHEMA = "message_id BIGINT, url_path STRING, sent_at TIMESTAMP_NTZ"
RESPONSE_SCHEMA = "url_path STRING, requested_at TIMESTAMP_NTZ, response_id BIGINT"
MATCH_SCHEMA = f"{QUEUED_TASK_SCHEMA}, requested_at TIMESTAMP_NTZ, response_id BIGINT"


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly metrics for attempts, timeouts, throttling, errors and response time.

    Late rows count toward their event-time hour, so state is never evicted (48 rows per day).
    """
    hourly_df = aggregate_hourly_health(
        stream_table(spark, data_dir, "nav_responses", files_per_batch)
    )
    key_cols = ["request_date", "request_hour", "endpoint"]
    return upsert_streaming_aggregate(
        hourly_df, key_cols, Store(spark, store_dir), "fetch_health"
    )


def _get_earliest_match(matches: DataFrame) -> DataFrame:
    order_by = [asc_nulls_last("requested_at"), "response_id"]
    return top_n_per_group(matches, ["message_id"], order_by, 1).drop("place")


def stream_task_latency(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each queued task to its first successful response and compute the latency.

    Tasks and responses may arrive late or out of order, so both are persisted in narrow state
    tables. Each micro-batch recomputes matches only for the time range its rows can affect.
    """
    store = Store(spark, store_dir)
    tasks_table = store.table("queued_tasks", QUEUED_TASK_SCHEMA)
    responses_table = store.table("served_paths", RESPONSE_SCHEMA)
    key_cols = ["message_id"]
    sent_day = unix_date(col("sent_at").cast("date"))
    matches_table = UpsertTable(
        store.table("task_latency", MATCH_SCHEMA),
        key_cols,
        _get_earliest_match,
        sent_day,
    )

    def match_batch(events_df: DataFrame, batch_id: int) -> None:
        batch_span = TimeSpan.of(
            events_df.select(coalesce("sent_at", "requested_at").alias("at")), "at"
        )
        if batch_span is None:
            return
        batch_name = format_batch_name(batch_id)
        messages_df = events_df.select("message_id", "sent_at", "body").dropna(
            subset="message_id"
        )
        new_messages_df = tasks_table.unseen(
            ensure_parallelism(messages_df), ["message_id"], batch_span.holds("sent_at")
        )
        run_concurrently(
            spark,
            partial(
                tasks_table.write_once,
                decode_messages(new_messages_df).dropna(subset="url_path"),
                batch_name,
            ),
            partial(
                responses_table.write_once,
                events_df.dropna(subset="response_id"),
                batch_name,
            ),
        )
        affected_span = batch_span.widened(QUEUE_RETENTION)
        tasks_df = tasks_table.read().filter(affected_span.holds("sent_at"))
        responses_df = responses_table.read().filter(
            affected_span.holds("requested_at")
        )
        matches_table.upsert(
            match_first_replies(tasks_df, responses_df, QUEUE_RETENTION), batch_id
        )

    successful_responses_df = (
        stream_table(spark, data_dir, "nav_responses", files_per_batch)
        .filter(col("http_status") == 200)
        .select("url_path", "requested_at", "response_id")
    )
    queue_df = stream_table(spark, data_dir, "crawl_messages", files_per_batch)
    process_available_batches(
        union_tables(queue_df, successful_responses_df),
        store.checkpoint_folder("task_latency"),
        match_batch,
    )

    wait_seconds = (
        (col("requested_at") - col("sent_at")).cast("interval second").cast("bigint")
    )
    return (
        matches_table.read()
        .withColumn("wait_seconds", wait_seconds)
        .drop("sent_at", "requested_at")
    )

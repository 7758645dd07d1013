"""Streaming jobs that plan and run the crawl as scheme lists and queue messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from navledger.operators.scheme_lists import entries, is_valid_page
from navledger.operators.tasks import plan_tasks
from navledger.operators.time_spans import within_span_of
from navledger.plans.crawling import DAILY, enqueue, process_messages
from navledger.sources.batch_table import format_batch_name
from navledger.sources.service import RecordedService, choose_service
from navledger.sources.store import Store
from navledger.sources.tables import FILES_PER_BATCH, read_table, stream_table
from navledger.streaming.sinks import process_available_batches

LIST_TASK_SCHEMA = "scheme_code BIGINT, crawl_historical BOOLEAN, run_date DATE"


def stream_crawl_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    service_url: str | None = None,
    recordings_dir: str | None = None,
) -> DataFrame:
    """Consume the task queue and return the latest landed response and task count per file name.

    ``data_dir`` may be the root of a store whose queue the planners populate. Responses come from
    ``service_url`` if set, otherwise from recordings. Redelivered messages are deduplicated no
    matter how late they arrive.
    """
    store = Store(spark, store_dir)
    service = choose_service(RecordedService(recordings_dir or data_dir), service_url)
    process_available_batches(
        stream_table(spark, data_dir, "crawl_messages", files_per_batch),
        store.checkpoint_folder("crawl"),
        lambda messages_df, _: process_messages(store, messages_df, service),
    )
    task_counts_df = (
        store.handled.read()
        .filter(col("outcome") == "landed")
        .groupBy("file_name")
        .agg(count("*").alias("task_count"))
    )
    return store.landing().drop("body").join(task_counts_df, "file_name")


def stream_plan_on_new_list(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Plan a crawl for every scheme list as its pages arrive, and return the tasks by run date.

    There is no last-page marker, so tasks are written incrementally. An invalid page, whenever it
    arrives, invalidates its list and excludes all tasks for that date. Tasks already enqueued stay
    in the queue, since their schemes came from valid pages.
    """
    store = Store(spark, store_dir)
    tasks_table = store.table(
        "list_tasks", LIST_TASK_SCHEMA, partition_by=("run_date",)
    )
    invalid_lists_table = store.table("spoiled_lists", "run_date DATE")
    status_df = read_table(spark, data_dir, "historical_data_status")

    def exclude_invalid_lists(df: DataFrame) -> DataFrame:
        return df.join(invalid_lists_table.read(), "run_date", "left_anti")

    def plan_batch(pages_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        dated_df = pages_df.withColumn("run_date", col("fetch_date"))
        invalid_lists_table.write_once(
            dated_df.filter(~is_valid_page()).select("run_date").distinct(), batch_name
        )

        schemes_df = entries(pages_df).withColumnRenamed("fetch_date", "run_date")
        planned_df = exclude_invalid_lists(
            plan_tasks(schemes_df, status_df, "run_date")
        )
        new_tasks_df = tasks_table.unseen(
            planned_df,
            ["run_date", "scheme_code"],
            within_span_of(dated_df, "run_date"),
        )
        tasks_table.write_once(new_tasks_df, batch_name)
        enqueue(store, tasks_table.read_batch(batch_name), DAILY)

    pages_df = stream_table(spark, data_dir, "list_responses", files_per_batch)
    process_available_batches(
        pages_df, store.checkpoint_folder("list_tasks"), plan_batch
    )
    return exclude_invalid_lists(tasks_table.read())

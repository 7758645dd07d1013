"""Plan crawl tasks, enqueue them in the store, and fetch their responses."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from navledger.defaults import RUN_DATE
from navledger.operators import scheme_lists
from navledger.operators.coverage import compare_priced_days
from navledger.operators.joins import join_lookup
from navledger.operators.tasks import (
    to_queue_messages,
    plan_damaged_history_tasks,
    decode_messages,
    select_priority_tasks,
    plan_tasks,
    plan_repair_tasks,
    with_messages,
)
from navledger.operators.time_spans import TimeSpan, within_span_of
from navledger.plans.lists import apply_latest_list
from navledger.plans.loading import load_replies
from navledger.session import run_concurrently, materialize, ensure_parallelism
from navledger.sources.http_client import HttpSettings
from navledger.sources.service import (
    REQUEST_KEY,
    LatestRecordedService,
    PriceService,
    RecordedService,
    choose_service,
)
from navledger.sources.store import STORED_TABLES, Store
from navledger.sources.tables import open_store, read_table

# A scheme can have at most one queued task per day for each of these purposes.
DAILY, REPAIR = "daily", "repair"


def plan_daily_tasks(
    schemes: DataFrame, status: DataFrame, run_date: date
) -> DataFrame:
    """Return one task per listed scheme for ``run_date``, in the store's task table schema."""
    return with_messages(plan_tasks(schemes, status)).withColumn(
        "run_date", lit(run_date)
    )


def enqueue(store: Store, tasks: DataFrame, purpose: str) -> None:
    """Append tasks to the store's queue as messages, skipping any that are already queued."""
    messages = to_queue_messages(tasks, purpose)
    time_filter = within_span_of(messages, "sent_at")
    store.queue.append(store.queue.unseen(messages, ["message_id"], time_filter))


def _with_outcomes(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each task's ``outcome``, with a ``response_id`` on success or a ``reason`` on failure."""
    bad_task = when(col("url_path").isNull(), "bad_task")
    has_landed = col("failure").isNull()
    responses = responses.select(*REQUEST_KEY, "response_id", "failure")
    return join_lookup(tasks, responses, REQUEST_KEY, "left").withColumns(
        {
            "outcome": bad_task.when(has_landed, "landed").otherwise("failed"),
            "response_id": when(has_landed, col("response_id")),
            "reason": bad_task.otherwise(col("failure")),
        }
    )


def process_messages(store: Store, messages: DataFrame, service: PriceService) -> None:
    """Fetch and land responses for messages that have not been handled yet.

    A message counts as handled, regardless of outcome, once the final write completes. An
    interrupted run is retried with the same batch ID, so nothing is lost or duplicated.
    """
    time_filter = within_span_of(messages, "sent_at")
    pending_messages = store.handled.unseen(
        ensure_parallelism(messages), ["message_id"], time_filter
    )
    tasks = materialize(
        decode_messages(pending_messages, service.fetch_date()), "tasks"
    )
    fetch_span = TimeSpan.of(
        tasks.select(col("fetch_date").cast("timestamp_ntz")), "fetch_date"
    )
    if fetch_span is None:
        return

    # Deduplicate requests across tasks with the same path and fetch date.
    batch_id = store.handled.next_batch()
    requests = (
        tasks.select("scheme_code", "file_name", *REQUEST_KEY).dropna().distinct()
    )
    store.replies.write(service.fetch(requests, fetch_span.whole_days()), batch_id)

    outcomes = _with_outcomes(tasks, store.replies.read_batch(batch_id))
    store.rejects.write(outcomes.dropna(subset="reason"), batch_id)
    store.handled.write(outcomes, batch_id)


def read_message_outcomes(store: Store) -> DataFrame:
    """Return each handled message's outcome: ``landed``, ``failed`` or ``bad_task``."""
    return store.handled.read().drop("sent_at", "fetch_date")


def plan_crawl(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Enqueue a task per listed scheme to fetch its full history if new, else its latest price."""
    store = Store(spark, store_dir)
    status = read_table(spark, data_dir, "historical_data_status")
    tasks = plan_daily_tasks(read_table(spark, data_dir, "schemes"), status, run_date)
    run_concurrently(
        spark,
        partial(store.tasks.write, tasks, str(run_date)),
        partial(enqueue, store, tasks, DAILY),
    )
    return store.tasks.read_batch(str(run_date))


def limit_crawl_tasks(
    spark: SparkSession, data_dir: str, budget: int = 50
) -> DataFrame:
    """Select up to ``budget`` tasks, prioritizing schemes whose history is not yet loaded."""
    status = read_table(spark, data_dir, "historical_data_status")
    return select_priority_tasks(
        plan_tasks(read_table(spark, data_dir, "schemes"), status), budget
    )


def plan_repair_crawl(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_gap_days: int = 14,
) -> DataFrame:
    """Enqueue backfills for schemes marked as loaded whose history is missing or has gaps.

    The daily plan never refetches these histories.
    """
    nav_history = read_table(spark, data_dir, "nav_history")
    status = read_table(spark, data_dir, "historical_data_status")
    daily_tasks = plan_tasks(read_table(spark, data_dir, "schemes"), status)
    repair_tasks = plan_repair_tasks(daily_tasks, nav_history, max_gap_days)
    queued_tasks = _enqueue_repairs(Store(spark, store_dir), repair_tasks, run_date)
    return with_messages(queued_tasks).drop("crawl_historical", "run_date")


def _enqueue_repairs(store: Store, tasks: DataFrame, run_date: date) -> DataFrame:
    tasks = materialize(tasks.withColumn("run_date", lit(run_date)), "repairs")
    enqueue(store, tasks, REPAIR)
    return tasks


def decode_crawl_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each queued message into its URL path and landing file name, without fetching."""
    tasks = decode_messages(
        ensure_parallelism(read_table(spark, data_dir, "crawl_messages"))
    )
    return tasks.select(
        "message_id", "scheme_code", "fetch_date", "url_path", "file_name"
    )


def crawl_and_land(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process queued tasks against the recorded service and return each message's outcome.

    Responses land under their file names. Failed fetches and invalid messages go to the rejects
    table.
    """
    store = Store(spark, store_dir)
    process_messages(
        store, read_table(spark, data_dir, "crawl_messages"), RecordedService(data_dir)
    )
    return read_message_outcomes(store)


def crawl_live_service(
    spark: SparkSession,
    data_dir: str,
    service_url: str | None = None,
    store_dir: str | None = None,
    requests_per_second: float = HttpSettings.requests_per_second,
    connections: int = HttpSettings.connections,
) -> DataFrame:
    """Fetch the scheme list and process queued tasks using the web service at ``service_url``.

    Each path is fetched once and dated today, even if the backlog spans several days. Without a
    URL, no requests are sent and the crawl replays the responses recorded in ``data_dir``.
    """
    service = choose_service(
        RecordedService(data_dir),
        service_url,
        requests_per_second=requests_per_second,
        connections=connections,
    )
    store = Store(spark, store_dir)
    apply_latest_list(
        store, service.fetch_list(spark, service.fetch_date() or RUN_DATE)
    )
    process_messages(store, read_table(spark, data_dir, "crawl_messages"), service)
    return read_message_outcomes(store)


def _drain_queue(store: Store, service: PriceService) -> None:
    process_messages(store, store.queue.read(), service)
    load_replies(store)


def crawl_queue(
    spark: SparkSession,
    data_dir: str,
    service_url: str | None = None,
    recordings_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Fetch and load responses for the pending tasks queued in the store at ``data_dir``.

    Responses are fetched live from ``service_url`` if set, otherwise replayed from the recordings
    for ``run_date``. Each path is fetched once. Returns outcomes and task counts by path and file.
    """
    store = Store(spark, data_dir)
    recorded_service = RecordedService(recordings_dir or data_dir, run_date)
    _drain_queue(store, choose_service(recorded_service, service_url))
    request_cols = ["url_path", "scheme_code"]
    response_cols = ["file_name", "outcome", "response_id"]
    first_planned = F.min("sent_at").cast("date")
    return (
        store.handled.read()
        .groupBy(*request_cols, *response_cols)
        .agg(count("*").alias("task_count"), first_planned.alias("first_planned"))
        .select(*request_cols, "task_count", "first_planned", *response_cols)
    )


def crawl_planned_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Enqueue tasks for every valid scheme list up to ``run_date``, then drain the queue."""
    store = open_store(spark, data_dir, store_dir, "historical_data_status")
    pages = read_table(spark, data_dir, "list_responses").filter(
        col("fetch_date") <= run_date
    )
    listed_schemes = scheme_lists.entries(
        scheme_lists.filter_pages_by_date(
            pages, scheme_lists.get_valid_list_dates(pages)
        )
    )
    listed_schemes = listed_schemes.withColumnRenamed("fetch_date", "run_date")
    tasks = plan_tasks(listed_schemes, store.status(), "run_date")
    enqueue(store, materialize(tasks, "planned-tasks"), DAILY)
    return crawl_queue(spark, store.root, recordings_dir=data_dir, run_date=run_date)


def repair_nav_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    service_url: str | None = None,
    run_date: date = RUN_DATE,
    max_gap_days: int = 14,
) -> DataFrame:
    """Refetch and reload missing or damaged NAV histories, and count the newly priced days.

    Responses come from ``service_url`` if set, otherwise from the latest recordings in
    ``data_dir``. A scheme whose fetch ``failed`` or whose response was ``rejected`` keeps its
    existing prices.
    """
    store = open_store(spark, data_dir, store_dir, *STORED_TABLES)
    service = choose_service(LatestRecordedService(data_dir, run_date), service_url)
    prices_before = store.prices.read()
    daily_tasks = plan_tasks(store.scheme_list.read(), store.status())
    repair_tasks = plan_damaged_history_tasks(daily_tasks, prices_before, max_gap_days)
    queued_tasks = _enqueue_repairs(store, repair_tasks, service.fetch_date())
    _drain_queue(store, service)

    handled_repairs = store.handled.read().join(
        to_queue_messages(queued_tasks, REPAIR), "message_id", "semi"
    )
    archived_files = store.archive.read().selectExpr(
        "file_id AS response_id", "file_name", "points"
    )
    outcome = (
        when(col("response_id").isNull(), "failed")
        .when(col("points").isNull(), "rejected")
        .otherwise("loaded")
    )
    outcomes = handled_repairs.join(
        archived_files, ["response_id", "file_name"], "left"
    ).select("scheme_code", outcome.alias("outcome"))
    return (
        queued_tasks.select("scheme_code", "reason")
        .join(outcomes, "scheme_code")
        .join(
            compare_priced_days(prices_before, store.prices.read(), queued_tasks),
            "scheme_code",
            "left",
        )
        .fillna(0)
    )

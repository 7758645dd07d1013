"""End-to-end crawl pipeline for one or more run dates.

A scheme's first load backfills its full history, and later incremental loads fetch only its
latest price. The status table is the only state needed to choose between them.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from navledger.defaults import RUN_DATE
from navledger.functions.names import is_latest_price_path
from navledger.operators.replies import to_landed_files
from navledger.operators.tasks import with_requests
from navledger.operators.time_spans import (
    TimeSpan,
    collect_distinct_dates,
    today,
    within_span_of,
)
from navledger.plans.crawling import plan_daily_tasks
from navledger.plans.lists import apply_latest_list
from navledger.plans.loading import load_files
from navledger.session import run_concurrently
from navledger.sources.http_client import HttpSettings
from navledger.sources.service import HttpService, PriceService, RecordedService
from navledger.sources.store import STORED_TABLES, Store
from navledger.sources.tables import open_store, read_table


def _list_fetched_days(store: Store) -> list[date]:
    """Return dates with landed responses in ascending order, skipping numeric queue batch IDs."""
    return [
        date.fromisoformat(batch_id)
        for batch_id in store.replies.finished()
        if not batch_id.isdecimal()
    ]


def _fetch_day(store: Store, run_date: date, service: PriceService) -> None:
    """Plan a day's tasks from the current status table, then fetch and land their responses."""
    store.tasks.write(
        plan_daily_tasks(store.scheme_list.read(), store.status(), run_date),
        str(run_date),
    )
    requests = with_requests(store.tasks.read_batch(str(run_date)), "run_date")
    store.replies.write(
        service.fetch(requests, TimeSpan.of_day(run_date)), str(run_date)
    )


def _load_day(store: Store, run_date: date) -> None:
    """Load a day's responses and record its failures, skipping work that is already complete."""
    responses = store.replies.read_batch(str(run_date))
    failures = responses.filter("failure IS NOT NULL").selectExpr(
        "*",
        "failure AS reason",
        "bigint(NULL) AS message_id",
        "string(NULL) AS message",
    )
    run_concurrently(
        store.spark,
        partial(load_files, store, to_landed_files(responses)),
        partial(store.rejects.write_once, failures, str(run_date)),
    )


def crawl_days(store: Store, run_dates: Sequence[date], service: PriceService) -> None:
    """Plan, fetch, land and load each date in ``run_dates`` that has not been fetched yet.

    A day is fetched only after the previous one is loaded, so an interruption can leave only the
    last fetched day incomplete. That day is completed first, regardless of ``run_dates``.
    """
    fetched_dates = _list_fetched_days(store)
    # To resume an earlier date that was crawled out of order, request it again.
    for run_date in sorted({*fetched_dates[-1:], *run_dates[-1:]} & set(fetched_dates)):
        _load_day(store, run_date)
    for run_date in sorted(set(run_dates) - set(fetched_dates)):
        _fetch_day(store, run_date, service)
        _load_day(store, run_date)


def get_daily_outcomes(store: Store, run_dates: Sequence[date]) -> DataFrame:
    """Return each task's outcome for ``run_dates``: ``failed``, ``rejected`` or ``loaded``."""
    responses = store.replies.read(only={str(run_date) for run_date in run_dates})
    archived_files = (
        store.archive.read()
        .selectExpr(
            "file_id AS response_id", "file_name", "landed_at AS requested_at", "points"
        )
        .filter(within_span_of(responses, "requested_at"))
    )
    outcome = (
        when(col("failure").isNotNull(), "failed")
        .when(col("points").isNull(), "rejected")
        .otherwise("loaded")
    )
    return responses.join(
        archived_files, ["response_id", "file_name", "requested_at"], "left"
    ).select(
        "scheme_code",
        col("fetch_date").alias("run_date"),
        (~is_latest_price_path(col("url_path"))).alias("crawl_historical"),
        outcome.alias("outcome"),
        coalesce("points", lit(0)).alias("points"),
    )


def refresh_store(store: Store, run_date: date, service: PriceService) -> DataFrame:
    """Refresh the scheme list, crawl ``run_date``, and return a load summary per scheme."""
    if run_date not in _list_fetched_days(store):
        apply_latest_list(store, service.fetch_list(store.spark, run_date))
    crawl_days(store, [run_date], service)

    price_stats = (
        store.prices.read()
        .groupBy("scheme_code")
        .agg(count("*").alias("stored_rows"), F.max("nav_date").alias("last_date"))
    )
    return (
        get_daily_outcomes(store, [run_date])
        .select("scheme_code", "crawl_historical", "outcome")
        .join(price_stats, "scheme_code", "left")
        .fillna(0, "stored_rows")
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline on the store: refresh the scheme list, plan, fetch, land and load.

    An empty store is seeded from the tables in ``data_dir``. The list and the prices come from the
    responses recorded there. The job is idempotent for a given ``run_date``.
    """
    store = open_store(spark, data_dir, store_dir, *STORED_TABLES)
    return refresh_store(store, run_date, RecordedService(data_dir))


def refresh_from_service(
    spark: SparkSession,
    data_dir: str,
    service_url: str,
    requests_per_second: float = HttpSettings.requests_per_second,
    connections: int = HttpSettings.connections,
) -> DataFrame:
    """Run today's crawl against the web service, updating the store at ``data_dir``.

    This is the entry point for scheduled runs. The directory may be empty or missing on the first
    run.
    """
    settings = HttpSettings(
        service_url, requests_per_second=requests_per_second, connections=connections
    )
    return refresh_store(Store(spark, data_dir), today(), HttpService(settings))


def backfill_then_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Crawl every recorded day in order, and return each scheme's outcome on each day.

    Each day is planned from the status written by previous days. After an interruption, the job
    resumes from the first incomplete day.
    """
    store = open_store(spark, data_dir, store_dir, "schemes", "historical_data_status")
    run_dates = collect_distinct_dates(
        read_table(spark, data_dir, "nav_responses"), "requested_at"
    )
    crawl_days(store, run_dates, RecordedService(data_dir))
    return get_daily_outcomes(store, run_dates)

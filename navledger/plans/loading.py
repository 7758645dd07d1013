"""Load landed files into the price, metadata and status tables.

There is no cross-table transaction, so consistency relies on write order: data, status, archive.
Each step is idempotent and skips files it has already recorded. An interrupted load is resumed by
rerunning it, and a status row never exists without its prices.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, when

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.operators import payloads
from navledger.operators.coverage import summarize_scheme_data, count_stored_rows
from navledger.operators.prices import (
    filter_dated_rows,
    get_lookback_start,
    deduplicate_daily_prices,
)
from navledger.operators.replies import to_landed_files
from navledger.operators.time_spans import (
    TimeSpan,
    collect_distinct_dates,
    within_span_of,
)
from navledger.schemas import FILE_KEY
from navledger.session import (
    cached,
    run_concurrently,
    new_scratch_path,
    materialize,
    ensure_parallelism,
    estimate_num_partitions,
)
from navledger.sources.batch_table import PARQUET, BatchTable
from navledger.sources.catalog import (
    PartitionedStatus,
    derive_database_name,
    read_catalog_table,
    query_tables,
)
from navledger.sources.exports import publish
from navledger.sources.landing_folder import read_new_files
from navledger.sources.store import STORED_TABLES, Store
from navledger.sources.tables import open_store, read_table

log = logging.getLogger(__name__)

# Maximum number of files whose keys are broadcast. Each key takes on the order of 100 bytes.
MAX_BROADCAST_FILES = 250_000

RETURNS_REPORT_SQL = f"""
WITH lookback AS (
    SELECT scheme_code, count(*) AS lookback_rows,
           max(struct(-unix_date(nav_date), nav)).nav AS start_nav,
           max(struct(nav_date, nav)).nav AS latest_nav
    FROM nav_history WHERE nav_date >= DATE '{get_lookback_start(AS_OF, LOOKBACK_DAYS)}'
    GROUP BY scheme_code
), loads AS (
    SELECT scheme_code, count(*) AS status_rows FROM historical_data_status GROUP BY scheme_code
)
SELECT scheme_code, fund_house, lookback_rows, coalesce(status_rows, 0) AS status_rows, start_nav,
       latest_nav, try_divide(latest_nav - start_nav, start_nav) * 100 AS return_percentage
FROM lookback JOIN (SELECT DISTINCT scheme_code FROM schemes) USING (scheme_code)
LEFT JOIN scheme_metadata USING (scheme_code) LEFT JOIN loads USING (scheme_code)
"""


class LoadBatch:
    """Write steps for a batch of up to ``size`` checked files that landed within ``span``."""

    def __init__(
        self,
        store: Store,
        checked_files: DataFrame,
        span: TimeSpan,
        size: float = math.inf,
    ):
        self.size = size
        self.store = store
        self.checked = checked_files
        self.valid = payloads.valid_files(checked_files)
        self._same_span = span.holds("landed_at")

    def write_prices(self) -> None:
        """Write prices from the latest valid file per name, deduplicated on a narrow projection."""
        file_metadata = self.valid.select(
            "scheme_code", "is_live", "load_date", *FILE_KEY
        )
        latest_files = payloads.get_latest_files(file_metadata, "file_name")
        new_files = self.store.prices.unseen(latest_files, self._same_span)
        if self.size <= MAX_BROADCAST_FILES:
            file_keys = broadcast(new_files)
        else:
            file_keys = new_files = materialize(new_files, "winners")
        files_to_load = self.valid.join(file_keys, list(FILE_KEY), "semi")
        self.store.prices.add(new_files, payloads.price_rows(files_to_load))

    def write_metadata(self) -> None:
        """Write each scheme's metadata from its latest valid history file."""
        history_files = self.valid.filter(~col("is_live"))
        self._append_new(
            self.store.metadata_rows, payloads.metadata_rows(history_files)
        )

    def write_quarantine(self) -> None:
        """Quarantine each invalid ``.json`` file with its full body and rejection reason."""
        self._append_new(
            self.store.quarantine, payloads.filter_rejected_files(self.checked)
        )

    def write_data(self) -> None:
        """Write prices, metadata and quarantine concurrently, as they are independent."""
        writes = (self.write_prices, self.write_metadata, self.write_quarantine)
        run_concurrently(self.store.spark, *writes)

    def write_status(self) -> None:
        """Append a status row set to true for each valid file that does not have one yet."""
        status_rows = self.valid.withColumn("crawled_historical_data", lit(True))
        self._append_new(self.store.status_rows, status_rows)

    def write_archive(self) -> None:
        """Archive the loaded files with their bodies, so they are no longer pending."""
        self.store.archive.append(
            self.valid.withColumn("points", F.size("points").cast("bigint"))
        )

    def _append_new(self, table: BatchTable, df: DataFrame) -> None:
        table.append(table.unseen(df, FILE_KEY, self._same_span))


LoadSteps = Sequence[Callable[[LoadBatch], None]]
ALL_LOAD_STEPS = (LoadBatch.write_data, LoadBatch.write_status, LoadBatch.write_archive)


def _find_pending_files(store: Store, files: DataFrame) -> DataFrame:
    """Return ``.json`` files not yet archived or quarantined, in partitions of bounded size.

    Spark sizes scan tasks by compressed bytes, a poor estimate of the text each task must parse,
    cache and read back. The files are therefore repartitioned based on their uncompressed size.
    """
    pending_files = payloads.filter_json_files(files)
    span_filter = within_span_of(pending_files, "landed_at")
    file_sizes = pending_files.groupBy(*FILE_KEY).agg(
        F.sum(octet_length("body")).alias("size")
    )
    for table in (store.archive, store.quarantine):
        pending_files, file_sizes = (
            table.unseen(df, FILE_KEY, span_filter)
            for df in (pending_files, file_sizes)
        )
    file_count, total_bytes = file_sizes.agg(count("*"), F.sum("size")).first()
    return pending_files.repartition(
        estimate_num_partitions(store.spark, file_count, total_bytes or 0), *FILE_KEY
    )


def _load_pending(
    store: Store, pending_files: DataFrame, steps: LoadSteps = ALL_LOAD_STEPS
) -> None:
    with cached(payloads.check_files(pending_files)) as checked_files:
        time_bounds = F.min("landed_at"), F.max("landed_at")
        summary = (
            checked_files.groupBy("verdict").agg(count("*"), *time_bounds).collect()
        )
        if summary:
            verdicts, counts, min_times, max_times = zip(*summary, strict=True)
            log.info(
                "pending files by verdict: %s", dict(zip(verdicts, counts, strict=True))
            )
            batch = LoadBatch(
                store,
                checked_files,
                TimeSpan(min(min_times), max(max_times)),
                sum(counts),
            )
            for step in steps:
                step(batch)
    store.refresh_views()


def load_files(
    store: Store, files: DataFrame, steps: LoadSteps = ALL_LOAD_STEPS
) -> None:
    """Run the load steps on files that are not yet archived or quarantined.

    The files are parsed once for all steps. If none are pending, nothing is written.
    """
    _load_pending(store, _find_pending_files(store, files), steps)


def load_replies(store: Store) -> None:
    """Load responses from queue crawls, deduplicating those shared by multiple crawls."""
    pending_files = _find_pending_files(store, to_landed_files(store.replies.read()))
    _load_pending(store, pending_files.dropDuplicates(list(FILE_KEY)))


def ingest_payloads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the landed files into the store's tables and return the stored prices.

    Uses the latest valid history file per scheme and the latest live file per scheme and day.
    Invalid files are quarantined without blocking the others. Reruns are idempotent.
    """
    store = Store(spark, store_dir)
    load_files(store, read_table(spark, data_dir, "landed_files"))
    run_date = when(col("is_live"), col("load_date"))
    return store.prices.read().withColumn("run_date", run_date).drop("load_date")


def ingest_folder(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally load the ``.json`` files delivered to ``data_dir`` since the last run.

    A loaded file is not read again unless it is redelivered under the same name. Returns the
    stored prices, each with its source file.
    """
    store = Store(spark, store_dir)
    processed_keys = (
        store.archive.read()
        .select(*FILE_KEY)
        .union(store.quarantine.read().select(*FILE_KEY))
    )
    for files in read_new_files(spark, data_dir, processed_keys):
        _load_pending(store, files)
    return store.prices.read_with_files()


def ingest_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue crawl responses in the store at ``data_dir`` and return the stored prices."""
    store = Store(spark, data_dir)
    load_replies(store)
    return store.prices.read_by_file()


def register_store(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the four tables of the store at ``data_dir`` in a catalog database and list them.

    The tables read the store's files in place, excluding superseded rows. Later loads that use
    the same catalog refresh them.
    """
    database = database or derive_database_name(data_dir)
    Store(spark, data_dir).declare(database)
    return spark.sql("SHOW TABLES IN IDENTIFIER(?)", [database]).filter(
        "NOT isTemporary"
    )


def query_loaded_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sql: str = RETURNS_REPORT_SQL,
) -> DataFrame:
    """Register a store's tables, load the landed files, and run ``sql`` against the tables.

    The default query reports each listed scheme's five-year return and underlying row counts.
    """
    store = open_store(spark, data_dir, store_dir, *STORED_TABLES)
    database = derive_database_name(store.root)
    store.declare(database)
    load_files(store, read_table(spark, data_dir, "landed_files"))
    views = {name: read_catalog_table(spark, database, name) for name in STORED_TABLES}
    return query_tables(spark, sql, views)


def resume_interrupted_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: run daily loads, interrupt the last before its status write, and resume.

    Returns the stored row counts per scheme, which match those of an uninterrupted run.
    """
    store = Store(spark, store_dir)
    files = read_table(spark, data_dir, "landed_files")
    days = collect_distinct_dates(files, "landed_at")
    for day in days:
        steps = [LoadBatch.write_data] if day == days[-1] else ALL_LOAD_STEPS
        load_files(store, files.filter(TimeSpan.of_day(day).holds("landed_at")), steps)

    # Restart without in-memory state, using only the store path and the landed files.
    restarted_store = Store(spark, store.root)
    load_files(restarted_store, files)
    prices = restarted_store.prices.read_by_file()
    return count_stored_rows(
        prices, restarted_store.metadata(), restarted_store.status()
    )


def validate_landed_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate every landed file and quarantine the invalid ones, without loading any data."""
    checked_files = payloads.check_files(
        ensure_parallelism(read_table(spark, data_dir, "landed_files"))
    )
    report = materialize(payloads.build_validation_report(checked_files), "verdicts")
    span = TimeSpan.of(payloads.filter_rejected_files(report), "landed_at")
    if span:
        LoadBatch(Store(spark, store_dir), report, span).write_quarantine()
    return report.drop("landed_at", "body")


def replace_nav_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace each scheme's stored history with its latest landed history and return the table.

    Live rows are preserved. Only the new histories are written; the rest is not rewritten.
    """
    store = open_store(spark, data_dir, store_dir, "nav_history")
    files = payloads.filter_history_files(read_table(spark, data_dir, "landed_files"))
    load_files(store, files, [LoadBatch.write_prices])
    return store.prices.read()


def append_live_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the landed live prices to the price table and return its live rows.

    A second file for the same scheme and fetch date replaces the first.
    """
    store = open_store(spark, data_dir, store_dir, "nav_history")
    files = payloads.filter_live_files(read_table(spark, data_dir, "landed_files"))
    load_files(store, files, [LoadBatch.write_prices])
    return store.prices.read().filter("is_live").drop("is_live")


def upsert_scheme_metadata(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert metadata from landed history files; return the table with each row's change type."""
    store = open_store(spark, data_dir, store_dir, "scheme_metadata")
    previous_metadata = store.metadata()
    files = payloads.filter_history_files(read_table(spark, data_dir, "landed_files"))
    load_files(store, files, [LoadBatch.write_metadata])
    return payloads.with_change_type(store.metadata(), previous_metadata)


def append_crawl_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record each valid landed file once in the status table; return counts by scheme and flag."""
    store = open_store(spark, data_dir, store_dir, "historical_data_status")
    load_files(
        store, read_table(spark, data_dir, "landed_files"), [LoadBatch.write_status]
    )
    status = store.status()
    return status.groupBy(*status.columns).agg(count("*").alias("row_count"))


def write_partitioned_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Publish the status table as partitioned Parquet, so scheme lookups can prune partitions."""
    output_dir = output_dir or new_scratch_path(spark, "status")
    table = PartitionedStatus(
        spark, database or derive_database_name(output_dir), output_dir, buckets
    )
    table.replace(read_table(spark, data_dir, "historical_data_status"))
    return table.read()


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the batches of the store at ``data_dir`` and list the obsolete directories.

    Nothing is deleted. The listed directories can be removed once running queries have finished.
    """
    obsolete_dirs = Store(spark, data_dir).compact()
    return spark.createDataFrame([(path,) for path in obsolete_dirs], "folder STRING")


def load_and_compact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a backlog of landed files in daily batches, then compact the store.

    Returns a per-scheme summary of the compacted tables.
    """
    tables = ("nav_history", "scheme_metadata", "historical_data_status")
    store = open_store(spark, data_dir, store_dir, *tables)
    files = read_table(spark, data_dir, "landed_files")
    for day in collect_distinct_dates(files, "landed_at"):
        load_files(store, files.filter(TimeSpan.of_day(day).holds("landed_at")))
    store.compact()
    return summarize_scheme_data(*map(store.read, tables))


def compact_nav_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish prices deduplicated by scheme and date, keeping the most recently loaded row.

    The previous table stays readable until the new one is complete.
    """
    prices = deduplicate_daily_prices(
        filter_dated_rows(read_table(spark, data_dir, "nav_history"))
    )
    return publish(
        prices, output_dir or new_scratch_path(spark, "daily-prices"), PARQUET
    )

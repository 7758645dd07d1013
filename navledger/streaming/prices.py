"""Streaming jobs that incrementally update price tables from files, responses and loaded rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.operators.prices import filter_dated_rows, get_lookback_start
from navledger.operators.replies import latest_quotes, extract_quotes
from navledger.operators.returns import compute_endpoint_returns
from navledger.plans.loading import load_files
from navledger.session import cached, ensure_parallelism
from navledger.sources.landing_folder import PATHS_PER_LOAD, stream_landing_folder
from navledger.sources.store import Store
from navledger.sources.tables import FILES_PER_BATCH, stream_table
from navledger.streaming.sinks import (
    UpsertTable,
    process_available_batches,
    upsert_streaming_aggregate,
)

QUOTE_SCHEMA = "scheme_code BIGINT, nav_date DATE, nav DOUBLE, response_id BIGINT, requested_at TIMESTAMP_NTZ"


def stream_ingest_and_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load and archive landed files as they arrive, and return the store's prices.

    Each micro-batch uses the batch loader, so the result matches a single batch ingest.
    """
    store = Store(spark, store_dir)
    files_df = stream_table(spark, data_dir, "landed_files", files_per_batch)
    process_available_batches(
        files_df,
        store.checkpoint_folder("ingest"),
        lambda batch_df, _: load_files(store, batch_df),
    )
    return store.prices.read_by_file()


def stream_ingest_folder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = PATHS_PER_LOAD,
) -> DataFrame:
    """Load and archive ``.json`` files as they arrive in ``data_dir``.

    Each path is processed only once, so a file that reuses a name must go in a new subdirectory.
    """
    store = Store(spark, store_dir)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Cache to avoid rereading the files: the loader measures their size before parsing them.
        with cached(batch_df):
            load_files(store, batch_df)

    files_df = stream_landing_folder(spark, data_dir, files_per_batch)
    process_available_batches(files_df, store.checkpoint_folder("folder"), load_batch)
    return store.prices.read_with_files()


def stream_upsert_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert one price per scheme and date, taken from the latest response that quotes it.

    The target table holds the state, which avoids duplicating every price in a state store.
    """
    store = Store(spark, store_dir)
    key_cols = ["scheme_code", "nav_date"]
    nav_year = year("nav_date")
    prices_table = UpsertTable(
        store.table("quoted_prices", QUOTE_SCHEMA), key_cols, latest_quotes, nav_year
    )
    process_available_batches(
        stream_table(spark, data_dir, "nav_responses", files_per_batch),
        store.checkpoint_folder("quoted_prices"),
        lambda batch_df, batch_id: prices_table.upsert(
            latest_quotes(extract_quotes(ensure_parallelism(batch_df))), batch_id
        ),
    )
    return prices_table.read().drop("requested_at")


def stream_scheme_returns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Maintain each scheme's latest price and its return over the lookback window.

    State holds two prices per scheme and depends on the start date, so each start date gets its
    own table.
    """
    start_date = get_lookback_start(as_of, lookback_days)
    prices_df = filter_dated_rows(
        stream_table(spark, data_dir, "nav_history", files_per_batch)
    )
    store = Store(spark, store_dir)
    table_name = f"returns_since_{start_date}"
    return upsert_streaming_aggregate(
        compute_endpoint_returns(prices_df, start_date),
        ["scheme_code"],
        store,
        table_name,
    )

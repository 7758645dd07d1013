"""Batch and streaming readers for the input tables in a data directory.

Each table is stored as ``NAME.parquet``, either a single file or a directory of files. A store
root can also be used as a data directory, so reports can read the crawler's output directly and
the crawler can consume the planner's queue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navledger.operators.prices import filter_date_range
from navledger.schemas import TABLES
from navledger.sources.folders import escape_glob, find_paths
from navledger.sources.store import QUEUE_TABLE, STORED_TABLES, Store

FILES_PER_BATCH = 512


def _find_store_for_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> Store | None:
    """Return the store at ``data_dir`` if the table should be read from it, otherwise None."""
    if table_name not in (*STORED_TABLES, QUEUE_TABLE) or find_paths(
        spark, data_dir, f"{table_name}.parquet"
    ):
        return None
    store = Store(spark, data_dir)
    return store if store.exists() else None


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    if store := _find_store_for_table(spark, data_dir, table_name):
        return store.read(table_name)
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{escape_glob(data_dir)}/{table_name}.parquet"
    )


def read_prices_since(
    spark: SparkSession, data_dir: str, start_date: date
) -> DataFrame:
    """Read ``nav_history`` rows dated on or after ``start_date``. A store prunes earlier years."""
    if store := _find_store_for_table(spark, data_dir, "nav_history"):
        return store.prices.read(since=start_date)
    return filter_date_range(read_table(spark, data_dir, "nav_history"), start_date)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    # The file stream source rejects a plain file path; a glob works for files and directories.
    pattern = f"{escape_glob(data_dir)}/{{{table_name}.parquet}}"
    if table_name == QUEUE_TABLE and (
        store := _find_store_for_table(spark, data_dir, table_name)
    ):
        # Message IDs are stable, so reading an uncommitted batch only delivers messages early.
        pattern = f"{escape_glob(store.queue.path)}/write_batch=*/write_version=*"
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files over a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *table_names: str
) -> Store:
    """Open the store at ``store_dir``, seeding the named tables from ``data_dir`` if empty."""
    store = Store(spark, store_dir)
    store.initialize(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )
    return store

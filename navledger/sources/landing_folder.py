"""Read JSON files from a landing folder using the ``landed_files`` schema.

``landed_at`` is the file's modification time, and an overwritten file gets a new ``file_id``.
"""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    substring_index,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from navledger.operators.time_spans import within_span_of
from navledger.schemas import FILE_KEY
from navledger.session import materialize, estimate_num_partitions
from navledger.sources import mounted_folder
from navledger.sources.folders import escape_glob, resolve_folder_path

PATHS_PER_LOAD = 10_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_READER_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}


def _with_file_key(files: DataFrame) -> DataFrame:
    epoch_offset = expr(
        "make_dt_interval(0, 0, 0, unix_millis(modificationTime) / 1000)"
    )
    return files.withColumns(
        {
            "file_id": xxhash64("path", "modificationTime"),
            "file_name": substring_index("path", "/", -1),
            "landed_at": lit("1970-01-01").cast("timestamp_ntz") + epoch_offset,
        }
    )


def _to_landed_files(files: DataFrame) -> DataFrame:
    return _with_file_key(files).select(
        *FILE_KEY, col("content").cast("string").alias("body")
    )


def _materialize_listing(files: DataFrame) -> DataFrame:
    millis = unix_millis("modificationTime").alias("millis")
    return materialize(
        _with_file_key(files).select(*FILE_KEY, "path", "length", millis), "listing"
    )


def _coalesce_files(files: DataFrame, num_files: int, total_bytes: int) -> DataFrame:
    # Spark assumes a 4 MiB open cost per file, which limits a task to a few dozen small files.
    # Target at least one task per core, since opening remote files is I/O-bound.
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(
        max(
            num_cores,
            estimate_num_partitions(files.sparkSession, num_files, total_bytes),
        )
    )


def _read_new_remote_files(
    spark: SparkSession, folder: str, processed: DataFrame
) -> Iterator[DataFrame]:
    """Read unprocessed files from a remote folder, which Spark's reader lists on the driver.

    Most new files are selected by a modification time watermark. Late-arriving files that were
    moved in with an older timestamp are read by path, in batches of bounded size.
    """
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_READER_OPTIONS)
    )
    files = reader.load(escape_glob(folder))
    listing = _materialize_listing(
        files.coalesce(spark.sparkContext.defaultParallelism)
    )
    processed = processed.filter(within_span_of(listing, "landed_at"))
    watermark_ms = (
        listing.join(processed, list(FILE_KEY), "semi").agg(F.max("millis")).first()[0]
    )
    if watermark_ms is not None:
        late_files = listing.filter(col("millis") <= watermark_ms).join(
            processed, list(FILE_KEY), "anti"
        )
        for rows in batched(
            late_files.select("path", "length").toLocalIterator(), PATHS_PER_LOAD
        ):
            batch_files = reader.load([escape_glob(row.path) for row in rows])
            yield _coalesce_files(
                batch_files, len(rows), sum(row.length for row in rows)
            )
        files = files.filter(
            col("modificationTime") > timestamp_millis(lit(watermark_ms))
        )
        listing = listing.filter(col("millis") > watermark_ms)
    num_files, total_bytes = listing.agg(count("*"), F.sum("length")).first()
    yield _coalesce_files(files, num_files, total_bytes or 0)


def read_new_files(
    spark: SparkSession, folder: str, processed: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of the ``.json`` files anywhere under ``folder`` that are not in ``processed``.

    Only new files are opened. A mounted folder is listed and read on the executors as one batch.
    """
    root = resolve_folder_path(spark, folder)
    if root and root.startswith(mounted_folder.SCHEME):
        listing = _materialize_listing(mounted_folder.list_files(spark, root, ".json"))
        new_files = listing.join(
            processed.filter(within_span_of(listing, "landed_at")),
            list(FILE_KEY),
            "anti",
        )
        yield _to_landed_files(mounted_folder.read_files(new_files))
    else:
        yield from map(
            _to_landed_files, _read_new_remote_files(spark, folder, processed)
        )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``.json`` files under ``folder`` recursively, reading each path only once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_READER_OPTIONS)
    )
    # The default maxFileAge would skip files over a week older than the latest file seen.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return _to_landed_files(reader.load(escape_glob(folder)))

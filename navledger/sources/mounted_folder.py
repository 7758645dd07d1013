"""Distributed listing and reading of many small files in a directory mounted on every executor.

Spark's built-in file source keeps the file index on the driver. Here the listing is a DataFrame
with the ``binaryFile`` schema, and each task stats and reads the files in its own partition.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    substr,
    timestamp_millis,
    when,
)

from navledger.operators.frames import union_tables
from navledger.session import (
    materialize,
    register_module_by_value,
    estimate_num_partitions,
)

register_module_by_value(__name__)

SCHEME = "file:"

_NAMES_PER_BATCH = 10_000


def _get_paths(batch: pa.RecordBatch) -> list[bytes]:
    # Byte paths are independent of the executor's locale and need not be valid UTF-8.
    return batch["path"].to_pylist()


def _mtime_millis(file_stat: os.stat_result) -> int:
    return file_stat.st_mtime_ns // 1_000_000


def _list_entries(folders: list[bytes]) -> Iterator[dict]:
    for folder in folders:
        with suppress(FileNotFoundError), os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield {"path": entry.path, "is_folder": entry.is_dir()}


def _scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batched(_list_entries(_get_paths(batch)), _NAMES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows)


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in _get_paths(batch):
            with suppress(FileNotFoundError):
                file_stat = os.stat(path)
                rows.append(
                    {
                        "path": path,
                        "millis": _mtime_millis(file_stat),
                        "length": file_stat.st_size,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in _get_paths(batch):
            with open(path, "rb", buffering=0) as file:
                mtime_millis = _mtime_millis(os.fstat(file.fileno()))
                rows.append(
                    {"path": path, "millis": mtime_millis, "content": file.read()}
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _to_binary_file_schema(files_df: DataFrame, extra_col: str) -> DataFrame:
    path = concat(lit(SCHEME), col("path").cast("string")).alias("path")
    return files_df.select(
        path, timestamp_millis("millis").alias("modificationTime"), extra_col
    )


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of files ending in ``suffix``.

    ``root`` is an absolute ``file:`` directory path. Subdirectories are traversed breadth-first,
    skipping those Spark treats as hidden, such as ``_temporary``. A directory can only be listed
    sequentially, so one task streams its entries; file metadata is then fetched in parallel.
    """
    path = col("path").cast("string")
    is_hidden = path.rlike(r"(/\.[^/]*|/_[^/=]*|\._COPYING_)\z")
    entry_filter = when(col("is_folder"), ~is_hidden).otherwise(path.endswith(suffix))
    root_path = lit(root.removeprefix(SCHEME)).cast("binary").alias("path")
    folders_df = spark.range(1, numPartitions=1).select(root_path)
    folder_count = 1
    files_by_depth, file_count = [], 0
    while folder_count:
        entries_df = folders_df.mapInArrow(
            _scan_folders, "path BINARY, is_folder BOOLEAN"
        ).filter(entry_filter)
        entries_df = materialize(entries_df, "folder-entries")
        counts = dict(entries_df.groupBy("is_folder").count().collect())
        folder_count = counts.get(True, 0)
        file_count = file_count + counts.get(False, 0)
        files_by_depth.append(entries_df.filter("NOT is_folder"))
        folders_df = entries_df.filter("is_folder").repartition(
            estimate_num_partitions(spark, folder_count), "path"
        )
    files_df = union_tables(*files_by_depth).repartition(
        estimate_num_partitions(spark, file_count), "path"
    )
    file_stats_df = files_df.mapInArrow(
        _stat_files, "path BINARY, millis BIGINT, length BIGINT"
    )
    return _to_binary_file_schema(file_stats_df, "length")


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read the ``path``, ``modificationTime`` and ``content`` of files from :func:`list_files`."""
    file_count, total_bytes = listing_df.agg(count("*"), F.sum("length")).first()
    paths_df = listing_df.select(
        substr(col("path").cast("binary"), lit(len(SCHEME) + 1))
    )
    num_partitions = estimate_num_partitions(
        listing_df.sparkSession, file_count, total_bytes or 0
    )
    partitioned_df = paths_df.toDF("path").repartition(num_partitions, "path")
    contents_df = partitioned_df.mapInArrow(
        _read_contents, "path BINARY, millis BIGINT, content BINARY"
    )
    return _to_binary_file_schema(contents_df, "content")

"""Helpers for Spark sessions, shared scratch storage and concurrent actions."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_GROUP_ROWS_SETTING = "spark.navledger.maxGroupRows"
MAX_TASK_TEXT_SETTING = "spark.navledger.maxTaskTextBytes"

# Minimum compressed bytes that Spark assigns to a scan task, and that justify a parsing task.
_SCAN_BYTES_PER_TASK = 4 << 20
_TEXT_BYTES_PER_TASK = 128 << 10
# Minimum uncompressed bytes that justify a task, and the fixed overhead per file.
_FILE_BYTES_PER_TASK = 1 << 20
_BYTES_PER_FILE = 512


def build_session(app_name: str = "navledger") -> SparkSession:
    """Build a session for the CLI. Master and sizing come from the standard Spark config."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it is given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="navledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch folder without creating it."""
    return f"{shared_folder(spark).rstrip('/')}/navledger/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The result has no lineage and survives executor loss. It also has accurate size statistics,
    so a join broadcasts it only if it is within ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` (total file size for a stored table)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort or join."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "200000"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few scan tasks for expensive text processing.

    Spark sizes tasks by compressed bytes, and a megabyte of compressed JSON takes about a second
    to parse. An input that is large enough to use every core is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    num_scan_tasks = size_bytes // _SCAN_BYTES_PER_TASK + 1
    return (
        df.repartition(num_partitions) if num_partitions >= 2 * num_scan_tasks else df
    )


def estimate_num_partitions(
    spark: SparkSession, files: int, text_bytes: int = 0
) -> int:
    """Estimate a partition count from the file count and total uncompressed ``text_bytes``.

    Targets at most 16 MiB per partition by default, and uses every core if there is enough data.
    """
    total_bytes = text_bytes + files * _BYTES_PER_FILE
    max_task_bytes = int(spark.conf.get(MAX_TASK_TEXT_SETTING, str(16 << 20)))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // _FILE_BYTES_PER_TASK
    )
    return max(1, usable_cores, math.ceil(total_bytes / max_task_bytes))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first error."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Path and listing utilities for Hadoop-compatible file systems."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


def resolve_folder_path(spark: SparkSession, folder: str) -> str | None:
    """Return the fully qualified path of ``folder``, or None if it is not a directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (
        file_system.makeQualified(path).toString()
        if file_system.isDirectory(path)
        else None
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern under ``folder``, which need not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(folder)}/{pattern}")
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(statuses[i].getPath().toString() for i in range(len(statuses or ())))

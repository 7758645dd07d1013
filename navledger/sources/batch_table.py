"""A table of immutable Parquet or CSV files, written in versioned batches.

Each write goes to a new ``write_batch=NAME/write_version=N`` folder and is committed once Spark
writes its ``_SUCCESS`` marker. Readers use the latest committed version of each batch. As a result,
partial writes are invisible, a retry replaces only its own batch, and running queries see a
consistent snapshot, even on object stores. Files are never deleted; see
:meth:`BatchTable.superseded_folders`. Concurrent writers are not supported.
"""

import logging
from collections.abc import Container, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from navledger.sources.folders import escape_glob, find_paths

log = logging.getLogger(__name__)

_FULL_SNAPSHOT_SUFFIX = "-whole"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options used for both reads and writes."""

    name: str
    options: dict[str, str] = field(hash=False)


_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PARQUET = FileFormat("parquet", {"compression": "snappy"})
# For free text that may contain line breaks. Not splittable: each file is read by one task.
CSV = FileFormat("csv", {**_CSV_OPTIONS, "multiLine": "true"})
# For single-line records, so large files can be split across tasks.
SPLITTABLE_CSV = FileFormat("csv", _CSV_OPTIONS)
# Distinguishes nulls from empty strings, and a single-column null row from a blank line.
NULL_MARKER = r"\N"
CSV_WITH_NULLS = FileFormat("csv", {**CSV.options, "nullValue": NULL_MARKER})


def format_batch_name(batch_number: int) -> str:
    """Zero-pad a batch number so that batch names sort in numeric order."""
    return f"{batch_number:010d}"


FIRST_BATCH = format_batch_name(0)


@cache
def _quote_columns(schema: str) -> list[str]:
    return [f"`{name}`" for name in StructType.fromDDL(schema).names]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class BatchTable:
    """A table of versioned batches stored under ``path``. Batches are ordered by name."""

    spark: SparkSession
    path: str
    schema: str
    file_format: FileFormat = PARQUET
    partition_by: tuple[str, ...] = ()

    def finished(self) -> dict[str, str]:
        """Map each batch name, in sorted order, to the folder of its latest committed version."""
        markers = find_paths(
            self.spark, self.path, "write_batch=*/write_version=*/_SUCCESS"
        )
        versions = sorted(marker.split("/")[-3:-1] for marker in markers)
        return {
            _parse_partition_value(batch): f"{self.path}/{batch}/{version}"
            for batch, version in versions
        }

    def current(self) -> dict[str, str]:
        """Return the active committed batches, starting at the latest full snapshot, if any."""
        active_batches = {}
        for batch, folder in self.finished().items():
            if folder.endswith(_FULL_SNAPSHOT_SUFFIX):
                active_batches.clear()
            active_batches[batch] = folder
        return active_batches

    def last_batch(self) -> str | None:
        """Return the name of the last committed batch, or None if there is none."""
        return max(self.finished(), default=None)

    def next_batch(self) -> str:
        """Return the next batch name in sequence, for tables with numbered batches."""
        return format_batch_name(int(self.last_batch() or FIRST_BATCH) + 1)

    def whole_batch(self) -> str | None:
        """Return the batch name of the latest full snapshot, if any."""
        batches = self.current().items()
        return next(
            (
                batch
                for batch, folder in batches
                if folder.endswith(_FULL_SNAPSHOT_SUFFIX)
            ),
            None,
        )

    def is_compact(self) -> bool:
        """Return whether the table consists of a full snapshot with no later batches."""
        return [
            folder.endswith(_FULL_SNAPSHOT_SUFFIX) for folder in self.current().values()
        ] == [True]

    def superseded_folders(self) -> list[str]:
        """List committed folders that new readers won't use, for a retention policy to expire."""
        markers = find_paths(
            self.spark, self.path, "write_batch=*/write_version=*/_SUCCESS"
        )
        folders = {
            "/".join([self.path, *marker.split("/")[-3:-1]]) for marker in markers
        }
        return sorted(folders - set(self.current().values()))

    def read(self, only: Container[str] | None = None) -> DataFrame:
        """Read all active batches, or those in ``only``. Later writes don't affect the result."""
        batches = self.current().items()
        return self.read_folders(
            [path for batch, path in batches if only is None or batch in only]
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read a single committed batch."""
        return self.read_folders([self.finished()[batch]])

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given version folders, as returned by :meth:`finished`."""
        if not folders:
            columns = StructType.fromDDL(self.schema)
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in columns
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        return (
            self.spark.read.format(self.file_format.name)
            .options(**self.file_format.options, basePath=self.path)
            .schema(f"{self.schema}, write_batch STRING, write_version STRING")
            .load([escape_glob(folder) for folder in folders])
            .selectExpr(*_quote_columns(self.schema))
        )

    def unseen(
        self, df: DataFrame, join_keys: Sequence[str], predicate: Column
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table.

        Only stored rows matching ``predicate`` (usually a time range filter) are checked, so the
        anti join does not slow down as the table grows.
        """
        folders = list(self.current().values())
        if not folders:
            return df
        return df.join(
            self.read_folders(folders).filter(predicate), list(join_keys), "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as the next numbered batch."""
        self.write(df, self.next_batch())

    def write(self, df: DataFrame, batch: str) -> None:
        """Write a batch, replacing any existing batch with the same name."""
        self._write(df, batch, "")

    def write_once(self, df: DataFrame, batch: str) -> None:
        """Write a batch unless one with the same name is already committed."""
        if batch not in self.finished():
            self.write(df, batch)

    def replace(self, df: DataFrame, batch: str = FIRST_BATCH) -> None:
        """Atomically replace ``batch`` and all earlier batches with ``df`` as a full snapshot."""
        self._write(df, batch, _FULL_SNAPSHOT_SUFFIX)

    def _write(self, df: DataFrame, batch: str, suffix: str) -> None:
        batch_folder = f"{self.path}/write_batch={batch}"
        version_paths = find_paths(self.spark, batch_folder, "write_version=*")
        version = (
            int(
                _parse_partition_value(version_paths[-1]).removesuffix(
                    _FULL_SNAPSHOT_SUFFIX
                )
            )
            + 1
            if version_paths
            else 1
        )
        folder = f"{batch_folder}/write_version={version:06d}{suffix}"
        (
            df.selectExpr(*_quote_columns(self.schema))
            .write.format(self.file_format.name)
            .options(**self.file_format.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(folder)
        )
        log.info("wrote %s", folder)

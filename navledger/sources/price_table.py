"""Merge-on-read price table in which newer source files supersede the rows of older ones.

A history file replaces a scheme's history; a live file replaces its live rows for that day.
To avoid a full table rewrite on each load, new rows are appended, a narrow manifest tracks the
loaded files, and readers filter out rows from superseded files. Compaction rewrites the table
partitioned by year, so lookback queries can prune earlier years.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when, year

from navledger import schemas
from navledger.functions.values import finite_or_null
from navledger.operators.joins import is_broadcastable, prepare_summary_for_join
from navledger.schemas import FILE_KEY
from navledger.session import run_concurrently, materialize
from navledger.sources.batch_table import BatchTable

_ROW_SCHEMA = f"{schemas.NAV_HISTORY}, {schemas.SOURCE_FILE}"
_MANIFEST_SCHEMA = f"scheme_code BIGINT, live_day DATE, {schemas.SOURCE_FILE}"


def _live_day() -> Column:
    return when(col("is_live"), col("load_date"))


def _file_version() -> Column:
    return struct("landed_at", "file_id")


def _resolve_version_conflicts(manifest_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest version for each (scheme, ``key_col``) group with multiple files."""
    return (
        manifest_df.groupBy(
            col("scheme_code").alias("code"), col(key_col).alias("slot")
        )
        .agg(F.max(_file_version()).alias("newest"), count("*").alias("files"))
        .filter(col("files") > 1)
    )


def _cluster_by_year(prices_df: DataFrame) -> DataFrame:
    # Unlike repartitioning, rebalancing splits partitions skewed by a large year or a hot scheme.
    rebalanced_df = prices_df.withColumn("nav_year", year("nav_date")).hint(
        "rebalance", "nav_year"
    )
    return rebalanced_df.sortWithinPartitions("nav_year", "scheme_code", "nav_date")


class PriceTable:
    """The price table at ``path`` and its source file manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = BatchTable(spark, path, _ROW_SCHEMA)
        self._by_year = BatchTable(
            spark, path, f"{_ROW_SCHEMA}, nav_year INT", partition_by=("nav_year",)
        )
        self.files = BatchTable(spark, f"{path}_files", _MANIFEST_SCHEMA)

    def finished(self) -> set[str]:
        """Return the batches committed to both the data table and the manifest.

        This ensures readers see either a scheme's old history or its new one, never both.
        """
        return self.rows.finished().keys() & self.files.finished().keys()

    def unseen(self, files_df: DataFrame, manifest_filter: Column) -> DataFrame:
        """Return the landed files that have not been loaded; see :meth:`BatchTable.unseen`."""
        batches = self.finished()
        if not batches:
            return files_df
        return files_df.join(
            self.files.read(batches).filter(manifest_filter),
            list(FILE_KEY),
            "left_anti",
        )

    def add(self, files_df: DataFrame, prices_df: DataFrame) -> None:
        """Append prices and their manifest entries. IDs of incomplete batches are not reused."""
        batch = max(self.rows.next_batch(), self.files.next_batch())
        run_concurrently(
            self.spark,
            partial(self.rows.write, prices_df, batch),
            partial(
                self.files.write, files_df.withColumn("live_day", _live_day()), batch
            ),
        )

    def append(self, prices_df: DataFrame) -> None:
        """Append rows with no source file. Any file for the same scheme and day supersedes them."""
        placeholder_files_df = (
            prices_df.withColumn("load_date", _live_day())
            .drop("nav_date", "nav")
            .distinct()
        )
        self.add(
            placeholder_files_df,
            prices_df.withColumn("nav", finite_or_null(col("nav"))),
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current history and live rows with the ``nav_history`` schema.

        If ``since`` is given, return only rows with ``nav_date`` on or after it.
        """
        return self._newest_per("live_day", since).drop(*FILE_KEY)

    def read_with_files(self) -> DataFrame:
        """Read the current rows with their source file ID, name and landing time."""
        return self._newest_per("live_day")

    def read_by_file(self) -> DataFrame:
        """Read rows from the latest file per file name, with a live file's day as ``run_date``.

        Unlike :meth:`read`, this treats ``7.json`` and ``007.json`` as distinct.
        """
        prices_df = self._newest_per("file_name").filter(col("file_name").isNotNull())
        return prices_df.withColumn("run_date", _live_day()).drop(
            "load_date", *FILE_KEY
        )

    def has_few_replacements(self, batches: set[str]) -> bool:
        """Return whether the version conflicts in ``batches`` are few enough to broadcast."""
        manifest_df = self.files.read(batches)
        if is_broadcastable(manifest_df):
            return True
        return is_broadcastable(
            materialize(
                _resolve_version_conflicts(manifest_df, "live_day"), "replacements"
            )
        )

    def compact(self) -> None:
        """Compact into one batch without superseded rows, clustered by year, scheme and date."""
        batches = self.finished()
        if not batches or self.files.is_compact():
            return
        latest_files_df = (
            self.files.read(batches)
            .groupBy("scheme_code", "live_day")
            .agg(max_by(struct(*FILE_KEY), _file_version()).alias("file"))
            .select("scheme_code", "live_day", "file.*")
        )
        # Replace the data first: the old manifest is still valid for the compacted rows.
        self._by_year.replace(
            _cluster_by_year(self._newest_per("live_day")), max(batches)
        )
        self.files.replace(latest_files_df, max(batches))

    def _stored_rows(self, batches: set[str], since: date | None) -> DataFrame:
        compacted_batches = batches & {self.rows.whole_batch()}
        prices_df = self.rows.read(batches - compacted_batches)
        if compacted_batches:
            compacted_df = self._by_year.read(compacted_batches)
            if since:
                compacted_df = compacted_df.filter(
                    col("nav_year").isNull() | (col("nav_year") >= since.year)
                )
            prices_df = prices_df.unionByName(compacted_df.drop("nav_year"))
        return prices_df.filter(col("nav_date") >= since) if since else prices_df

    def _newest_per(self, key_col: str, since: date | None = None) -> DataFrame:
        """Return rows from the latest file in each (scheme, ``key_col``) group."""
        batches = self.finished()
        prices_df = self._stored_rows(batches, since)
        manifest_df = self.files.read(batches)
        if self.files.is_compact():
            return prices_df
        conflicts_df = prepare_summary_for_join(
            _resolve_version_conflicts(manifest_df, key_col),
            manifest_df,
            "replacements",
        )
        is_superseded = (
            (col("scheme_code") == col("code"))
            & col(key_col).eqNullSafe(col("slot"))
            & (_file_version() < col("newest"))
        )
        keyed_df = prices_df.withColumn("live_day", _live_day())
        return keyed_df.join(conflicts_df, is_superseded, "left_anti").drop("live_day")

"""The crawler's store: four data tables, plus state tables that make every step idempotent."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from navledger import schemas
from navledger.schemas import FILE_KEY, SOURCE_FILE
from navledger.session import run_concurrently, new_scratch_path
from navledger.sources import catalog
from navledger.sources.batch_table import CSV, BatchTable
from navledger.sources.catalog import build_select_sql
from navledger.sources.price_table import PriceTable

STORED_TABLES = ("schemes", "nav_history", "scheme_metadata", "historical_data_status")
QUEUE_TABLE = "crawl_messages"

_REQUEST_SCHEMA = (
    "scheme_code BIGINT, fetch_date DATE, url_path STRING, file_name STRING"
)
_TASK_SCHEMA = (
    "scheme_code BIGINT, run_date DATE, crawl_historical BOOLEAN, message STRING"
)
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, response_id BIGINT, requested_at TIMESTAMP_NTZ, failure STRING, body STRING"
_REJECTED_MESSAGE_SCHEMA = (
    f"message_id BIGINT, message STRING, {_REQUEST_SCHEMA}, reason STRING"
)
_HANDLED_MESSAGE_SCHEMA = f"message_id BIGINT, sent_at TIMESTAMP_NTZ, {_REQUEST_SCHEMA}, outcome STRING, response_id BIGINT"
_METADATA_SCHEMA = f"{schemas.SCHEME_METADATA}, {SOURCE_FILE}"
_STATUS_SCHEMA = f"{schemas.STATUS}, {SOURCE_FILE}"

# One scheme's history can dominate the table, so salt it into this many buckets to limit skew.
_HISTORY_SALT_BUCKETS = 64

# View definitions: the SQL equivalents of the Store read methods below.
_CURRENT_PRICES_SQL = """
SELECT {hint} scheme_code, nav_date, nav, is_live, load_date FROM ({rows}) LEFT ANTI JOIN (
    SELECT *, explode(sequence(0, if(live_day IS NULL, {lanes} - 1, 0))) AS lane FROM (
        SELECT scheme_code AS code, live_day, max(struct(landed_at, file_id)) AS newest
        FROM ({files}) GROUP BY scheme_code, live_day HAVING count(*) > 1)
) AS contested ON scheme_code = code AND if(is_live, load_date, NULL) <=> live_day
    AND if(is_live, 0, pmod(hash(nav_date, load_date, file_id), {lanes})) = lane
    AND struct(landed_at, file_id) < newest
"""
_CURRENT_METADATA_SQL = """
SELECT scheme_code, newest.* FROM (
    SELECT scheme_code, max_by(struct(fund_house, scheme_type, scheme_category, scheme_name),
                               struct(landed_at, file_id)) AS newest
    FROM ({rows}) GROUP BY scheme_code)
"""
_ALL_STATUS_SQL = "SELECT scheme_code, crawled_historical_data FROM ({rows})"


class Store:
    """The store at ``root``, or a new one in the shared scratch directory if omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")

        self.scheme_list = self.table("schemes", schemas.SCHEMES, file_format=CSV)
        self.prices = PriceTable(spark, f"{self.root}/nav_history")
        self.metadata_rows = self.table("scheme_metadata", _METADATA_SCHEMA)
        self.status_rows = self.table("historical_data_status", _STATUS_SCHEMA)
        self._stored_tables = {
            "schemes": self.scheme_list,
            "nav_history": self.prices,
            "scheme_metadata": self.metadata_rows,
            "historical_data_status": self.status_rows,
        }

        self.tasks = self.table("tasks", _TASK_SCHEMA)
        self.queue = self.table(QUEUE_TABLE, schemas.CRAWL_MESSAGES)
        self.replies = self.table("replies", _RESPONSE_SCHEMA)
        self.rejects = self.table("rejects", _REJECTED_MESSAGE_SCHEMA)
        self.handled = self.table("handled_messages", _HANDLED_MESSAGE_SCHEMA)
        self.quarantine = self.table(
            "quarantine", f"{schemas.LANDED_FILES}, reason STRING"
        )
        self.archive = self.table("archive", f"{schemas.LANDED_FILES}, points BIGINT")
        # Tracks the databases the store is registered in, with one batch named after each.
        self._databases = self.table("declared_databases", "id BIGINT")

    def table(self, name: str, schema: str, **table_options) -> BatchTable:
        """Return the table called ``name`` in this store."""
        return BatchTable(self.spark, f"{self.root}/{name}", schema, **table_options)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"

    def exists(self) -> bool:
        """Return whether the queue or any of the four data tables has a committed batch."""
        return any(
            table.finished() for table in (*self._stored_tables.values(), self.queue)
        )

    def initialize(self, **seed_dfs: DataFrame) -> None:
        """Seed the given data tables, skipping any that have already been written."""
        null_source_cols = {
            "file_id": lit(None).cast("bigint"),
            "file_name": lit(None).cast("string"),
            "landed_at": lit(None).cast("timestamp_ntz"),
        }

        def seed_table(name: str) -> None:
            table = self._stored_tables[name]
            if not table.finished():
                table.append(seed_dfs[name].withColumns(null_source_cols))

        run_concurrently(self.spark, *[partial(seed_table, name) for name in seed_dfs])
        self.refresh_views()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the queue or one of the four data tables."""
        readers = {
            QUEUE_TABLE: self.queue.read,
            "schemes": self.scheme_list.read,
            "nav_history": self.prices.read,
            "scheme_metadata": self.metadata,
            "historical_data_status": self.status,
        }
        return readers[name]()

    def status(self) -> DataFrame:
        """Read the append-only load log, which has one row per loaded file."""
        return self.status_rows.read().drop(*FILE_KEY)

    def metadata(self) -> DataFrame:
        """Return one row per scheme from its latest history file, falling back to seed data."""
        return self._newest_metadata().drop(*FILE_KEY)

    def landing(self) -> DataFrame:
        """Return the latest successfully fetched document for each file name."""
        recency = struct("fetch_date", "requested_at", "response_id")
        columns = ("scheme_code", "fetch_date", "response_id", "body")
        return (
            self.replies.read()
            .filter(col("failure").isNull())
            .groupBy("file_name")
            .agg(*[max_by(column, recency).alias(column) for column in columns])
        )

    def compact(self) -> list[str]:
        """Compact the price, metadata and status tables into one batch each. Run between loads.

        Speeds up reads without changing results. Returns the superseded directories.
        """
        self.prices.compact()
        for table, df in (
            (self.metadata_rows, self._newest_metadata()),
            (self.status_rows, self.status_rows.read()),
        ):
            if len(table.current()) > 1:
                table.replace(df.hint("rebalance"), table.last_batch())
        self.refresh_views()
        return [
            *self.scheme_list.superseded_folders(),
            *self.prices.rows.superseded_folders(),
            *self.prices.files.superseded_folders(),
            *self.metadata_rows.superseded_folders(),
            *self.status_rows.superseded_folders(),
        ]

    def declare(self, database: str) -> None:
        """Register the four data tables in ``database``, to be refreshed after every write."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a plain database name: {database!r}")
        catalog.create_database(
            self.spark, database, f"{self.root}/databases/{database}"
        )
        self._databases.write_once(self.spark.range(0), database)
        self.refresh_views()

    def refresh_views(self) -> None:
        """Update the store's views in the session catalog to read the current committed batches."""
        databases = list(
            filter(self.spark.catalog.databaseExists, self._databases.finished())
        )
        if not databases:
            return
        queries = {
            "nav_history": self._prices_query(),
            "scheme_metadata": _CURRENT_METADATA_SQL.format(
                rows=build_select_sql(self.metadata_rows)
            ),
            "historical_data_status": _ALL_STATUS_SQL.format(
                rows=build_select_sql(self.status_rows)
            ),
        }
        for database in databases:
            catalog.set_table_location(database, "schemes", self.scheme_list)
            for name, query in queries.items():
                catalog.create_or_replace_view(self.spark, database, name, query)

    def _prices_query(self) -> str:
        """Build the SQL for current prices, broadcasting version conflicts when small enough.

        Spark estimates the conflicts to be as large as the manifest, so measure them here to avoid
        shuffling the prices. The size stays valid because the query is pinned to specific batches.
        """
        batches = self.prices.finished()
        can_broadcast = self.prices.has_few_replacements(batches)
        return _CURRENT_PRICES_SQL.format(
            rows=build_select_sql(self.prices.rows, batches),
            files=build_select_sql(self.prices.files, batches),
            hint="/*+ BROADCAST(contested) */" if can_broadcast else "",
            lanes=1 if can_broadcast else _HISTORY_SALT_BUCKETS,
        )

    def _newest_metadata(self) -> DataFrame:
        metadata_struct = struct(*schemas.METADATA_FIELDS, *FILE_KEY)
        return (
            self.metadata_rows.read()
            .groupBy("scheme_code")
            .agg(
                max_by(metadata_struct, struct("landed_at", "file_id")).alias("newest")
            )
            .select("scheme_code", "newest.*")
        )

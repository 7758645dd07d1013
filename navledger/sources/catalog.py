"""Register tables in the Spark catalog so they can be queried by name in SQL."""

import hashlib
from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from navledger import schemas
from navledger.functions.values import (
    CODE_PATTERN,
    DECIMAL_PATTERN,
    FLAG_PATTERN,
    ISO_DATE_PATTERN,
)
from navledger.sources.batch_table import FIRST_BATCH, BatchTable
from navledger.sources.folders import escape_glob
from navledger.sources.text_store import TABLE_SCHEMAS, text_schema

_TYPE_PATTERNS = {
    "BIGINT": CODE_PATTERN,
    "BOOLEAN": FLAG_PATTERN,
    "DATE": ISO_DATE_PATTERN,
    "DOUBLE": DECIMAL_PATTERN,
}


def _text(value: str) -> str:
    """Quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(*parts: str) -> str:
    """Join ``parts`` into a backtick-quoted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def derive_database_name(location: str) -> str:
    """Derive a deterministic, location-specific database name by hashing ``location``."""
    return f"navledger_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} "
        f"COMMENT 'Daily prices of investment fund schemes' LOCATION {_text(location)}"
    )


def _build_cast_sql(column: str, data_type: str) -> str:
    if data_type == "STRING":
        return f"nullif({column}, '') AS {column}"
    cast_expr = f"try_cast({column} AS {data_type})"
    is_valid = f"{column} RLIKE " + _text(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type == "DOUBLE":
        is_valid += f" AND abs({cast_expr}) < double('Infinity')"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {column}"


def create_text_tables(
    spark: SparkSession, database: str, locations: dict[str, str]
) -> None:
    """Register each of the four tables over its CSV folder if it does not exist.

    Each gets an all-string external table ``NAME_text`` and a typed view ``NAME``, because the CSV
    reader's own casts would accept ``NaN`` as a price and ``-5`` as a scheme code. In files with
    CRLF line endings, the reader normalizes quoted line breaks to LF.
    """
    for table, schema in TABLE_SCHEMAS.items():
        raw_table = _quote_identifier(database, f"{table}_text")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {raw_table} ({text_schema(table)}) "
            """USING csv OPTIONS (header 'true', multiLine 'true', escape '"') """
            f"LOCATION {_text(locations[table])}"
        )
        columns = ", ".join(
            _build_cast_sql(name, data_type) for name, data_type in schema.items()
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_identifier(database, table)} AS SELECT {columns} FROM {raw_table}"
        )


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(_quote_identifier(database, table))


def _require_external(spark: SparkSession, table: str) -> None:
    # Dropping an external table or its partitions removes only metadata, never the data files.
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")


def set_table_location(database: str, table_name: str, source: BatchTable) -> None:
    """Point an external table at the current version of a table written only as full snapshots."""
    spark = source.spark
    table = _quote_identifier(database, table_name)
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        spark.sql(f"DROP TABLE {table}")
    (folder,) = source.current().values() or [f"{source.path}/unwritten"]
    options = ", ".join(
        f"{key} {_text(value)}" for key, value in source.file_format.options.items()
    )
    spark.sql(
        f"CREATE TABLE {table} ({source.schema}) USING {source.file_format.name} "
        f"OPTIONS ({options}, __globPaths__ 'false') LOCATION {_text(folder)}"
    )


def build_select_sql(table: BatchTable, batches: Container[str] | None = None) -> str:
    """Build the SQL equivalent of :meth:`BatchTable.read` for a Parquet table's current state."""
    columns = StructType.fromDDL(table.schema)
    folders = [
        folder.removeprefix(f"{table.path}/")
        for batch, folder in table.current().items()
        if batches is None or batch in batches
    ]
    if not folders:
        nulls = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in columns
        ]
        return f"SELECT {', '.join(nulls)} WHERE false"
    # Read the first batch separately: if it is compacted, its folder layout differs.
    groups = filter(None, [folders[:1], folders[1:]])
    patterns = [f"{escape_glob(table.path)}/{{{','.join(group)}}}" for group in groups]
    select_list = ", ".join(columns.names)
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM {_quote_identifier('parquet', path)}"
        for path in patterns
    )


def create_or_replace_view(
    spark: SparkSession, database: str, view_name: str, query: str
) -> None:
    """Create a view or replace its definition in a single statement."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database, view_name)} AS {query}"
    )


def query_tables(
    spark: SparkSession, sql: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Run a query with ``tables`` exposed as named CTEs, leaving the session's views unchanged."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({query}\n)", **tables)


class PartitionedStatus:
    """The status table as Snappy Parquet, partitioned by a hash bucket of the scheme code.

    Partitioning by scheme would create millions of small files. Hash buckets avoid this while
    still pruning a lookup to a single partition.
    """

    NAME = "historical_data_status_by_scheme"
    SCHEMA = f"{schemas.STATUS}, scheme_bucket INT"

    def __init__(self, spark: SparkSession, database: str, root: str, buckets: int):
        self.spark = spark
        self.database = database
        self.root = root
        self.buckets = buckets
        self.files = BatchTable(
            spark, f"{root}/{self.NAME}", self.SCHEMA, partition_by=("scheme_bucket",)
        )

    def replace(self, status_df: DataFrame) -> None:
        """Write ``status_df`` as a new version, then point the catalog table at it."""
        bucketed_df = status_df.withColumn(
            "scheme_bucket", self._bucket(col("scheme_code"))
        )
        # Unlike repartitioning, rebalancing splits a bucket that is skewed by a hot scheme code.
        rebalanced_df = bucketed_df.hint("rebalance", "scheme_bucket")
        self.files.replace(
            rebalanced_df.sortWithinPartitions("scheme_bucket", "scheme_code")
        )

        table = _quote_identifier(self.database, self.NAME)
        location = _text(self.files.current()[FIRST_BATCH])
        create_database(self.spark, self.database, self.root)
        if self.spark.catalog.tableExists(table):
            self._forget_partitions(table)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({self.SCHEMA}) USING parquet "
                f"OPTIONS (compression 'snappy') PARTITIONED BY (scheme_bucket) LOCATION {location}"
            )
        self.spark.catalog.recoverPartitions(table)

    def read(self, scheme_code: int | None = None) -> DataFrame:
        """Read all rows, or a single scheme's rows using partition pruning."""
        df = read_catalog_table(self.spark, self.database, self.NAME)
        if scheme_code is not None:
            code = lit(scheme_code).cast("bigint")
            df = df.filter(col("scheme_bucket") == self._bucket(code))
            df = df.filter(col("scheme_code") == code)
        return df.drop("scheme_bucket")

    def _bucket(self, scheme_code: Column) -> Column:
        return pmod(F.hash(scheme_code), lit(self.buckets))

    def _forget_partitions(self, table: str) -> None:
        _require_external(self.spark, table)
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        if partition_rows:
            partition_specs = ", ".join(
                f"PARTITION ({row.partition})" for row in partition_rows
            )
            self.spark.sql(f"ALTER TABLE {table} DROP {partition_specs}")

"""Import the CSV text store, and export tables and reports as CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from navledger.defaults import AS_OF, LOOKBACK_DAYS
from navledger.functions.names import metadata_file_name, price_file_name
from navledger.functions.values import finite_or_null, non_empty
from navledger.operators.frames import profile_completeness, union_tables
from navledger.operators.prices import get_lookback_start
from navledger.operators.returns import listed_returns
from navledger.schemas import METADATA_FIELDS
from navledger.session import new_scratch_path, ensure_parallelism
from navledger.sources import catalog, text_store
from navledger.sources.batch_table import CSV, CSV_WITH_NULLS, PARQUET, SPLITTABLE_CSV
from navledger.sources.exports import publish
from navledger.sources.store import STORED_TABLES
from navledger.sources.tables import read_table

PRICES_PER_HOUSE = """
SELECT nullif(fund_house, '') AS fund_house, count(scheme_code) AS scheme_count,
       coalesce(sum(price_rows), 0) AS price_rows, max(last_date) AS last_date
FROM (SELECT scheme_code, count(*) AS price_rows, max(nav_date) AS last_date
      FROM nav_history GROUP BY scheme_code)
FULL JOIN scheme_metadata USING (scheme_code)
FULL JOIN (SELECT DISTINCT scheme_code FROM schemes WHERE scheme_code IS NOT NULL)
    USING (scheme_code)
GROUP BY 1
"""


def _register_and_count(
    spark: SparkSession, database: str | None, location: str, table_dirs: dict[str, str]
) -> DataFrame:
    database = database or catalog.derive_database_name(location)
    catalog.create_database(spark, database, location)
    catalog.create_text_tables(spark, database, table_dirs)
    return union_tables(
        *[
            profile_completeness(
                catalog.read_catalog_table(spark, database, name), name
            )
            for name in table_dirs
        ]
    )


def register_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Unpack ``csv_files`` into directories and register them as four typed catalog tables.

    Returns row and non-null counts per column to verify that every column is readable. The job
    is idempotent.
    """
    output_dir = output_dir or new_scratch_path(spark, "text-store")
    table_dirs = text_store.unpack_csv_files(
        read_table(spark, data_dir, "csv_files"), output_dir
    )
    return _register_and_count(spark, database, output_dir, table_dirs)


def register_folders(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the four text-store tables over existing CSV directories in ``data_dir``."""
    table_dirs = {name: f"{data_dir}/{name}" for name in text_store.TABLE_SCHEMAS}
    return _register_and_count(spark, database, data_dir, table_dirs)


def import_nav_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the many small CSV price files into one typed table with each row's source path."""
    records = text_store.parse_typed_records(
        read_table(spark, data_dir, "csv_files"), "nav_history"
    )
    prices = records.withColumn("is_live", col("file_path").endswith(".live.csv"))
    return publish(
        prices, output_dir or new_scratch_path(spark, "imported-prices"), PARQUET
    )


def import_metadata_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the CSV metadata files into one typed table, keeping quoted names intact."""
    records = text_store.parse_typed_records(
        read_table(spark, data_dir, "csv_files"), "scheme_metadata"
    )
    return publish(
        records, output_dir or new_scratch_path(spark, "imported-metadata"), PARQUET
    )


def export_nav_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the price table as CSV, including each row's text-store file name.

    The name is stored in a column to avoid writing many small files, as most would hold one price.
    """
    source_name = price_file_name(col("scheme_code"), col("is_live"), col("load_date"))
    prices = ensure_parallelism(read_table(spark, data_dir, "nav_history")).select(
        "scheme_code",
        "nav_date",
        finite_or_null(col("nav")).alias("nav"),
        source_name.alias("source_name"),
    )
    return publish(
        prices, output_dir or new_scratch_path(spark, "price-export"), SPLITTABLE_CSV
    )


def export_metadata_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the metadata table as CSV, including each scheme's text-store file name.

    Commas, quotes, line breaks and whitespace are preserved. Nulls and empty strings are written
    as empty fields.
    """
    normalized_cols = {name: non_empty(col(name)) for name in METADATA_FIELDS}
    metadata = (
        read_table(spark, data_dir, "scheme_metadata")
        .withColumns(
            normalized_cols | {"source_name": metadata_file_name(col("scheme_code"))}
        )
        .select(*text_store.TABLE_SCHEMAS["scheme_metadata"], "source_name")
    )
    return publish(
        metadata, output_dir or new_scratch_path(spark, "metadata-export"), CSV
    )


def export_scheme_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write a CSV report of each listed scheme's lookback return with its start and end prices."""
    report = listed_returns(
        read_table(spark, data_dir, "nav_history"),
        read_table(spark, data_dir, "schemes"),
        get_lookback_start(as_of, lookback_days),
    ).withColumn("scheme_name", non_empty(col("scheme_name")))
    return publish(report, output_dir or new_scratch_path(spark, "returns-report"), CSV)


def export_query_result(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = PRICES_PER_HOUSE,
) -> DataFrame:
    r"""Run any Spark SQL query over the four stored tables, and write its result as CSV.

    Nulls are written as ``\N`` and empty strings as ``""``. Strings consisting of backslashes
    followed by N are escaped with an extra backslash. The default query counts schemes and prices
    per fund house, grouping those with no fund house under null.
    """
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    escaped = _replace_in_string_columns(
        catalog.query_tables(spark, sql, tables), r"\A\\+N\z", r"\\$0"
    )
    published = publish(
        escaped, output_dir or new_scratch_path(spark, "query-result"), CSV_WITH_NULLS
    )
    return _replace_in_string_columns(published, r"\A\\(\\+N)\z", "$1")


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    # Rename columns by position, since a query can return arbitrary column names.
    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    string_cols = [name for name, dtype in renamed.dtypes if dtype == "string"]
    replaced_cols = {
        name: regexp_replace(name, pattern, replacement) for name in string_cols
    }
    return renamed.withColumns(replaced_cols).toDF(*df.columns)

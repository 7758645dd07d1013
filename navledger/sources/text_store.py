"""Legacy text store: one directory per table of CSV files with headers, mapped by position."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get

from navledger.functions.csv_text import split_csv_fields, split_csv_records
from navledger.functions.values import (
    non_empty,
    parse_code,
    parse_flag,
    parse_iso_date,
    parse_price,
)
from navledger.session import run_concurrently, ensure_parallelism
from navledger.sources.batch_table import CSV, FIRST_BATCH, BatchTable

# Column names and types for each table, in file order.
TABLE_SCHEMAS = {
    "schemes": {"scheme_code": "BIGINT", "scheme_name": "STRING"},
    "historical_data_status": {
        "scheme_code": "BIGINT",
        "crawled_historical_data": "BOOLEAN",
    },
    "nav_history": {"scheme_code": "BIGINT", "nav_date": "DATE", "nav": "DOUBLE"},
    "scheme_metadata": {
        "fund_house": "STRING",
        "scheme_type": "STRING",
        "scheme_category": "STRING",
        "scheme_code": "BIGINT",
        "scheme_name": "STRING",
    },
}

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "BIGINT": parse_code,
    "BOOLEAN": parse_flag,
    "DATE": parse_iso_date,
    "DOUBLE": parse_price,
    "STRING": non_empty,
}


def text_schema(table_name: str) -> str:
    """Return the table's DDL schema with every column typed as STRING."""
    return ", ".join(f"{column} STRING" for column in TABLE_SCHEMAS[table_name])


def parse_text_records(csv_files_df: DataFrame, table_name: str) -> DataFrame:
    """Parse a table's CSV files into string columns, keeping each record's ``file_path``.

    Missing fields become null, and extra fields are dropped.
    """
    return (
        ensure_parallelism(
            csv_files_df.filter(col("file_path").startswith(f"{table_name}/"))
        )
        .select("file_path", explode(split_csv_records(col("content"))).alias("record"))
        .select("file_path", split_csv_fields(col("record")).alias("fields"))
        .select(
            "file_path",
            *[
                get("fields", index).alias(name)
                for index, name in enumerate(TABLE_SCHEMAS[table_name])
            ],
        )
    )


def parse_typed_records(csv_files_df: DataFrame, table_name: str) -> DataFrame:
    """Convert :func:`parse_text_records` output to typed columns. Malformed fields become null."""
    typed_cols = {
        name: _PARSERS[dtype](col(name))
        for name, dtype in TABLE_SCHEMAS[table_name].items()
    }
    return parse_text_records(csv_files_df, table_name).withColumns(typed_cols)


def unpack_csv_files(csv_files_df: DataFrame, root: str) -> dict[str, str]:
    """Write the CSV tables under ``root`` idempotently and return each table's directory.

    Field text is preserved, but small files are compacted into one file per task.
    """
    spark = csv_files_df.sparkSession
    tables = {
        name: BatchTable(spark, f"{root}/{name}", text_schema(name), CSV)
        for name in TABLE_SCHEMAS
    }

    def write_table(name: str) -> None:
        tables[name].write_once(parse_text_records(csv_files_df, name), FIRST_BATCH)

    run_concurrently(spark, *[partial(write_table, name) for name in tables])
    return {name: table.current()[FIRST_BATCH] for name, table in tables.items()}

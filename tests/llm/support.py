"""Helpers for building small text tables. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navledger.llm.tables import TABLE_SCHEMAS
from navledger.operators.joins import MAX_BROADCAST_SETTING
from navledger.session import MAX_GROUP_ROWS_SETTING

# Force the query plans used for large and skewed tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_SETTING: -1,
    MAX_GROUP_ROWS_SETTING: 5,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one  TWO",
    "the same text twice",
    "the same text twice",
    "ÉCOLE école Straße İstanbul ΣΟΦΟΣ 東京 😀 e\N{COMBINING ACUTE ACCENT}",
    "no\xa0break\x85here\x1cor\x00there\N{LINE SEPARATOR}at all\N{IDEOGRAPHIC SPACE} x",
    "it's  we'LL \n\n  42nd 3.14 </s> <|endoftext|> back\\slash   ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block count first fingerprint instance is_first item_id key mentions name position quality "
    "row row_id score shard spans start term text_hash word words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate synthetic words, heavily skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    syllables = "ba de fi go lu ma ne pi ro su".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case texts, a text longer than a slice, duplicate rows and ids, and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (120, " ".join([generate_text(1, 50_000)] * 8)),
        (121, generate_text(2, 30)),
        (121, generate_text(2, 30)),
        (121, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, generate_text(5, 30)),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(_to_arrow_table(rows, schema))
    extra_cols = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_cols)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def _to_arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_text_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write Parquet tables and return the folder. Omitted columns are null and tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def stored_rows(data_dir: str, table_name: str, columns: str) -> list[tuple]:
    rows = run_sql(
        f"SELECT {columns} FROM {table_name} ORDER BY 1", data_dir
    ).to_pylist()
    return [tuple(row.values()) for row in rows]

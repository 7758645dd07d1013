"""Schemas and readers for the text tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from navledger.session import ensure_parallelism
from navledger.sources.folders import escape_glob

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read whichever ``TABLE_SCHEMAS`` columns the table has, keeping their stored types."""
    df = spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")
    schema_columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    return df.select(*[column for column in schema_columns if column in df.columns])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its files are too small to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))

"""Pipeline stages that turn raw documents into training tokens.

Each stage is a function of ``(spark, docs, data_dir)``. It processes only ``docs``, and reads labels
and benchmark items from the data directory. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from navledger.llm.bpe import BytePairCodec, read_ranks
from navledger.llm.decontamination import drop_contaminated
from navledger.llm.documents import sanitize_text
from navledger.llm.pii import redact_personal_data
from navledger.llm.quality import filter_by_quality
from navledger.llm.reports import BPE_FILE, learn_quality, tokenizer_file
from navledger.llm.simhash import drop_near_duplicates
from navledger.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the data directory and drop documents scoring below 0.7."""
    return filter_by_quality(docs, learn_quality(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, their count, and whether they decode to its text."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(BPE_FILE)))
    return docs.select(
        "doc_id", "text", codec.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )

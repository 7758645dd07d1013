"""Helpers for joining operator results back to a document table.

Results are keyed by ``doc_id`` and ``text_hash``, so they join to the correct text even when ids
are null or duplicated.
"""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from navledger.operators.joins import broadcast_if_small
from navledger.session import materialize

ROW_KEY = ("doc_id", "text_hash")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` columns that form a document's join key."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with ``results``, whose non-key column names must not appear in ``docs``.

    The results are materialized first and broadcast if small, to avoid shuffling the texts.
    """
    key = temp_column_name()
    keyed = materialize(
        results.withColumn(key, struct(*ROW_KEY)).drop(*ROW_KEY), "findings"
    )
    return docs.join(
        broadcast_if_small(keyed), struct(*row_key()) == col(key), how
    ).drop(key)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

"""Checksums of formatted conversations, used to verify that an export matches its input."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from navledger.llm.chat import parse_turns, extract_trained_text

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Return one row of digests and counts per conversation, using only its formatted examples.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns``.
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask, and ``formatted_chars``
    is the total length of the examples. Partial SHA-256 digests cannot be merged, so multi-segment
    conversations are hashed incrementally in segment order, one batch at a time.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    turns = parse_turns(formatted, col("open_role"))
    parsed = examples.withColumns(
        {"turns": turns, "trained": extract_trained_text(formatted, col("loss_mask"))}
    ).select(
        "conv_id",
        "segment",
        "n_segments",
        "trained",
        array_join(lines, "").alias("transcript"),
        size("turns").cast("bigint").alias("n_turns"),
        length("trained").cast("bigint").alias("loss_chars"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    single_segment = (
        parsed.filter(col("n_segments") == 1)
        .withColumns(
            {name: sha2(column, 256) for name, column in _DIGEST_SOURCE_COLUMNS.items()}
        )
        .select("conv_id", *_COUNT_COLUMNS, *_DIGEST_SOURCE_COLUMNS)
    )
    multi_segment = (
        parsed.filter(col("n_segments") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(_digest_segments, single_segment.schema.toNullable())
    )
    return single_segment.unionByName(multi_segment).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, digests = {}, {}
    for batch in batches:
        for index, segment in enumerate(batch.to_pylist()):
            for name in _COUNT_COLUMNS:
                counts[name] = counts.get(name, 0) + segment[name]
            for name, column in _DIGEST_SOURCE_COLUMNS.items():
                digests.setdefault(name, hashlib.sha256()).update(
                    segment[column].encode()
                )
            if segment["segment"] == segment["n_segments"] - 1:
                yield pa.record_batch(
                    {"conv_id": batch["conv_id"].take([index])}
                    | {name: [counts.pop(name)] for name in _COUNT_COLUMNS}
                    | {
                        name: [digests.pop(name).hexdigest()]
                        for name in _DIGEST_SOURCE_COLUMNS
                    }
                )

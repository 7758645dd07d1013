"""Word segmentation for concatenated names, such as ``bestonlinecasino``.

The model is a word count table of any size. The substrings of each distinct name are joined to
that table, and a Viterbi pass over the matches picks the most likely split.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from navledger.llm.documents import sanitize_text
from navledger.llm.texts import byte_classes, split_words, slice_text_batches
from navledger.operators.joins import join_lookup
from navledger.session import materialize

# Longer words are not looked up; like other unknown words, they can still be returned unsplit.
MAX_WORD_LENGTH = 24
# An unknown word has the probability of a word seen once, multiplied by this factor per letter.
UNKNOWN_LETTER_PROBABILITY = 0.1

_LETTER_BYTE_CLASSES = byte_classes(rb"[A-Za-z\x80-\xFF]")


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``text`` column with its total ``count``.

    Words are runs of ASCII letters (lowercased) and non-ASCII characters.
    """

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 8 << 20):
            words = split_words(batch["text"], _LETTER_BYTE_CLASSES)
            counts = np.bincount(words.numbers)
            yield pa.record_batch(
                {"word": words.vocabulary.cast(pa.string()), "count": counts}
            )

    return (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_per_slice, "word STRING, count BIGINT")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Split each distinct, non-empty ``name`` into ``words`` and materialize the result.

    ``word_counts`` has a ``word`` and a positive ``count``; duplicate words use the highest count.
    Ties go to the split with the longer last word. Runtime is quadratic in the length of a name,
    so names should be about as short as hostname labels.
    """
    word_counts = materialize(
        word_counts.select("word", "count").filter("count > 0"), "word-counts"
    )
    total = word_counts.agg(F.sum("count")).first()[0] or 1

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, known_words: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), known_words.to_pylist(), strict=True)
        splits = [
            find_best_split(
                name, {entry["word"]: entry["count"] for entry in entries}, total
            )
            for name, entries in rows
        ]
        return pa.array(splits, pa.list_(pa.string()))

    max_length = least(length("name") - col("start") + 1, lit(MAX_WORD_LENGTH))
    substrings = (
        materialize(names.select("name").filter(col("name") != "").distinct(), "names")
        .withColumn("start", explode(sequence(lit(1), length("name"))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .select("name", substr("name", "start", "length").alias("word"))
    )
    entry = when(col("count").isNotNull(), struct("word", "count"))
    lattices = (
        join_lookup(substrings, word_counts, ["word"], "left")
        .groupBy("name")
        .agg(sort_array(collect_set(entry)).alias("known"))
    )
    words = segment_batch("name", "known").alias("words")
    return materialize(lattices.select("name", words), "splits")


def find_best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the most likely split of ``name``, with word probabilities of ``count / total``."""

    def compute_cost(word: str) -> float:
        is_known = word in counts
        return log(total) - (
            log(counts[word])
            if is_known
            else len(word) * log(UNKNOWN_LETTER_PROBABILITY)
        )

    best_paths = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        paths = (
            (best_paths[start][0] + compute_cost(name[start:end]), start)
            for start in range(end)
        )
        best_paths.append(min(paths, key=lambda path: round(path[0], 9)))

    words, end = [], len(name)
    while end:
        start = best_paths[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]

"""Build and pool word vectors using random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse index vector of random signs. Its context vector is the sum of its
neighbours' index vectors over the whole corpus, rotated in opposite directions for the previous
and next word. Case is preserved, and runs of punctuation and line breaks count as words, since
they are strong quality signals. Words are hashed into a fixed number of buckets, so the table size
is independent of the corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from navledger.llm.arrays import mix64, to_list_array
from navledger.llm.documents import sanitize_text
from navledger.llm.texts import byte_classes, split_words, slice_text_batches

NUM_WORD_BUCKETS = 1 << 15
DIMENSIONS = 64
NON_ZEROS = 4
# Initial weight of each pooled feature. With equal weights, the many direction components
# dominate the four scalar features unless the labelled set is large.
FEATURE_SCALES = np.repeat([0.25, 1.0], [2 * DIMENSIONS, 4])
N_FEATURES = len(FEATURE_SCALES)

_TOKEN_BYTE_CLASSES = byte_classes(
    rb"[A-Za-z0-9\x80-\xFF]", rb"\n", rb"[^\x20\x09-\x0D]"
)
# The table is split into this many stripes so that they can be aggregated in parallel.
_NUM_STRIPES = 256


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, _TOKEN_BYTE_CLASSES, lower=False)
    return (words.hashes() % NUM_WORD_BUCKETS).astype(np.int32), words.bounds


def _index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of each bucket's non-zero entries, one per disjoint band."""
    hashes = mix64(np.arange(1, NON_ZEROS * NUM_WORD_BUCKETS + 1, dtype=np.uint64))
    hashes = hashes.reshape(NON_ZEROS, NUM_WORD_BUCKETS)
    band_size = DIMENSIONS // NON_ZEROS
    dimensions = (hashes % band_size).astype(np.int32) + band_size * np.arange(
        NON_ZEROS
    )[:, None]
    return dimensions, np.where(hashes >> 63, -1, 1)


def build_index_vectors() -> np.ndarray:
    """Return the index vector of every word bucket."""
    vectors, (dimensions, signs) = (
        np.zeros((NUM_WORD_BUCKETS, DIMENSIONS), np.int64),
        _index_entries(),
    )
    vectors[np.arange(NUM_WORD_BUCKETS), dimensions] = signs
    return vectors


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's context vector over all texts. Integer sums are order-independent."""
    stripes = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(_sum_neighbour_vectors, "stripe BIGINT, sums ARRAY<INT>")
        .groupBy("stripe")
        .applyInArrow(_sum_stripes, "stripe BIGINT, sums ARRAY<BIGINT>")
        .toArrow()
    )
    table = np.zeros(
        (_NUM_STRIPES, NUM_WORD_BUCKETS * DIMENSIONS // _NUM_STRIPES), np.int64
    )
    for stripe, sums in zip(
        stripes["stripe"].to_pylist(), stripes["sums"], strict=True
    ):
        table[stripe] = sums.values
    return table.reshape(NUM_WORD_BUCKETS, DIMENSIONS)


def _sum_neighbour_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dimensions, signs = _index_entries()
    table = np.zeros(NUM_WORD_BUCKETS * DIMENSIONS, np.int32)
    n_words = 0
    for batch in slice_text_batches(batches):
        buckets, offsets = _hash_words_to_buckets(batch["text"])
        has_previous = np.ones(len(buckets) + 1, bool)
        has_previous[offsets] = False
        left = buckets[has_previous[1:]]
        right = buckets[has_previous[:-1]]
        for word, neighbour, shift in ((right, left, -1), (left, right, 1)):
            row_start = word * DIMENSIONS
            for dimension, sign in zip(
                (dimensions + shift) % DIMENSIONS, signs, strict=True
            ):
                np.add.at(
                    table,
                    row_start + dimension[neighbour],
                    sign.astype(np.int32)[neighbour],
                )
        n_words += len(buckets)
        # Flush the partial sums before they can overflow int32.
        if n_words >= 1 << 29:
            yield _split_into_stripes(table)
            table, n_words = np.zeros_like(table), 0
    if n_words:
        yield _split_into_stripes(table)


def _split_into_stripes(table: np.ndarray) -> pa.RecordBatch:
    sums = to_list_array(
        table, np.arange(_NUM_STRIPES + 1) * (len(table) // _NUM_STRIPES)
    )
    return pa.record_batch({"stripe": np.arange(_NUM_STRIPES), "sums": sums})


def _sum_stripes(
    group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"stripe": [group[0].as_py()], "sums": [total]})


def build_word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Concatenate each bucket's context and index vectors, both L2-normalized."""
    norms = np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    return np.hstack(
        [contexts / norms, build_index_vectors() / NON_ZEROS**0.5]
    ).astype(np.float32)


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its normalized mean vectors and four scalar features.

    Two scalars are the norms of the means. Index vectors of different words nearly cancel out, so
    a large norm indicates repetition. The other two are the word count and the ratio of total to
    distinct words, both log-scaled.
    """
    buckets, offsets = _hash_words_to_buckets(texts)
    means = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    n_distinct = np.zeros(len(texts))
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        distinct_buckets, counts = np.unique(buckets[start:stop], return_counts=True)
        means[row] = (
            counts.astype(np.float32) @ vectors[distinct_buckets] / max(stop - start, 1)
        )
        n_distinct[row] = len(distinct_buckets)
    norms = np.linalg.norm(means.reshape(len(texts), 2, DIMENSIONS), axis=2)
    directions = means / np.repeat(np.where(norms > 0, norms, 1), DIMENSIONS, axis=1)
    log_word_counts = np.log1p(np.diff(offsets))
    features = [
        directions,
        norms,
        log_word_counts,
        log_word_counts - np.log1p(n_distinct),
    ]
    return np.column_stack(features).astype(np.float32)

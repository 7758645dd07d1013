"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from navledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from navledger.llm.documents import ROW_KEY, join_on_row_key, row_key
from navledger.llm.hamming import find_spanning_edges
from navledger.llm.texts import NON_SPACE, map_texts, split_words
from navledger.operators.components import find_connected_components
from navledger.operators.joins import join_lookup
from navledger.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit SimHash as a BIGINT: the bits set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, and every occurrence counts. A shorter text forms a single shingle, and a
    text without words has the fingerprint 0.
    """
    return map_texts(
        text,
        "bigint",
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    word_sequence = words.vocabulary.take(words.numbers)
    space = pa.scalar(b" ", pa.large_binary())
    joined = pc.binary_join(
        to_list_array(word_sequence, [0, len(word_sequence)]), space
    )[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(word_sequence).to_numpy() + 1)

    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_rows = parent_indices(lengths_to_offsets(n_shingles))

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(shingle_rows), _SHINGLE_BATCH_SIZE):
        starts = shingle_starts[i : i + _SHINGLE_BATCH_SIZE]
        rows = shingle_rows[i : i + _SHINGLE_BATCH_SIZE]
        spans = map(
            slice,
            offsets[starts].tolist(),
            (offsets[starts + widths[rows]] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)
        )
        group_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        bit_counts[rows[group_starts]] += _count_bits(
            np.fromiter(hashes, np.uint64, len(starts)), group_starts
        )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _count_bits(hashes: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each contiguous group of hashes."""
    counts = [np.add.reduceat((hashes >> bit) & 1, group_starts) for bit in range(64)]
    return np.stack(counts, axis=1).astype(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Returns each
    row's ``doc_id``, ``text_hash`` and ``fingerprint``, the smallest id in its group as
    ``component_id``, and ``is_first``, which is true if the row sorts first in that group. Null
    ids sort last, and ties on id are broken by ``text_hash``.

    Exact duplicates share a fingerprint, so any number of them become one row before the search.
    """
    fingerprints = docs.select(
        *row_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("no_id"), *ROW_KEY)
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "fingerprint-classes")

    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots, col("fingerprint") == col("node"), "left"
    ).select(
        *distinct_fingerprints.columns, coalesce("lower", "fingerprint").alias("root")
    )
    with_roots = materialize(with_roots, "fingerprint-roots")
    has_duplicates = (F.sum("copies") > 1).alias("has_copies")
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), has_duplicates
    )
    groups = materialize(
        groups.filter("has_copies").drop("has_copies"), "duplicate-groups"
    )
    members = join_lookup(
        with_roots.select("fingerprint", "root"), groups, ["root"]
    ).drop("root")
    members = materialize(members, "duplicate-members")

    canonical_key = coalesce("first", sort_key)
    return join_lookup(fingerprints, members, ["fingerprint"], "left").select(
        *ROW_KEY,
        "fingerprint",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each near-duplicate group, preserving all columns.

    If several rows share that row's id and text, an arbitrary one is kept.
    """
    duplicates = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(*ROW_KEY, "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates")
    unique_docs = join_on_row_key(docs, duplicates.select(*ROW_KEY), "anti")
    tied_keys = duplicates.filter("is_first").select(*ROW_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_row_key(docs, tied_keys, "semi").dropDuplicates(["doc_id", "text"])
    )

"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
If two fingerprints differ in at most ``d`` bits, one of their two halves differs in at most
``d // 2``. Each half therefore keys a hash table. Every fingerprint probes both tables with the
Hamming ball of that radius around its own half, and candidates are verified on all 64 bits.

Near-duplicates skew bucket sizes. An oversized bucket is re-indexed on ``d + 1`` disjoint subsets
of the bits not yet in its key; every matching pair agrees on at least one subset. Splitting stops
when too few free bits remain, so the work per fingerprint is bounded and no link is lost.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from navledger.llm.arrays import from_lists
from navledger.operators.frames import union_tables
from navledger.operators.joins import join_lookup
from navledger.session import materialize

MAX_BUCKET_ROWS = 1024

_ALL_BITS = frozenset(range(64))
_SEGMENTS = (frozenset(range(32)), frozenset(range(32, 64)))
_BUCKET_KEYS = ["mask", "key"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (``node``, ``lower``) edges with the same connected components as all matching pairs.

    ``fingerprints`` must have a single ``fingerprint`` column of distinct values. Each bucket
    emits at most one edge per row, rather than one per pair within ``max_distance``.
    """
    probes = [
        struct(_bit_mask(segment).alias("mask"), _bit_mask(flipped).alias("flip"))
        for segment in _SEGMENTS
        for radius in range(max_distance // 2 + 1)
        for flipped in combinations(sorted(segment), radius)
    ]
    probe_value = col("fingerprint").bitwiseXOR(col("flip"))
    # For a pair in different buckets, only the fingerprint in the higher bucket needs to probe.
    entries = fingerprints.select("fingerprint", inline(array(*probes))).filter(
        probe_value <= col("fingerprint")
    )

    finalized, fixed_bits = [], set(_SEGMENTS)
    while True:
        entries = entries.withColumn("key", probe_value.bitwiseAND(col("mask")))
        candidates = _find_candidate_buckets(entries)
        n_free_bits = 64 - min(map(len, fixed_bits))
        can_split = n_free_bits > max_distance and 2**n_free_bits > max_bucket_rows
        needs_split = (col("rows") > max_bucket_rows) & lit(can_split)
        finalized.append(
            join_lookup(entries, candidates.filter(~needs_split), _BUCKET_KEYS, "semi")
        )
        if candidates.filter(needs_split).isEmpty():
            break
        refined = {bits: _refine_masks(bits, max_distance + 1) for bits in fixed_bits}
        masks = map_from_arrays(
            array(*map(_bit_mask, refined)),
            array(*[array(*map(_bit_mask, parts)) for parts in refined.values()]),
        )
        oversized = join_lookup(
            entries, candidates.filter(needs_split), _BUCKET_KEYS, "semi"
        )
        entries = materialize(oversized, "crowds").withColumn(
            "mask", explode(masks[col("mask")])
        )
        fixed_bits = set().union(*refined.values())

    entry = struct("fingerprint", (col("flip") == 0).alias("is_stored"))
    buckets = union_tables(
        *[df.groupBy(*_BUCKET_KEYS).agg(collect_list(entry)) for df in finalized]
    )
    return buckets.drop(*_BUCKET_KEYS).mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node BIGINT, lower BIGINT",
    )


def _bit_mask(bits) -> Column:
    return lit(sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)).cast(
        "bigint"
    )


def _refine_masks(fixed_bits: frozenset[int], n_parts: int) -> set[frozenset[int]]:
    free_bits = sorted(_ALL_BITS - fixed_bits)
    return {fixed_bits.union(free_bits[part::n_parts]) for part in range(n_parts)}


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets with a stored fingerprint and any other entry, with their size as ``rows``."""
    sizes = entries.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("rows"), bool_or(col("flip") == 0).alias("is_stored")
    )
    return materialize(
        sizes.filter("is_stored AND rows > 1").drop("is_stored"), "table-matches"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, bounds = from_lists(batch.column(0))
        fingerprints = entries.field("fingerprint").to_numpy()
        is_stored = entries.field("is_stored").to_numpy(zero_copy_only=False)
        roots = fingerprints.copy()
        for start, stop in pairwise(bounds.tolist()):
            bucket = fingerprints[start:stop].view(np.uint64)
            stored = np.flatnonzero(is_stored[start:stop])
            left, right = np.nonzero(
                np.bitwise_count(bucket[:, None] ^ bucket[stored]) <= max_distance
            )
            if len(left) > len(stored):
                roots[start:stop] = fingerprints[
                    start + _find_component_roots(len(bucket), left, stored[right])
                ]
        edges = np.sort(
            np.stack([fingerprints, roots])[:, fingerprints != roots], axis=0
        )
        yield pa.record_batch({"node": edges[1], "lower": edges[0]})


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's connected component, for a small graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots

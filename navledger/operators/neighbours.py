"""Approximate nearest neighbour search over profiles, without an all-pairs comparison.

Profiles are sorted along several randomly rotated Z-order curves and compared only within
fixed-size blocks of the sorted order. Cost grows linearly, and because blocks are split by row
count rather than by region, dense clusters cannot cause task skew. Recall is measured against an
exact search on a small audit sample, and curves are added until it reaches the target. The block
size doubles whenever a sweep (one batch of curves) improves recall too little.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, xxhash64

from navledger.operators.ranks import top_n_per_group
from navledger.session import materialize, register_module_by_value

register_module_by_value(__name__)

BLOCK_SIZE = 1_024
BLOCKS_PER_TASK = 16
CURVES_PER_SWEEP = 8
AUDIT_SIZE = 512
TARGET_RECALL = 0.96
# A sweep has stalled unless it finds more than this fraction of the neighbours still missing.
MIN_GAIN = 0.2

# Scheme codes and a matrix with one profile vector per row.
ProfileVectors = tuple[np.ndarray, np.ndarray]

_MATCH_SCHEMA = "scheme_code BIGINT, neighbour_code BIGINT, distance DOUBLE"
# Curves cover log returns within this distance of zero, quantized to 48 bits per coordinate.
_GRID_EXTENT = 8_192.0
_DISTANCE_TOLERANCE = 5e-10
_DISTANCES_PER_CHUNK = 1 << 22


def find_nearest_neighbours(
    profiles: DataFrame, neighbours: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each scheme's approximate ``neighbours`` nearest other schemes, with exact distances."""
    profiles = materialize(profiles, "profiles")
    num_profiles = profiles.count()
    expected_rows = num_profiles * min(neighbours, num_profiles - 1)
    audit = _compute_audit_distances(profiles, neighbours, block_size)
    is_hit = col("distance") <= col("reach") + _DISTANCE_TOLERANCE
    metrics = F.count("*"), coalesce(avg(is_hit.cast("int")), lit(1.0))

    top_k, recall = None, 0.0
    for sweep in count():
        curve_ids = range(sweep * CURVES_PER_SWEEP, (sweep + 1) * CURVES_PER_SWEEP)
        num_partitions = CURVES_PER_SWEEP * max(
            1, math.ceil(num_profiles / (block_size * BLOCKS_PER_TASK))
        )
        search = partial(_search_blocks, block_size, neighbours)
        candidates = _sort_by_z_order(profiles, curve_ids, num_partitions).mapInArrow(
            search, _MATCH_SCHEMA
        )
        if top_k is not None:
            candidates = candidates.unionByName(top_k.drop("place"))
        top_k = materialize(_select_top_matches(candidates, neighbours), "neighbours")
        previous_miss_rate = 1 - recall
        row_count, recall = (
            top_k.join(broadcast(audit), "scheme_code", "left").agg(*metrics).first()
        )
        if row_count == expected_rows and recall >= TARGET_RECALL:
            return top_k
        if 1 - recall >= (1 - MIN_GAIN) * previous_miss_rate:
            block_size *= 2


def _search_blocks(
    block_size: int, neighbours: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for codes, points in _iter_blocks(batches, block_size):
        chunk_size = math.ceil(_DISTANCES_PER_CHUNK / len(codes))
        for start in range(0, len(codes), chunk_size):
            queries = (
                codes[start : start + chunk_size],
                points[start : start + chunk_size],
            )
            yield _find_nearest_in_block(queries, (codes, points), neighbours)


def _select_top_matches(matches: DataFrame, neighbours: int) -> DataFrame:
    deduped = matches.repartition("scheme_code").dropDuplicates(
        ["scheme_code", "neighbour_code"]
    )
    ranked = top_n_per_group(
        deduped, ["scheme_code"], ["distance", "neighbour_code"], neighbours
    )
    return ranked.select("scheme_code", "place", "neighbour_code", "distance")


def _compute_audit_distances(
    profiles: DataFrame, neighbours: int, block_size: int
) -> DataFrame:
    """Compute the exact k-th nearest neighbour distance (``reach``) for ``AUDIT_SIZE`` schemes."""
    sample = _to_vectors(
        profiles.orderBy(xxhash64("scheme_code")).limit(AUDIT_SIZE).toArrow()
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_size):
            yield _find_nearest_in_block(sample, block, neighbours)

    matches = profiles.mapInArrow(search_partition, _MATCH_SCHEMA)
    top_k = top_n_per_group(matches, ["scheme_code"], ["distance"], neighbours)
    return materialize(
        top_k.groupBy("scheme_code").agg(F.max("distance").alias("reach")), "audit"
    )


def _sort_by_z_order(
    profiles: DataFrame, curve_ids: range, num_partitions: int
) -> DataFrame:
    """Replicate the profiles once per curve, then range-partition and sort by Z-order key."""

    def add_sort_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, points = _to_vectors(pa.table(batch))
            for curve_id in curve_ids:
                yield batch.append_column(
                    "key", _compute_z_order_keys(points, curve_id)
                )

    return (
        profiles.mapInArrow(
            add_sort_keys, "scheme_code BIGINT, profile ARRAY<DOUBLE>, key BINARY"
        )
        .repartitionByRange(num_partitions, "key", "scheme_code")
        .sortWithinPartitions("key", "scheme_code")
        .drop("key")
    )


def _compute_z_order_keys(points: np.ndarray, curve_id: int) -> pa.Array:
    """Interleave the bits of the rotated and shifted coordinates, prefixed with the curve ID."""
    num_points, num_dims = points.shape
    rng = np.random.default_rng(curve_id)
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    normalized = (points @ rotation / _GRID_EXTENT + 1 + rng.random(num_dims)) / 3
    cells = (np.clip(normalized, 0, 1) * (2**48 - 1)).astype(">u8")
    bits = np.unpackbits(cells.view(np.uint8).reshape(num_points, num_dims, 8), axis=2)[
        :, :, -48:
    ]
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(num_points, -1), axis=1)
    return pa.array([curve_id.to_bytes(4) + key.tobytes() for key in keys], pa.binary())


def _to_vectors(profiles: pa.Table) -> ProfileVectors:
    values = profiles["profile"].combine_chunks().flatten().to_numpy()
    return profiles["scheme_code"].to_numpy(), values.reshape(
        len(profiles), -1 if profiles else 0
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[ProfileVectors]:
    """Yield consecutive blocks of ``block_size`` profiles, each deduplicated by scheme code.

    The remainder is merged into the last block to avoid an undersized one.
    """

    def deduplicate(table: pa.Table) -> ProfileVectors:
        codes, points = _to_vectors(table)
        codes, first_idx = np.unique(codes, return_index=True)
        return codes, points[first_idx]

    buffer = None
    for batch in batches:
        batch_table = pa.table(batch)
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= 2 * block_size:
            yield deduplicate(buffer[:block_size])
            buffer = buffer[block_size:]
    if buffer:
        yield deduplicate(buffer)


def _find_nearest_in_block(
    queries: ProfileVectors, block: ProfileVectors, neighbours: int
) -> pa.RecordBatch:
    """Find each query's nearest neighbours in ``block``, excluding self-matches."""
    (query_codes, query_points), (codes, points) = queries, block
    centre = np.median(points, axis=0)
    centred = points - centre
    distance_scores = (centred**2).sum(axis=1) - 2 * (query_points - centre) @ centred.T

    # Select one extra candidate because a query may match itself.
    k = min(neighbours + 1, len(codes))
    match_idx = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(query_codes)), k)
    is_not_self = query_codes[query_idx] != codes[match_idx]
    query_idx = query_idx[is_not_self]
    match_idx = match_idx[is_not_self]
    return pa.record_batch(
        {
            "scheme_code": query_codes[query_idx],
            "neighbour_code": codes[match_idx],
            "distance": np.sqrt(
                ((query_points[query_idx] - points[match_idx]) ** 2).sum(axis=1)
            ),
        }
    )

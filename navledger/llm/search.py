"""Exact top-k search by inner product, with block-max pruning.

Follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Vectors with consecutive ids form a block, which stores the maximum value of each term; a
signed component counts as two terms, one per sign. The inner product of a query's weights and these
maxima is an upper bound on every score in the block. Blocks are scored from the forward index in
descending order of upper bound, stopping once the next bound cannot beat the k-th result.

Pruning is effective when vectors are sparse or adjacent ids have similar vectors, and skips nothing
on dense random data. The result is exact either way.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from navledger.llm.arrays import from_lists, parent_indices
from navledger.operators.ranks import top_n_per_group
from navledger.session import materialize

BLOCK_ROWS = 16
SHARD_ROWS = 16_384
QUERIES_PER_BATCH = 16_384

# Ids are assigned to shards in contiguous ranges of this size, so adjacent ids share a block.
_IDS_PER_RANGE = 256
_CELLS_PER_CORE = 4
_QUERIES_PER_CHUNK = 1_024
_COMPONENTS_PER_CHUNK = 1 << 22
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_BIGINT_LIMITS = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    batch_queries: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return up to ``k`` vectors per query by highest inner product, breaking ties by smaller id.

    ``vectors`` has a ``vec_id`` and an integer ``vector``; ``queries`` has a ``query_id`` and a
    ``vector``. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. With
    ``exclude_own``, a query never matches the vector with the same id.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the BIGINT range.
    Work is partitioned into cells, each pairing one vector shard with one query batch.
    """
    vectors = _deduplicate_vectors(vectors, "vec_id")
    queries = _deduplicate_vectors(queries, "query_id")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, ceil(vectors.count() / shard_rows))
    n_batches = choose_batch_count(queries.count(), n_shards, cores, batch_queries)
    id_range = floor(col("vec_id") / min(_IDS_PER_RANGE, shard_rows))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_cell(df: DataFrame, shard: Column, batch: Column):
        # Cells are small but compute-heavy, so Spark must not coalesce their partitions by size.
        keyed = df.select("*", shard.alias("shard"), batch.alias("batch"))
        n_partitions = min(n_shards * n_batches, 64 * cores)
        return keyed.repartition(n_partitions, "shard", "batch").groupBy(
            "shard", "batch"
        )

    candidates = (
        group_by_cell(
            vectors, pmod(F.hash(id_range), lit(n_shards)), explode_range(n_batches)
        )
        .cogroup(
            group_by_cell(
                queries,
                explode_range(n_shards),
                pmod(F.hash("query_id"), lit(n_batches)),
            )
        )
        .applyInArrow(
            lambda shard, batch: _search_cell(shard, batch, k, exclude_own),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
    )
    ranked = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def choose_batch_count(
    n_queries: int, shards: int, cores: int, batch_queries: int = QUERIES_PER_BATCH
) -> int:
    """Return the number of batches to split the queries into.

    Each batch shuffles a copy of all vectors, so batches are as large as ``batch_queries``
    allows, unless that would leave cores idle.
    """
    batches_for_parallelism = min(
        ceil(_CELLS_PER_CORE * cores / shards), ceil(n_queries / _QUERIES_PER_CHUNK)
    )
    return max(1, ceil(n_queries / batch_queries), batches_for_parallelism)


def _deduplicate_vectors(df: DataFrame, id_column: str) -> DataFrame:
    valid_rows = df.select(
        col(id_column).cast("bigint"), col("vector").cast("array<bigint>")
    ).filter(col(id_column).isNotNull() & forall("vector", lambda x: x.isNotNull()))
    return materialize(
        valid_rows.groupBy(id_column).agg(F.max("vector").alias("vector")), "vectors"
    )


def _search_cell(
    shard: pa.Table, batch: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    if not len(shard) or not len(batch):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    vectors, queries = _to_matrices(shard["vector"], batch["vector"])
    chunks = np.array_split(queries, ceil(len(queries) / _QUERIES_PER_CHUNK))
    results = [search_blocks(vectors, chunk, k + exclude_own)[:2] for chunk in chunks]
    rows, scores = map(np.vstack, zip(*results, strict=True))
    vec_ids = shard["vec_id"].to_numpy()[rows]
    query_ids = np.broadcast_to(batch["query_id"].to_numpy()[:, None], rows.shape)
    mask = (vec_ids != query_ids) | (not exclude_own)
    return pa.table(
        [query_ids[mask], vec_ids[mask], scores[mask]], schema=_RESULT_SCHEMA
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [from_lists(column) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, (values, offsets) in zip(matrices, flattened, strict=True):
        rows = parent_indices(offsets)
        matrix[rows, np.arange(len(rows)) - offsets[rows]] = values.to_numpy()
    return matrices


def search_blocks(
    vectors: np.ndarray, queries: np.ndarray, k: int, block_rows: int = BLOCK_ROWS
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's unsorted top-k row indices and scores, and the total blocks scored."""
    n_rows, width = vectors.shape
    n_blocks = ceil(n_rows / block_rows)
    k = min(k, n_rows)
    n_padded = n_blocks * block_rows
    max_abs_score = width * _max_magnitude(vectors) * _max_magnitude(queries)
    # Floating point is fastest, and is exact as long as every sum fits in the significand.
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score * n_padded < 2**53 else object
    )
    sentinel_key = -(max_abs_score + 1) * n_padded

    def encode_sort_keys(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Pack each score and row into one integer that ranks by score, then by earlier row."""
        if dtype is object:
            return np.clip(
                scores, _BIGINT_LIMITS.min, _BIGINT_LIMITS.max
            ) * n_padded + (n_padded - 1 - rows)
        return scores.astype(np.int64) * n_padded + (n_padded - 1 - rows)

    padded = np.pad(vectors, ((0, n_padded - n_rows), (0, 0)), mode="edge").astype(
        dtype
    )
    forward_index = padded.reshape(n_blocks, block_rows, width)
    queries = queries.astype(dtype)
    term_maxima = np.hstack([forward_index.max(axis=1), -forward_index.min(axis=1)])
    term_weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
    upper_bounds = encode_sort_keys(
        term_weights @ term_maxima.T, np.arange(n_blocks) * block_rows
    )
    block_order = np.argsort(-upper_bounds, axis=1)

    top_keys = np.full((len(queries), k), sentinel_key, upper_bounds.dtype)
    active, blocks_scored = np.arange(len(queries)), 0
    step = int(
        np.clip(_COMPONENTS_PER_CHUNK // (len(queries) * block_rows * width), 1, 8)
    )
    for start in range(0, n_blocks, step):
        active = active[
            upper_bounds[active, block_order[active, start]]
            > top_keys[active].min(axis=1)
        ]
        if not len(active):
            break
        blocks = block_order[active, start : start + step]
        rows = (blocks[:, :, None] * block_rows + np.arange(block_rows)).reshape(
            len(active), -1
        )
        scores = (
            forward_index[blocks].reshape(len(active), -1, width)
            @ queries[active, :, None]
        )
        sort_keys = encode_sort_keys(scores[:, :, 0], rows)
        sort_keys[rows >= n_rows] = sentinel_key
        top_keys[active] = np.partition(
            np.hstack([top_keys[active], sort_keys]), -k, axis=1
        )[:, -k:]
        blocks_scored += blocks.size
    return (
        (n_padded - 1 - top_keys % n_padded).astype(np.int64),
        (top_keys // n_padded).astype(np.int64),
        blocks_scored,
    )


def _max_magnitude(matrix: np.ndarray) -> int:
    return max(1, int(matrix.max()), -int(matrix.min()))

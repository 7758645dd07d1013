from math import inf, nan

import numpy as np
import pytest

from navledger.llm import reports
from navledger.llm.reports_sql import NEAREST_EMBEDDINGS_SQL
from navledger.llm.search import (
    QUERIES_PER_BATCH,
    BLOCK_ROWS,
    choose_batch_count,
    search_blocks,
    top_k,
)
from tests.llm.support import run_sql, table, write_text_tables
from tests.sql_comparison import assert_same_table


def brute_force_top_k(vectors: dict, query: list[int], k: int) -> list[tuple[int, int]]:
    products = {
        key: sum(x * y for x, y in zip(query, vector))
        for key, vector in vectors.items()
    }
    scores = {
        key: min(max(product, -(2**63)), 2**63 - 1) for key, product in products.items()
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def assert_matches_brute_force(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> float:
    """Assert that the results match brute force and return the fraction of blocks scored."""
    rows, scores, n_scored_blocks = search_blocks(vectors, queries, k)
    for query, query_rows, query_scores in zip(
        queries.tolist(), rows, scores, strict=True
    ):
        expected = brute_force_top_k(dict(enumerate(vectors.tolist())), query, k)
        assert sorted(zip(query_rows, query_scores, strict=True)) == sorted(expected)
    return n_scored_blocks * BLOCK_ROWS / (len(vectors) * len(queries))


@pytest.mark.parametrize("n_rows", [1, 17, 700])
@pytest.mark.parametrize("magnitude", [1, 64, 10**5, 10**8, 2**62])
def test_pruning_is_exact_with_ties_and_large_components(n_rows, magnitude):
    rng = np.random.default_rng(n_rows)
    vectors, queries = (
        rng.integers(-magnitude, magnitude + 1, (n, 5)) for n in (n_rows, 12)
    )
    assert_matches_brute_force(vectors, queries, 10)


def test_most_blocks_are_pruned_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-20, 21, (50, 16)), 128, axis=0)
    vectors += rng.integers(-1, 2, vectors.shape)
    assert assert_matches_brute_force(vectors, vectors[::400], 20) < 0.1


def test_search_terminates_early_on_identical_vectors():
    vectors = np.ones((6400, 4), np.int64)
    assert assert_matches_brute_force(vectors, vectors[:3], 20) < 0.05


def search(
    spark, vectors: list[tuple], queries: list[tuple], k: int, **options
) -> list[tuple]:
    vectors_df = table(spark, vectors, "vec_id BIGINT, vector ARRAY<INT>")
    queries_df = table(spark, queries, "query_id BIGINT, vector ARRAY<INT>")
    return sorted(top_k(vectors_df, queries_df, k, **options).collect())


def test_sharded_and_batched_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n - 50: rng.integers(-2, 3, n % 5).tolist() if n % 3 else [1, 1]
        for n in range(400)
    }
    queries = {key: vector for key, vector in vectors.items() if key % 7 == 0}
    options = {"shard_rows": 60, "batch_queries": 20}
    actual = search(spark, [*vectors.items()], [*queries.items()], 9, **options)
    assert actual == [
        (key, rank, *match)
        for key, query in queries.items()
        for rank, match in enumerate(
            brute_force_top_k({n: v for n, v in vectors.items() if n != key}, query, 9),
            1,
        )
    ]


def test_batches_are_full_unless_cores_would_be_idle():
    assert choose_batch_count(100 * QUERIES_PER_BATCH, shards=2000, cores=1000) == 100
    assert choose_batch_count(QUERIES_PER_BATCH, shards=2, cores=4) == 8
    assert choose_batch_count(0, shards=1, cores=1000) == 1


def test_batch_searched_in_multiple_chunks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n_shards = 4 * spark.sparkContext.defaultParallelism
    vectors, queries = (
        dict(enumerate(rng.integers(-9, 10, (n, 3)).tolist()))
        for n in (2 * n_shards, 2500)
    )
    options = {"exclude_own": False, "shard_rows": 2}
    actual = search(spark, [*vectors.items()], [*queries.items()], 1, **options)
    assert actual == [
        (key, 1, *brute_force_top_k(vectors, query, 1)[0])
        for key, query in queries.items()
    ]


def test_search_ignores_nulls_and_deduplicates_ids(spark):
    vectors = [
        (1, [1]),
        (2, [2]),
        (2, [2]),
        (2, [3]),
        (3, None),
        (4, [9, None]),
        (None, [9]),
    ]
    queries = [(1, [1]), (1, [1]), (None, [1]), (5, None)]
    assert search(spark, vectors, queries, 5) == [(1, 1, 2, 3)]
    assert search(spark, vectors, queries, 5, exclude_own=False) == [
        (1, 1, 2, 3),
        (1, 2, 1, 1),
    ]


@pytest.mark.parametrize(("vectors", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_vectors_or_queries_return_no_rows(spark, vectors, queries):
    assert search(spark, vectors, queries, 5) == []


def test_non_finite_vectors_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [nan, 1.0]),
        (20, [-inf, 1.0]),
        (40, None),
    ]
    data_dir = write_text_tables(tmp_path, embeddings=[*rows, (3, [None, 1.0])])
    assert reports.nearest_embeddings(spark, data_dir).collect() == [
        (0, 1, 1, 32 * 64 - 64)
    ]


def test_scores_are_clamped_to_int64_range(spark, tmp_path):
    data_dir = write_text_tables(
        tmp_path, embeddings=[(0, [1.0]), (1, [3e38]), (2, [-3e38])]
    )
    actual = sorted(reports.nearest_embeddings(spark, data_dir).collect())
    assert actual == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]


def test_sample_report_matches_reference_sql(spark, large_sample_dir):
    actual = reports.nearest_embeddings(spark, large_sample_dir).toArrow()
    assert_same_table(actual, run_sql(NEAREST_EMBEDDINGS_SQL, large_sample_dir))

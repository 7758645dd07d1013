import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from navledger.llm import reports
from navledger.llm.hamming import find_spanning_edges
from navledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_SCALE_CONF,
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import collect_rows


@pytest.mark.parametrize("width", [3, 5])
def test_edge_case_fingerprints_match_brute_force(spark, width):
    docs = make_edge_case_documents()
    rows = documents(spark, docs).select(fingerprint("text", width)).collect()
    assert [row[0] % 2**64 for row in rows] == [
        brute_force.simhash(t, width) for _, t in docs
    ]


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def assert_components_match_brute_force(
    spark, fingerprints: set[int], max_distance: int = 3, **options
) -> int:
    """Assert that the connected components match brute force and return the edge count."""
    nodes = sorted(fingerprints)
    signed_table = pa.table({"fingerprint": np.array(nodes, np.uint64).view(np.int64)})
    edges = find_spanning_edges(
        spark.createDataFrame(signed_table), max_distance, **options
    ).collect()
    parent = dict(zip(nodes, nodes, strict=True))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(find_root(endpoint % 2**64) for endpoint in edge)
        parent[max_root] = min_root
    expected = brute_force.find_hamming_components(nodes, max_distance)
    assert list(map(find_root, nodes)) == [nodes[root_index] for root_index in expected]
    return len(edges)


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_pairs_within_max_distance_are_connected_regardless_of_bit_positions(
    spark, max_distance
):
    rng, fingerprints = random.Random(1), set()
    for distance in range(1, 6):
        for bits in combinations([0, 5, 17, 31, 32, 40, 62, 63], distance):
            value = rng.getrandbits(64)
            fingerprints |= {value, flip_bits(value, bits)}
    assert_components_match_brute_force(spark, fingerprints, max_distance)


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_splitting_skewed_bucket_preserves_components(spark, settings, plan):
    settings(plan)
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    varying_bits = [*range(32, 64), 3, 9]
    fingerprints = {
        flip_bits(centre, rng.sample(varying_bits, rng.randrange(2, 8)))
        for _ in range(1000)
    }
    assert_components_match_brute_force(spark, fingerprints, max_bucket_rows=100)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = {flip_bits(2**63, bits) for bits in combinations(range(0, 64, 2), 2)}
    assert assert_components_match_brute_force(spark, fingerprints) < 10 * len(
        fingerprints
    )


def make_near_duplicates() -> list[tuple]:
    original = generate_text(9, 4000)
    return [(n, f"{original} ending{n}") for n in (7, 3, 5)] + [
        (n, "Exact copy") for n in (9, 8)
    ]


def test_edge_case_components_match_brute_force(spark):
    docs = sorted(
        make_edge_case_documents() + make_near_duplicates(),
        key=lambda doc: (doc[0] is None, doc[0]),
    )
    root_indices = brute_force.find_hamming_components(
        [brute_force.simhash(text) for _, text in docs]
    )
    components_df = find_near_duplicates(documents(spark, docs))
    assert collect_rows(components_df, "doc_id", "component_id") == Counter(
        (doc[0], docs[root_index][0])
        for doc, root_index in zip(docs, root_indices, strict=True)
    )


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_deduplication_keeps_one_row_per_component(spark, settings, plan):
    settings(plan)
    unique_docs = [
        (1, None),
        (20, generate_text(1, 30)),
        (20, generate_text(2, 30)),
        (None, generate_text(3, 30)),
    ]
    duplicates = [
        (2, ""),
        *unique_docs,
        (None, "exact COPY"),
        *[(n, "exact copy") for n in range(30, 90)],
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_near_duplicates() + unique_docs + duplicates)
    )
    representatives = [doc for doc in make_near_duplicates() if doc[0] in (3, 8)]
    assert collect_rows(deduplicated_df) == collect_rows(
        documents(spark, unique_docs + representatives)
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_report_matches_brute_force(spark, sample_dir):
    docs = stored_rows(sample_dir, "documents", "doc_id, text")
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    assert sorted(reports.near_duplicate_groups(spark, sample_dir).collect()) == [
        (doc[0], f"{value:016x}", docs[root_index][0])
        for doc, value, root_index in zip(
            docs,
            fingerprints,
            brute_force.find_hamming_components(fingerprints),
            strict=True,
        )
    ]

from collections import Counter

import pytest

from navledger.llm import reports
from navledger.llm.decontamination import measure_contamination, drop_contaminated
from navledger.llm.phrase_index import build_index, find_passages
from navledger.llm.tables import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_SCALE_CONF,
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    table,
)
from tests.support import collect_rows


def benchmark(spark, items: list[tuple]):
    return table(spark, items, TABLE_SCHEMAS["benchmark"])


def assert_matches_brute_force(
    spark, docs, items, size=10, slop=2, **index_options
) -> Counter:
    index = build_index(documents(spark, docs), **index_options)
    actual = measure_contamination(index, benchmark(spark, items), size, slop).collect()
    expected = Counter(brute_force.compute_contamination(docs, items, size, slop))
    assert Counter((*row[:4], tuple(row.item_ids)) for row in actual) == expected
    return expected


@pytest.mark.parametrize("batch_size", [100, 1])
def test_finds_exact_and_proximity_matches_with_positions(spark, batch_size):
    docs = [
        (1, "The QUICK, brown fox; the quick old brown fox"),
        (2, "quick brown"),
        (3, "fox"),
    ]
    docs += [(4, "quick a b c brown fox"), (5, "brown quick fox")]
    phrases = [
        ("fox", ["quick", "brown", "fox"]),
        ("none", []),
        ("absent", ["quick", "hare"]),
    ]
    phrases = table(spark, phrases, "item_id STRING, words ARRAY<STRING>")
    matches_df = find_passages(
        build_index(documents(spark, docs)), phrases, 2, batch_size
    )
    expected = [(1, "fox", 1, 4, True), (1, "fox", 5, 9, False)]
    assert sorted(matches_df.drop("text_hash").collect()) == expected


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_small_vocabulary_texts_match_brute_force(spark, settings, plan):
    settings(plan)
    docs = [(n, generate_text(n, n % 60, vocabulary=5)) for n in range(200)]
    items = [(n, generate_text(1000 + n, 3 + n, vocabulary=5)) for n in range(2, 12)]
    expected = assert_matches_brute_force(spark, docs, items, size=7, shard_bytes=700)
    assert any(
        0 < n_hit < n_near < n_words for _, n_words, n_hit, n_near, _ in expected
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    excerpt = " ".join(generate_text(1, 50_000).split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "one two"),
        (4, excerpt),
        (4, excerpt),
    ]
    items += [
        (None, generate_text(4, 10)),
        (5, "École"),
        (6, "東京 😀"),
        (7, generate_text(2, 15)),
    ]
    assert_matches_brute_force(spark, make_edge_case_documents(), items)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_drops_only_contaminated_rows(spark):
    item = generate_text(7, 14)
    partial_item = " ".join(item.split()[:9])
    clean_docs = [
        (1, generate_text(8, 40)),
        (None, f"{partial_item} other"),
        (3, None),
        (3, None),
    ]
    contaminated_docs = [(1, f"So: {item.upper()}!"), (None, item)]
    result_df = drop_contaminated(
        documents(spark, clean_docs + contaminated_docs), benchmark(spark, [(1, item)])
    )
    assert collect_rows(result_df) == collect_rows(documents(spark, clean_docs))


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    def hash_item_ids(item_ids: tuple) -> str:
        return brute_force.sha256(",".join(sorted(map(str, item_ids))))

    docs = stored_rows(sample_dir, "documents", "doc_id, text")
    expected = brute_force.compute_contamination(
        docs, stored_rows(sample_dir, "benchmark", "*")
    )
    assert sorted(reports.benchmark_contamination(spark, sample_dir).collect()) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hash_item_ids(item_ids),
            n_hit > 0,
            n_near,
        )
        for doc_id, n_words, n_hit, n_near, item_ids in expected
    ]
    assert any(n_hit for _, _, n_hit, _, _ in expected)

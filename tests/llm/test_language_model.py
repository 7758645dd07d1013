import random
from math import isfinite

import numpy as np
import pytest

from navledger.llm import bloom, language_model, reports
from navledger.llm.language_model import score_documents, train_model
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import collect_rows


def probe_bloom_filter(bits: bytes, keys: np.ndarray) -> np.ndarray:
    return bloom.probe_levels(
        bits, np.zeros(len(keys), int), np.full(len(keys), len(bits)), keys
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 2**40)
    bits = bloom.build_shard(keys, counts)

    level_errors = probe_bloom_filter(bits, keys) - (1 + np.floor(np.log2(counts)))
    assert level_errors.min() == 0
    assert (level_errors > 0).mean() < 0.02 and (
        probe_bloom_filter(bits, absent_keys) > 0
    ).mean() < 0.02
    assert len(bits) < 2 * len(keys)
    assert bloom.estimate_counts(np.array([0, 1, 2, 3, 41], np.int8)).tolist() == [
        0,
        1,
        2.5,
        5.5,
        1.5 * 2**40 - 0.5,
    ]


def generate_sentence(rng: random.Random) -> list[str]:
    """Generate synthetic words from a Markov chain with two possible successors per word."""
    word_ids = [rng.randrange(100)]
    for _ in range(30):
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 2])) % 100)
    return [f"w{word_id}" for word_id in word_ids]


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_text_scores_higher_than_shuffled_text(spark, order):
    rng = random.Random(2)
    training_docs = [(n, " ".join(generate_sentence(rng))) for n in range(1000)]
    model = train_model(documents(spark, training_docs), order, shard_bytes=20_000)
    held_out = [generate_sentence(rng) for _ in range(40)]
    texts = held_out + [rng.sample(words, len(words)) for words in held_out]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    rows = sorted(score_documents(docs_df, model).collect())
    for original, shuffled in zip(rows[:40], rows[40:], strict=True):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > original.base_score + 20 > shuffled.score


def test_scores_match_hand_computed_values(spark):
    model = train_model(documents(spark, [(1, "a b")]))
    (row,) = score_documents(documents(spark, [(1, "A b")]), model).collect()
    # Each of the three tokens occurs once in training, after the only occurrence of its context.
    assert row.base_score == pytest.approx(3 * np.log10(2 / 7))
    assert row.score == pytest.approx(3 * np.log10(0.5 / 51 + (1 - 0.5 / 51) * 2 / 7))


def test_edge_case_base_scores_are_exact_with_and_without_broadcast(spark, monkeypatch):
    docs = make_edge_case_documents()
    model = train_model(documents(spark, docs[::2]), shard_bytes=300_000)
    n_tokens, expected = brute_force.compute_unigram_scores(
        *[[t for _, t in d] for d in (docs[::2], docs)]
    )
    scores = score_documents(documents(spark, docs), model).collect()
    assert model.totals.tokens == n_tokens
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in docs]
    assert [row[1:4] for row in scores] == [
        pytest.approx(values) for values in expected
    ]
    assert all(isfinite(row.score) and row.score < 0 for row in scores)

    monkeypatch.setattr(language_model, "SLICE_BYTES", 400_000)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 50_000)
    no_broadcast_df = score_documents(
        documents(spark, docs), model, max_broadcast_bytes=0
    )
    assert collect_rows(no_broadcast_df) == collect_rows(
        spark.createDataFrame(scores, no_broadcast_df.schema)
    )


def test_model_size_grows_with_corpus_size(spark):
    docs = [(n, generate_text(n, 100)) for n in range(500)]
    small_model, large_model = (
        train_model(documents(spark, docs[:size])) for size in (50, 500)
    )
    assert large_model.size > 2 * small_model.size


def test_handles_empty_training_and_scoring_input(spark):
    model = train_model(documents(spark, []))
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    for max_broadcast_bytes in (model.size, 0):
        assert score_documents(
            documents(spark, []), model, max_broadcast_bytes
        ).isEmpty()


def test_report_excludes_held_out_texts_from_training(spark, sample_dir):
    docs = stored_rows(sample_dir, "documents", "doc_id, text")
    training_texts = [
        text for doc_id, text in docs if brute_force.assign_fold(doc_id, 7) != 2
    ]
    total_tokens, expected = brute_force.compute_unigram_scores(
        training_texts, [text for _, text in docs]
    )
    rows = sorted(reports.language_model_scores(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == [
        (
            doc_id,
            brute_force.assign_fold(doc_id, 7) == 2,
            n_tokens,
            n_known,
            total_tokens,
            pytest.approx(base_score, 1e-12),
        )
        for (doc_id, _), (n_tokens, n_known, base_score) in zip(
            docs, expected, strict=True
        )
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

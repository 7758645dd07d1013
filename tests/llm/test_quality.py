import numpy as np
import pyarrow as pa
import pytest
import xxhash

from navledger.llm import random_indexing, reports
from navledger.llm.network import fit_network, fit_temperature
from navledger.llm.quality import filter_by_quality, train_quality_model
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    table,
    write_text_tables,
)
from tests.support import collect_rows


def test_context_vector_sums_rotated_index_vectors_of_neighbours(spark):
    def get_bucket(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word) % random_indexing.NUM_WORD_BUCKETS

    texts = [generate_text(n, n % 9, vocabulary=30) for n in range(60)]
    index_vectors = random_indexing.build_index_vectors()
    expected = np.zeros_like(index_vectors)
    for words in map(str.split, texts):
        for left_word, right_word in zip(words, words[1:]):
            expected[get_bucket(right_word)] += np.roll(
                index_vectors[get_bucket(left_word)], -1
            )
            expected[get_bucket(left_word)] += np.roll(
                index_vectors[get_bucket(right_word)], 1
            )
    actual = random_indexing.build_context_vectors(
        documents(spark, list(enumerate(texts)))
    )
    assert np.array_equal(actual, expected)

    vectors = random_indexing.build_word_vectors(actual)
    pooled = random_indexing.pool_features(pa.array(["de fi de", ""]), vectors)
    mean = (2 * vectors[get_bucket("de")] + vectors[get_bucket("fi")]) / 3
    directions, norms, _ = np.split(pooled[0], [len(mean), len(mean) + 2])
    assert np.allclose(
        directions * norms.repeat(random_indexing.DIMENSIONS), mean, atol=1e-6
    )
    assert not pooled[1].any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    points = rng.uniform(-1, 1, (16_000, 2))
    true_probs = np.where(points[:, 0] * points[:, 1] > 0, 0.85, 0.15)
    labels = (rng.random(len(points)) < true_probs).astype(int)
    predicted = fit_network(points[:8000], labels[:8000]).probabilities(points[8000:])
    assert ((predicted > 0.5) == (true_probs[8000:] > 0.5)).mean() > 0.93
    for is_confident in (predicted > 0.7, predicted < 0.3):
        assert (
            abs(predicted[is_confident].mean() - labels[8000:][is_confident].mean())
            <= 0.04
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def graded(doc_id: int) -> tuple[int, str]:
    """Generate a synthetic document, corrupting every third one in one of three ways."""
    words = generate_text(doc_id, 40 + doc_id % 200).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 30),
    ]
    return doc_id, " ".join(words) if doc_id % 3 else corrupted_texts[doc_id // 3 % 3]


def make_labels_df(spark, rows: list[tuple]):
    return table(spark, rows, "doc_id BIGINT, quality INT")


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(200, 800)]
    labels += [(None, 1), (121, 0), (121, 1), (100, None), (101, 7), (9999, 1)]
    docs_df = documents(
        spark, [*map(graded, range(200, 800)), *make_edge_case_documents()]
    )
    model = train_quality_model(
        docs_df, make_labels_df(spark, labels), max_examples=400
    )

    filtered_df = filter_by_quality(
        documents(spark, [*map(graded, range(1000, 1090))]), model
    )
    expected_docs = [graded(n) for n in range(1000, 1090) if n % 3]
    assert collect_rows(filtered_df) == collect_rows(documents(spark, expected_docs))
    scores = (
        documents(spark, make_edge_case_documents())
        .select("text", model.score("text"))
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {t or "" for t, _ in scores}
    )


@pytest.mark.parametrize(
    ("docs", "labels", "score"),
    [([], [], 1), ([(1, "a")], [(1, 1)], 1), ([(1, "a")], [(1, 0)], 0)],
    ids=["empty tables", "all good", "all bad"],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, docs, labels, score):
    model = train_quality_model(documents(spark, docs), make_labels_df(spark, labels))
    scores_df = documents(spark, [(1, "b"), (2, None)]).select(model.score("text"))
    assert collect_rows(scores_df) == {(score,): 2}


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label: int, source: str):
        labels = [
            (
                n,
                (
                    held_out_label
                    if brute_force.assign_fold(n, 4) == 2
                    else int(n % 3 > 0)
                ),
                held_out_label,
            )
            for n in range(90)
        ]
        docs = [(*graded(n), source, source, len(source)) for n in range(90)]
        data_dir = write_text_tables(
            tmp_path_factory.mktemp("text"), documents=docs, labels=labels
        )
        return collect_rows(reports.quality_scores(spark, data_dir))

    assert compute_scores(0, "a") == compute_scores(1, "other")


def test_held_out_sample_documents_meet_recall_thresholds(spark, large_sample_dir):
    labels = dict(stored_rows(large_sample_dir, "labels", "doc_id, quality"))
    rows = reports.quality_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (brute_force.assign_fold(row.doc_id, 4) == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

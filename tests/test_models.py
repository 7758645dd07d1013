"""Test ML models against brute-force results, held-out labels and injected anomalies."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from navledger.operators.category_model import predict_categories
from navledger.operators.prices import daily_prices
from navledger.operators.profiles import fit_k_means, compute_pca_exposures
from navledger.plans import models
from navledger.session import MAX_GROUP_ROWS_SETTING
from navledger.sources.tables import read_table
from tests.sql_comparison import compute_exact_profiles
from tests.support import make_price_row, collect_rows


def make_profiles_df(spark, points: np.ndarray):
    rows = list(enumerate(points.tolist()))
    return spark.createDataFrame(rows, "scheme_code BIGINT, profile ARRAY<DOUBLE>")


def compute_centroid_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    cluster_ids, assigned_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return distances[np.arange(len(points)), assigned_indices], distances.min(axis=1)


def assert_valid_clusters(clusters_df, codes: np.ndarray, points: np.ndarray) -> None:
    clusters_pdf = clusters_df.toPandas().sort_values("scheme_code")
    assert list(clusters_pdf.scheme_code) == list(codes)
    if len(codes):
        assert set(clusters_pdf.cluster_id) <= set(range(8))
        assigned_dist, nearest_dist = compute_centroid_distances(
            points, clusters_pdf.cluster_id.to_numpy()
        )
        assert np.allclose(clusters_pdf.distance, assigned_dist, rtol=0, atol=1e-9)
        assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.98
        quantiles = (
            8 * np.argsort(np.argsort(points.sum(axis=1), kind="stable")) // len(codes)
        )
        assert (assigned_dist**2).sum() <= (
            compute_centroid_distances(points, quantiles)[0] ** 2
        ).sum() + 1e-12


def test_clusters_converge_and_beat_return_quantile_baseline(spark, any_dir):
    assert_valid_clusters(
        models.cluster_schemes(spark, any_dir), *compute_exact_profiles(any_dir)
    )


@pytest.mark.parametrize(
    ("size", "kinds"), [(1, 1), (5, 5), (40, 1), (40, 3), (400, 400)]
)
def test_k_means_handles_few_or_duplicate_profiles(spark, settings, size, kinds):
    settings({MAX_GROUP_ROWS_SETTING: 10})
    points = np.random.default_rng(4).normal(0, 0.03, (kinds, 12))[
        np.arange(size) % kinds
    ]
    assert_valid_clusters(
        fit_k_means(make_profiles_df(spark, points), 8), np.arange(size), points
    )


def test_return_factors_match_numpy_svd(spark, any_dir):
    codes, points = compute_exact_profiles(any_dir)
    factors_pdf = (
        models.return_factors(spark, any_dir)
        .toPandas()
        .sort_values(["factor", "scheme_code"])
    )
    assert list(factors_pdf.scheme_code) == list(codes) * 3
    if len(codes):
        centred = points - points.mean(axis=0)
        _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
        for index, component in enumerate(components[:3]):
            rows = factors_pdf[factors_pdf.factor == index + 1]
            signed_component = component * np.sign(
                component[np.abs(component).argmax()]
            )
            assert np.allclose(
                rows.exposure, centred @ signed_component, rtol=0, atol=1e-9
            )
            assert np.allclose(
                rows.variance_share,
                singular_values[index] ** 2 / (singular_values**2).sum(),
            )


def test_pca_returns_no_factors_for_three_distinct_profiles(spark):
    assert compute_pca_exposures(
        make_profiles_df(spark, np.eye(12)[[0, 1, 2, 0, 1]]), 3
    ).isEmpty()


def test_category_model_halves_majority_class_baseline_errors(spark, large_sample_dir):
    result_pdf = models.predict_scheme_category(spark, large_sample_dir).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.data_split == split] for split in ("train", "test")
    )
    baseline_errors = (
        test_pdf.scheme_category != train_pdf.scheme_category.mode()[0]
    ).sum()
    assert len(test_pdf) >= 100
    assert (
        test_pdf.scheme_category != test_pdf.predicted_category
    ).sum() <= baseline_errors / 2


def test_predicts_training_label_for_every_scheme_without_test_leakage(
    spark, awkward_dir
):
    prices_df = daily_prices(read_table(spark, awkward_dir, "nav_history"))
    metadata_df = read_table(spark, awkward_dir, "scheme_metadata")
    result_df = predict_categories(prices_df, metadata_df)
    label_cols = ["scheme_code", "scheme_category"]
    assert collect_rows(result_df, *label_cols) == collect_rows(
        metadata_df, *label_cols
    )
    train_labels = collect_rows(
        result_df.where("data_split = 'train'"), "scheme_category"
    )
    assert set(collect_rows(result_df, "predicted_category")) <= set(train_labels)

    is_test = (col("scheme_code") % 5 == 0) & (col("scheme_category") != "")
    relabelled_df = metadata_df.withColumn(
        "scheme_category", when(is_test, "Other").otherwise(col("scheme_category"))
    )
    compare_cols = ["scheme_code", "data_split", "predicted_category"]
    assert collect_rows(
        predict_categories(prices_df, relabelled_df), *compare_cols
    ) == collect_rows(result_df, *compare_cols)


def test_predictions_are_null_without_training_data(spark, tables):
    data_dir = tables(
        scheme_metadata=[(5, None, None, "Equity", None), (6, None, None, "", "A")]
    )
    assert collect_rows(models.predict_scheme_category(spark, data_dir)) == Counter(
        [(5, "Equity", "test", None), (6, "", "unlabelled", None)]
    )


def test_flags_injected_anomalies_but_not_market_crash(spark, tables):
    rng = random.Random(8)
    dates = [date(2024, 1, 1) + timedelta(days=n) for n in range(200)]
    market_returns = [-0.2 if n == 120 else rng.gauss(0, 0.01) for n in range(200)]
    rows = []
    for code in range(1, 9):
        nav = 50.0
        for n, nav_date in enumerate(dates):
            nav *= math.exp(market_returns[n] * (0.8 + code / 20) + rng.gauss(0, 0.001))
            nav *= 0.1 if (code, n) == (2, 80) else 1
            spike_factor = {(1, 50): 10, (3, 150): 1.03, (4, 199): 0.9, (5, 0): 10}.get(
                (code, n), 1
            )
            rows.append(make_price_row(code, str(nav_date), nav * spike_factor))
    data_dir = tables(
        nav_history=[
            *rows,
            make_price_row(9, "2024-01-01", 1.0),
            make_price_row(9, "2024-01-02", math.nan),
        ],
        scheme_metadata=[(code, None, None, "Equity", None) for code in range(1, 9)],
    )

    scores_df = models.score_price_anomalies(spark, data_dir)
    assert scores_df.where("anomaly_score BETWEEN 0 AND 1").count() == len(rows) + 1
    flagged_rows = collect_rows(
        scores_df.where("finding <> 'normal'"), "scheme_code", "nav_date", "finding"
    )
    assert flagged_rows == Counter(
        [
            (1, dates[50], "slip"),
            (2, dates[80], "shift"),
            (3, dates[150], "slip"),
            (4, dates[199], "unconfirmed"),
            (5, dates[0], "unconfirmed"),
        ]
    )


def test_every_valid_price_has_anomaly_score(spark, any_dir):
    scores_df = models.score_price_anomalies(spark, any_dir).where(
        "anomaly_score BETWEEN 0 AND 1"
    )
    assert (
        scores_df.count()
        == daily_prices(read_table(spark, any_dir, "nav_history")).count()
    )

"""Check that approximate results stay within their error bounds relative to exact results."""

import math

import numpy as np
import pytest

from navledger.operators.neighbours import find_nearest_neighbours
from navledger.operators.sketches import estimate_active_schemes
from navledger.plans import estimates
from navledger.plans.shared_sql import PRICES
from tests.sql_comparison import compute_exact_profiles, run_sql
from tests.support import collect_rows


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    exact = run_sql(
        f"""WITH {PRICES}
        SELECT scheme_category, year(nav_date) AS nav_year, list(r ORDER BY r) AS returns
        FROM day_returns LEFT JOIN scheme_metadata USING (scheme_code) GROUP BY ALL""",
        any_dir,
    ).to_pylist()
    result = {
        row[:2]: row
        for row in estimates.approx_return_quantiles(spark, any_dir).collect()
    }
    assert len(result) == len(exact)
    for group in exact:
        row, returns = (
            result[group["scheme_category"], group["nav_year"]],
            group["returns"],
        )
        n = len(returns)
        assert row.return_count == n
        assert row.p01 <= row.p50 <= row.p99
        for q, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            min_rank = math.floor((q - 0.001) * n) - 1
            max_rank = math.ceil((q + 0.001) * n) + 1
            assert (
                returns[max(min_rank, 1) - 1]
                <= estimate
                <= returns[min(max_rank, n) - 1]
            )


def test_active_scheme_counts_are_within_five_percent(spark, any_dir):
    exact = run_sql(
        f"""WITH {PRICES}, months AS (
            SELECT date_trunc('month', nav_date)::DATE AS month_start, count(*) AS row_count,
                   list(DISTINCT scheme_code) AS codes
            FROM usable GROUP BY 1)
        SELECT month_start, row_count, len(codes) AS month_schemes, list_unique(flatten(
            list(codes) OVER (ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)))
            AS year_schemes
        FROM months ORDER BY 1""",
        any_dir,
    ).to_pylist()
    result = sorted(estimates.approx_active_schemes(spark, any_dir).collect())
    for row, month in zip(result, exact, strict=True):
        expected = tuple(month.values())
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    prices_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id div 2 AS scheme_code",
        "make_date(2024, 1 + int(id % 3), 9) AS nav_date",
        "1d AS nav",
    )
    columns = ["month_start", "month_schemes", "year_schemes"]
    estimated = collect_rows(estimate_active_schemes(prices_df), *columns)
    assert max(estimated)[1:] == pytest.approx((100_000, 150_000), rel=0.05)
    assert (
        collect_rows(
            estimate_active_schemes(prices_df.union(prices_df).repartition(7)), *columns
        )
        == estimated
    )


def test_heavy_hitters_are_found_with_exact_counts(spark, any_dir):
    exact = run_sql(
        """SELECT scheme_code, count(*) AS own, sum(own) OVER ()::BIGINT AS total FROM nav_history
        WHERE scheme_code IS NOT NULL GROUP BY 1 QUALIFY own * 500 > total""",
        any_dir,
    )
    expected = {tuple(row.values()): 1 for row in exact.to_pylist()}
    assert collect_rows(estimates.approx_heavy_schemes(spark, any_dir)) == expected


def assert_near_neighbours(result_df, codes: np.ndarray, points: np.ndarray) -> None:
    k = max(min(5, len(codes) - 1), 0)
    neighbours = result_df.toPandas().sort_values(
        ["scheme_code", "distance", "neighbour_code"]
    )
    assert list(neighbours.scheme_code) == list(np.repeat(codes, k))
    assert list(neighbours.place) == list(range(1, k + 1)) * len(codes)
    hits = 0
    for code, rows in neighbours.groupby("scheme_code"):
        assert len({code, *rows.neighbour_code}) == k + 1
        distances = np.linalg.norm(
            points - points[np.searchsorted(codes, code)], axis=1
        )
        expected_distances = distances[np.searchsorted(codes, rows.neighbour_code)]
        assert np.allclose(rows.distance, expected_distances, rtol=0, atol=1e-9)
        hits += (expected_distances <= np.partition(distances, k)[k] + 1e-9).sum()
    assert hits >= 0.9 * len(neighbours)


def test_similar_schemes_meet_nearest_neighbour_recall_target(spark, any_dir):
    result_df = estimates.approx_similar_schemes(spark, any_dir)
    assert_near_neighbours(result_df, *compute_exact_profiles(any_dir))


@pytest.mark.parametrize("size", [0, 1, 2, 6, 33, 6000])
def test_finds_neighbours_when_block_covers_small_fraction_of_schemes(spark, size):
    # Random noise is the worst case. A third of the profiles are identical, and a few are outliers.
    points = np.random.default_rng(size).normal(0, 0.03, (size, 12))
    points[::3] = 0.005
    points[1::50, 4] += 2.3
    codes = np.arange(size) * 2**33
    rows = list(zip(codes.tolist(), points.tolist(), strict=True))
    profiles_df = spark.createDataFrame(
        rows, "scheme_code BIGINT, profile ARRAY<DOUBLE>"
    )
    assert_near_neighbours(
        find_nearest_neighbours(profiles_df, 5, block_size=32), codes, points
    )


def test_block_size_increases_until_recall_target_is_met(spark):
    points = np.random.default_rng(1).normal(0, 0.03, (300, 12))
    codes = np.arange(300)
    rows = list(zip(codes.tolist(), points.tolist(), strict=True))
    profiles_df = spark.createDataFrame(
        rows, "scheme_code BIGINT, profile ARRAY<DOUBLE>"
    )
    assert_near_neighbours(
        find_nearest_neighbours(profiles_df, 5, block_size=1), codes, points
    )

"""Test query plan shapes and force the large-data and skew code paths on small datasets."""

import random
from datetime import date, datetime, timedelta
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, datediff, lit, spark_partition_id

from navledger import session
from navledger.operators import fund_plans, peers, prices, siblings
from navledger.operators.components import find_connected_components
from navledger.operators.joins import MAX_BROADCAST_SETTING, join_lookup
from navledger.operators.ranks import with_positions
from navledger.plans import (
    audits,
    charts,
    comparisons,
    comparisons_sql,
    crawling,
    lists,
    loading,
    models,
    performance,
    rankings,
)
from navledger.session import MAX_GROUP_ROWS_SETTING
from navledger.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.sql_comparison import assert_matches_sql, get_reference_sql
from tests.support import document, make_price_row, collect_rows

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    MAX_GROUP_ROWS_SETTING: 1,
    MAX_BROADCAST_SETTING: -1,
}


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        comparisons.category_index,
        comparisons.beta_to_category,
        comparisons.fund_house_returns,
        comparisons.quartile_persistence,
        charts.scheme_nav_series,
        lists.schemes_by_position,
        rankings.backtest_top_picks,
        rankings.nav_on_or_after,
        rankings.top_returns_keep_ties,
    ],
)
def test_large_scale_plans_match_reference_sql(
    spark, settings, monkeypatch, awkward_dir, job
):
    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(peers, "MAX_BROADCAST_BENCHMARK_ROWS", 0)
    result = job(spark, awkward_dir)
    assert_matches_sql(result.toArrow(), get_reference_sql(job), awkward_dir)
    assert "Broadcast" not in get_final_plan(result)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, settings):
    settings(LARGE_SCALE_CONF)
    df = spark.range(8000, numPartitions=16).selectExpr(
        "int(NULL) AS key", "1 AS value"
    )
    numbered_df = with_positions(df, ["key"], ["value"], largest_group=8000)
    assert sorted(row.position for row in numbered_df.collect()) == list(range(8000))
    assert sum("positions" in path for path in numbered_df.inputFiles()) == 8


@pytest.mark.parametrize(
    "max_hot_schemes", [100, 1], ids=["singled out", "too many to list"]
)
def test_skewed_schemes_match_reference_sql(
    spark, awkward_dir, monkeypatch, max_hot_schemes
):
    monkeypatch.setattr(prices, "HOT_SCHEME_ROWS", 500)
    monkeypatch.setattr(prices, "MAX_HOT_SCHEMES", max_hot_schemes)
    result = performance.daily_returns(spark, awkward_dir)
    assert_matches_sql(
        result.toArrow(), get_reference_sql(performance.daily_returns), awkward_dir
    )
    assert "partial_max" in get_final_plan(result)


def test_moving_averages_are_independent_of_arrow_batch_boundaries(
    spark, settings, awkward_dir
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    result = charts.moving_averages(spark, awkward_dir)
    assert_matches_sql(
        result.toArrow(), get_reference_sql(charts.moving_averages), awkward_dir
    )
    assert get_final_plan(result).count("Exchange ") == 1


def test_non_skewed_schemes_are_shuffled_and_sorted_once(spark, awkward_dir):
    plan = get_final_plan(performance.max_drawdown(spark, awkward_dir))
    assert (plan.count("Exchange "), plan.count(" Sort ")) == (1, 1)


def test_top_returns_scans_lookback_once_and_aggregates_before_shuffle(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(rankings.top_returns(spark, sample_dir))
    assert plan.count("nav_history.parquet") == 1
    assert "GreaterThanOrEqual(nav_date,2020-01-02)" in plan
    assert "is_live" not in plan
    assert "partial_max" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [rankings.latest_nav, loading.replace_nav_history])
def test_raw_price_join_uses_aqe_skew_handling(spark, settings, tables, job):
    table_rows = generate_edge_case_tables()
    rng = random.Random(1)
    table_rows["nav_history"] += [
        make_price_row(5, "2025-02-01", rng.random()) for _ in range(60_000)
    ]
    data_dir = tables(**table_rows)
    settings(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    tables(nav_history=table_rows["nav_history"][-30_000:])
    result = job(spark, data_dir)
    assert "skew=true" in get_final_plan(result)
    assert_matches_sql(result.toArrow(), get_reference_sql(job), data_dir)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_salts_hot_key_across_partitions(spark, settings, how):
    df = spark.range(6000).selectExpr(
        "if(id % 3 > 0, 7, nullif(id % 100, 0)) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id div 2 AS key", "id AS value")
    expected = collect_rows(df.join(lookup_df, "key", how))
    settings({**LARGE_SCALE_CONF, MAX_GROUP_ROWS_SETTING: 100})
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_rows(joined_df) == expected
    rows_per_partition = collect_rows(joined_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def get_max_salt_buckets(scratch_dir) -> int:
    files = scratch_dir.glob("navledger/hot-keys-*/*.parquet")
    return max(
        n for file in files for n in pq.read_table(file)["hot_lanes"].to_pylist()
    )


@pytest.mark.parametrize(
    "job",
    [
        crawling.crawl_and_land,
        audits.history_reload_diff,
        models.predict_scheme_category,
    ],
)
def test_skewed_paths_schemes_and_features_are_salted(
    spark, settings, tables, tmp_path, job
):
    noon = datetime(2025, 1, 6, 12)
    bodies = ['{"scheme_code": 5}', "not a task"]
    data_dir = tables(
        crawl_messages=[(n, noon, bodies[n % 2]) for n in range(4000)],
        nav_responses=[(1, noon, "/mf/5/latest", 200, 1, "{}")],
        nav_history=[make_price_row(5, "2024-01-02", 1.0 + n) for n in range(2000)],
        landed_files=[(1, "5.json", noon, document(5, ("2-1-2024", 1)))],
        scheme_metadata=[
            (n, "A", "Open", f"kind {n % 3}", f"x{n % 3}") for n in range(2000)
        ],
    )
    expected = collect_rows(job(spark, data_dir))
    settings({**LARGE_SCALE_CONF, MAX_GROUP_ROWS_SETTING: 100})
    with mock.patch.object(session, "shared_folder", return_value=str(tmp_path)):
        assert collect_rows(job(spark, data_dir)) == expected
    assert get_max_salt_buckets(tmp_path) == 20


def make_single_family_data(spark, series: np.ndarray):
    """Build returns and metadata DataFrames for one family from a scheme-by-day return matrix."""
    codes, days = np.indices(series.shape).reshape(2, -1)
    dates = [date(2020, 1, 1) + timedelta(day) for day in days.tolist()]
    returns = pa.table(
        {"scheme_code": codes, "nav_date": dates, "day_return": series.ravel()}
    )
    metadata_exprs = [
        "id AS scheme_code",
        "'A' AS fund_house",
        "'Debt' AS scheme_category",
    ]
    return spark.createDataFrame(returns), spark.range(len(series)).selectExpr(
        *metadata_exprs
    )


def test_grouping_large_family_prunes_most_tiles(spark):
    rng = np.random.default_rng(1)
    correlated = rng.normal(size=120) + rng.normal(0, 0.05, (80, 120))
    duplicates = np.tile(rng.normal(size=120), (100, 1))
    uncorrelated = rng.normal(size=(2, 120))
    series = np.vstack([correlated, duplicates, uncorrelated, np.zeros((50, 120))])
    with mock.patch.object(siblings, "_filled", wraps=siblings._filled) as filled_spy:
        groups_df = siblings.find_correlated_groups(
            *make_single_family_data(spark, series), 100, 0.95, block_size=4
        )
    assert [row[1:] for row in sorted(groups_df.collect())] == (
        [(0, 80)] * 80 + [(80, 100)] * 100 + [(code, 1) for code in range(180, 232)]
    )
    # All 58 blocks would produce 1,711 tiles. Of the 21 blocks left after pruning, only the last
    # contains more than one group.
    assert [call.args[0].count() for call in filled_spy.call_args_list] == [21 + 20, 19]


def test_top_siblings_have_high_recall_in_multi_block_family(spark):
    rng = np.random.default_rng(2)
    fund_returns = rng.normal(size=150) + rng.normal(size=(250, 150))
    series = np.tile(fund_returns, (4, 1)) + rng.normal(0, 0.3, (1000, 150))
    actual = siblings.find_most_correlated_siblings(
        *make_single_family_data(spark, series), 100, 3, block_size=32
    ).collect()

    exact_corr = np.corrcoef(series) - 2 * np.eye(len(series))
    top3_cutoff = np.sort(exact_corr, axis=1)[:, -3]
    assert len(actual) == 3 * len(series)
    assert np.allclose(
        [r.correlation for r in actual],
        [exact_corr[r[0], r.sibling_code] for r in actual],
    )
    assert (
        np.mean(
            [row.correlation >= top3_cutoff[row.scheme_code] - 1e-9 for row in actual]
        )
        >= 0.95
    )


def test_top_siblings_with_different_date_ranges_are_exact_across_blocks(spark):
    rng = np.random.default_rng(3)
    series = np.tile(rng.normal(size=(40, 600)), (4, 1)) + rng.normal(
        0, 0.7, (160, 600)
    )
    start = rng.integers(0, 450, len(series))
    end = start + rng.integers(100, 400, len(series))
    series[:20], start[:20], end[:20], series[20:23] = series[0], 0, 600, 0.0
    returns_df, metadata_df = make_single_family_data(spark, series)
    day = datediff("nav_date", lit(date(2020, 1, 1)))
    code = col("scheme_code").cast("int")
    active_df = returns_df.filter(
        (day >= lit(start.tolist())[code]) & (day < lit(end.tolist())[code])
    )
    actual = sorted(
        siblings.find_most_correlated_siblings(
            active_df, metadata_df, 100, 3, block_size=8
        ).collect()
    )

    nonzero_schemes, expected = np.flatnonzero(series.any(axis=1)), []
    for scheme in nonzero_schemes:
        pairs = []
        for sibling in nonzero_schemes[nonzero_schemes != scheme]:
            overlap = series[
                [scheme, sibling],
                max(start[[scheme, sibling]]) : min(end[[scheme, sibling]]),
            ]
            if overlap.shape[1] >= 100:
                pairs.append((sibling, overlap.shape[1], np.corrcoef(overlap)[0, 1]))
        pairs.sort(key=lambda pair: (-round(pair[2], 9), pair[0]))
        expected += [(scheme, rank, *pair) for rank, pair in enumerate(pairs[:3], 1)]
    missing = {(row[0], row[2]) for row in expected} - {
        (row[0], row[2]) for row in actual
    }
    assert not missing, f"{len(missing)} of {len(expected)} best siblings are missing"
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose([row[4] for row in actual], [row[4] for row in expected])


def test_top_siblings_are_exact_in_small_families(spark, any_dir):
    sql = f"""
    SELECT scheme_code, row_number() OVER (
        PARTITION BY scheme_code ORDER BY round(correlation, 9) DESC, sibling_code)::INT AS place,
        sibling_code, common_days, correlation
    FROM (SELECT *, unnest([code_a, code_b]) AS scheme_code,
                 unnest([code_b, code_a]) AS sibling_code
          FROM ({comparisons_sql.SIBLING_CORRELATIONS}) WHERE correlation IS NOT NULL)
    QUALIFY place <= 3"""
    assert_matches_sql(
        comparisons.best_siblings(spark, any_dir).toArrow(), sql, any_dir
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_tiled_correlations_and_groups_match_reference_sql(
    spark, settings, request, data
):
    settings({MAX_GROUP_ROWS_SETTING: 1})
    data_dir = request.getfixturevalue(data)
    returns_df = prices.compute_daily_returns(
        read_table(spark, data_dir, "nav_history")
    )
    metadata_df = read_table(spark, data_dir, "scheme_metadata")

    pairs_df = siblings.compute_sibling_correlations(
        returns_df, metadata_df, 100, block_size=2
    )
    assert_matches_sql(
        pairs_df.toArrow(), comparisons_sql.SIBLING_CORRELATIONS, data_dir
    )
    groups_df = siblings.find_correlated_groups(
        returns_df, metadata_df, 100, 0.95, block_size=2
    )
    assert_matches_sql(
        groups_df.toArrow(), comparisons_sql.SIBLING_SCHEME_GROUPS, data_dir
    )


def test_correlation_is_null_when_series_is_constant_only_on_common_dates(spark):
    returns_df = spark.range(600).selectExpr(
        "id div 200 AS scheme_code",
        "date_add(DATE '2024-01-01', int(id % 200 + if(id < 200, 0, 100))) AS nav_date",
        "if(id BETWEEN 100 AND 199, 0.1d, sin(id % 200)) AS day_return",
    )
    metadata_df = spark.range(3).selectExpr(
        "id AS scheme_code", "'A' AS fund_house", "'Debt' AS scheme_category"
    )
    assert sorted(
        siblings.compute_sibling_correlations(returns_df, metadata_df, 100).collect()
    ) == [
        (0, 1, 100, None),
        (0, 2, 100, None),
        (1, 2, 200, pytest.approx(1)),
    ]


def test_fund_plans_split_across_tasks_match_reference_sql(spark, awkward_dir):
    gaps_df = fund_plans.compare_plan_growth(
        prices.daily_prices(read_table(spark, awkward_dir, "nav_history")),
        read_table(spark, awkward_dir, "scheme_metadata"),
        plans_per_share=2,
    )
    assert_matches_sql(
        gaps_df.toArrow(), comparisons_sql.DIRECT_REGULAR_GAP, awkward_dir
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(6).sample(range(10_000), 300)
    chains = [nodes[:200], sorted(nodes[200:298]), nodes[298:]]
    edges = [
        sorted(chain[n : n + 2]) for chain in chains for n in range(len(chain) - 1)
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "lower BIGINT, node BIGINT")
    )
    assert sorted(components_df.select("node", "lower").collect()) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs://cluster/scratch/"}
    assert session.new_scratch_path(mock_spark, "links").startswith(
        "hdfs://cluster/scratch/navledger/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(mock_spark)

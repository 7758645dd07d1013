"""Test that the price view excludes superseded rows without shuffling a scheme to one partition."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from navledger.operators.joins import MAX_BROADCAST_SETTING
from navledger.plans import loading
from tests.support import document, make_price_row, collect_rows

# Synthetic skewed data: one long history, and many schemes with a single live price.
LONG_HISTORY_ROWS = [
    make_price_row(1, str(date(2015, 1, 1) + timedelta(offset)), 10.0)
    for offset in range(3000)
]
LIVE_ROWS = [
    make_price_row(code, "2025-01-03", 20.0, "2025-01-05", live=True)
    for code in range(1, 5000)
]
REPLACED_ROWS = [
    *(
        make_price_row(2, str(date(2020, 1, 1) + timedelta(offset)), 30.0)
        for offset in range(500)
    ),
    make_price_row(2, None, None),
    make_price_row(3, "2025-01-06", 40.0, "2025-01-06", live=True),
]
LANDED_AT = datetime(2025, 1, 6, 2)
FILES = [
    (1, "2.json", LANDED_AT, document(2, ("2-1-2020", "31"))),
    (2, "3_2025-01-06.live.json", LANDED_AT, document(3, ("6-1-2025", "41"))),
]
LOADED_ROWS = [
    make_price_row(2, "2020-01-02", 31.0, "2025-01-06"),
    make_price_row(3, "2025-01-06", 41.0, "2025-01-06", live=True),
]


@pytest.fixture
def declared_prices(spark, settings, tables):
    """Return a function that ingests FILES with a given broadcast limit and queries the view."""

    def load_prices(max_broadcast_bytes: int):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
                MAX_BROADCAST_SETTING: max_broadcast_bytes,
            }
        )
        data_dir = tables(
            nav_history=LONG_HISTORY_ROWS + LIVE_ROWS + REPLACED_ROWS,
            landed_files=FILES,
        )
        return loading.query_loaded_store(
            spark, data_dir, sql="SELECT * FROM nav_history"
        )

    return load_prices


@pytest.mark.parametrize("limit", [1 << 20, 10_000], ids=["few files", "many files"])
def test_uses_broadcast_join_for_few_replacements(declared_prices, limit):
    prices_df = declared_prices(limit)
    assert collect_rows(prices_df) == Counter(
        LONG_HISTORY_ROWS + LIVE_ROWS + LOADED_ROWS
    )
    assert (
        "BroadcastHashJoin" in prices_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shuffle_join_fallback_spreads_long_history_across_partitions(declared_prices):
    prices_df = declared_prices(-1)
    assert collect_rows(prices_df) == Counter(
        LONG_HISTORY_ROWS + LIVE_ROWS + LOADED_ROWS
    )
    assert "Broadcast" not in prices_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = collect_rows(
        prices_df.select("scheme_code", spark_partition_id())
    )
    assert max(partition_counts.values()) < len(LONG_HISTORY_ROWS) / 3

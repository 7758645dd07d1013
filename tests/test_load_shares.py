"""Test that ingestion bounds payload bytes per partition, regardless of input compression."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from navledger.operators import payloads
from navledger.plans import loading
from navledger.session import MAX_TASK_TEXT_SETTING
from navledger.streaming.prices import stream_ingest_and_archive
from tests.support import document, collect_rows

CODES, POINTS, TASK_TEXT = range(120), 100, 50_000
HISTORY = [("2-1-2020", "10")] * POINTS
# Synthetic data: histories landed over two days that compress into one tiny Parquet file.
FILES = [
    (code, f"{code}.json", datetime(2025, 1, 6 + code % 2), document(code, *HISTORY))
    for code in CODES
]


@pytest.fixture
def shares(settings, monkeypatch) -> list[int]:
    """Record the payload size in bytes of each partition passed to `check_files`."""
    settings({MAX_TASK_TEXT_SETTING: TASK_TEXT})
    partition_sizes = []
    check_files = payloads.check_files

    def measure_and_check(files_df):
        sizes_df = files_df.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("body"))
        )
        partition_sizes.extend(size for _, size in sizes_df.collect())
        return check_files(files_df)

    monkeypatch.setattr(payloads, "check_files", measure_and_check)
    return partition_sizes


def test_daily_and_resumed_ingests_limit_partition_size(
    spark, settings, tables, shares
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    counts_df = loading.resume_interrupted_ingest(spark, tables(landed_files=FILES))
    assert collect_rows(counts_df) == {(code, POINTS, 0, 1, 1): 1 for code in CODES}
    assert max(shares) < 2 * TASK_TEXT


def test_status_only_load_limits_partition_size(spark, tables, shares):
    counts_df = loading.append_crawl_status(spark, tables(landed_files=FILES))
    assert collect_rows(counts_df) == {(code, True, 1): 1 for code in CODES}
    assert max(shares) < 2 * TASK_TEXT


def test_partition_count_scales_with_pending_payload_size(
    spark, tables, store_dir, shares
):
    loading.ingest_payloads(spark, tables(landed_files=FILES[5:]), store_dir)
    assert max(shares) < 2 * TASK_TEXT

    shares.clear()
    prices_df = loading.ingest_payloads(
        spark, tables(landed_files=FILES[:5]), store_dir
    )
    assert collect_rows(prices_df, "scheme_code") == {(code,): POINTS for code in CODES}
    assert shares == [sum(len(body) for *_, body in FILES[:5])]


def test_ingest_into_registered_store_limits_partition_size(spark, tables, shares):
    data_dir = tables(landed_files=FILES, schemes=[(code, "Alder") for code in CODES])
    report_df = loading.query_loaded_store(spark, data_dir)
    assert collect_rows(report_df) == {
        (code, None, POINTS, 1, 10, 10, 0): 1 for code in CODES
    }
    assert max(shares) < 2 * TASK_TEXT


def test_streaming_micro_batch_limits_partition_size(spark, tables, shares):
    prices_df = stream_ingest_and_archive(spark, tables(landed_files=FILES))
    assert collect_rows(prices_df, "scheme_code") == {(code,): POINTS for code in CODES}
    assert max(shares) < 2 * TASK_TEXT

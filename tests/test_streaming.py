"""Test that streaming results are independent of batching, input order and interruptions."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from navledger.sources.batch_table import BatchTable
from navledger.sources.store import Store
from navledger.streaming import sinks
from navledger.streaming.crawling import stream_crawl_tasks, stream_plan_on_new_list
from navledger.streaming.monitoring import stream_fetch_health, stream_task_latency
from navledger.streaming.prices import (
    stream_ingest_and_archive,
    stream_ingest_folder,
    stream_scheme_returns,
    stream_upsert_prices,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.sql_comparison import assert_matches_sql, get_reference_sql
from tests.support import document, make_price_row, collect_rows, stopping_at

# Maps each job to its streaming source tables and the last table written by each micro-batch.
STREAMS = {
    stream_crawl_tasks: (["crawl_messages"], "handled_messages"),
    stream_plan_on_new_list: (["list_responses"], "list_tasks"),
    stream_fetch_health: (["nav_responses"], "fetch_health"),
    stream_task_latency: (["crawl_messages", "nav_responses"], "task_latency"),
    stream_ingest_and_archive: (["landed_files"], "archive"),
    stream_upsert_prices: (["nav_responses"], "quoted_prices"),
    stream_scheme_returns: (["nav_history"], "returns_since_2020-01-02"),
}


def delete_last_checkpoint_commit(store_dir: str) -> None:
    """Delete the latest checkpoint commit so the stream replays its last batch on restart."""
    (commits_dir,) = Path(store_dir).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_tolerates_batching_reordering_and_replay(
    spark, tables, store_dir, monkeypatch, job
):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    stream_sources, last_table = STREAMS[job]
    table_rows = generate_edge_case_tables()
    for name in stream_sources:
        random.Random(5).shuffle(table_rows[name])
    data_dir = tables(
        **{
            name: rows
            for name, rows in table_rows.items()
            if name not in stream_sources
        }
    )

    def append_chunk(chunk_index: int) -> None:
        tables(**{name: table_rows[name][chunk_index::3] for name in stream_sources})

    append_chunk(0)
    job(spark, data_dir, store_dir)
    append_chunk(1)
    with stopping_at(last_table):
        job(spark, data_dir, store_dir)
    append_chunk(2)
    job(spark, data_dir, store_dir, files_per_batch=1)
    delete_last_checkpoint_commit(store_dir)
    assert_matches_sql(
        job(spark, data_dir, store_dir).toArrow(), get_reference_sql(job), data_dir
    )

    store = Store(spark, store_dir)
    for table in (store.rejects, store.status_rows, store.quarantine, store.archive):
        assert set(collect_rows(table.read()).values()) <= {1}


def test_restart_does_not_reread_processed_prices(spark, tables, store_dir):
    data_dir = tables(
        nav_history=[
            make_price_row(1, "2024-01-02", 20.0),
            make_price_row(1, "2024-12-31", 30.0),
        ]
    )
    stream_scheme_returns(spark, data_dir, store_dir)
    Path(data_dir, "nav_history.parquet", "part-0.parquet").write_text(
        "deliberately corrupted"
    )

    tables(nav_history=[make_price_row(1, "2020-01-02", 10.0, loaded="2025-01-01")])
    returns_df = stream_scheme_returns(spark, data_dir, store_dir)
    assert collect_rows(returns_df, "start_nav", "latest_nav", "return_percentage") == {
        (10, 30, 200): 1
    }


def test_late_invalid_page_retracts_list_tasks(spark, tables, store_dir):
    run_date = datetime(2025, 1, 6).date()
    data_dir = tables(list_responses=[(1, run_date, 200, '[{"schemeCode": 1}]')])
    assert collect_rows(stream_plan_on_new_list(spark, data_dir, store_dir)) == {
        (run_date, 1, True): 1
    }
    assert list(Path(store_dir).glob("list_tasks/*/*/run_date=2025-01-06"))

    tables(list_responses=[(2, run_date, None, None)])
    assert stream_plan_on_new_list(spark, data_dir, store_dir).isEmpty()


def test_existing_match_is_replaced_only_by_earlier_response(spark, tables, store_dir):
    sent_at = datetime(2025, 3, 9, 1, 59, 59, 900_000)

    def add_response_and_get_match(response_id: int, delay_seconds: float):
        response = (
            response_id,
            sent_at + timedelta(seconds=delay_seconds),
            "/mf/1/latest",
            200,
            1,
            "",
        )
        latency_df = stream_task_latency(
            spark, tables(nav_responses=[response]), store_dir
        )
        return tuple(latency_df.select("response_id", "wait_seconds").first())

    tables(crawl_messages=[(1, sent_at, '{"scheme_code": 1}')])
    assert add_response_and_get_match(1, 86_400.000001) == (None, None)
    assert add_response_and_get_match(2, 86_400) == (2, 86_400)
    assert add_response_and_get_match(3, 3_600.9) == (3, 3_600)
    assert add_response_and_get_match(4, -86_000) == (3, 3_600)


def test_compaction_rewrites_only_affected_partitions(spark, store_dir, monkeypatch):
    def merge(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    batch_table = BatchTable(spark, store_dir, "id BIGINT, value INT")
    table = sinks.UpsertTable(batch_table, ["id"], merge, expr("int(id div 10)"))
    expected = {}
    id_ranges = [(0, 30), (5, 8), (21, 23), (22, 32), (1, 3)]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.upsert(
            spark.range(*id_ranges[batch_id]).withColumn("value", lit(batch_id)),
            batch_id,
        )
        expected |= dict.fromkeys(range(*id_ranges[batch_id]), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())

    compaction_dirs = map(Path, table.folds.finished().values())
    written_partitions = [
        {part.name for part in path.glob("part=*")} for path in compaction_dirs
    ]
    assert written_partitions == [{"part=0", "part=1", "part=2"}, {"part=2", "part=3"}]


def test_folder_ingestion_does_not_reread_processed_files(spark, tmp_path, store_dir):
    input_dir = tmp_path / "inbox"
    (input_dir / "tuesday").mkdir(parents=True)
    (input_dir / "1.json").write_text(document(1, ("2-1-2020", 10)))
    (input_dir / "2.json").write_text(document(2, ("2-1-2020", 20)))
    (input_dir / "notes.txt").write_text("not a price document")
    assert stream_ingest_folder(spark, str(input_dir), store_dir).count() == 2

    (input_dir / "2.json").write_text("deliberately corrupted")
    (input_dir / "tuesday" / "1.json").write_text(document(1, ("2-1-2020", 11)))
    prices_df = stream_ingest_folder(spark, str(input_dir), store_dir)
    assert collect_rows(prices_df, "scheme_code", "nav") == {(1, 11): 1, (2, 20): 1}
    assert Store(spark, store_dir).quarantine.read().isEmpty()

import os
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from navledger.plans import lists, loading
from navledger.plans.rankings import latest_nav, top_returns
from navledger.sources.catalog import PartitionedStatus, derive_database_name
from navledger.sources.folders import escape_glob
from navledger.sources.store import STORED_TABLES, Store
from navledger.sources.tables import open_store
from tests.support import (
    document,
    get_file_mtimes,
    make_price_row,
    collect_rows,
    stopping_at,
)

MONDAY = datetime(2025, 1, 6, 9)
TUESDAY = datetime(2025, 1, 7, 9)

# Synthetic data, including the deliberately truncated JSON payload.
FILES = [
    (
        1,
        "1.json",
        MONDAY,
        document(1, ("2-1-2020", "10"), ("3-1-2020", "11"), fund_house="Old"),
    ),
    (2, "1.json", TUESDAY, document("1", ("1-6-2009", "N.A."), scheme_name="Alder")),
    (3, "1.json", TUESDAY, '{"meta": {"scheme_code": 1}, "data": [{"da'),
    (
        4,
        "1_2025-01-05.live.json",
        MONDAY,
        document(1, ("3-1-2025", 12), fund_house="Live"),
    ),
    (5, "2.json", MONDAY, document(2, ("31-02-2024", "1"))),
    (6, "3.json", MONDAY, document(4, ("1-1-2024", "1"))),
    (7, "5.json", MONDAY, document(5)),
    (8, "5 (copy).json", MONDAY, document(5, ("1-1-2024", "1"))),
    (9, "notes.txt", MONDAY, "look at this"),
]


def assert_all_loaded(store: Store) -> None:
    assert collect_rows(store.prices.read()) == {
        (1, date(2009, 6, 1), None, False, TUESDAY.date()): 1,
        (1, date(2025, 1, 3), 12.0, True, date(2025, 1, 5)): 1,
    }
    assert collect_rows(store.metadata()) == {(1, None, None, None, "Alder"): 1}
    assert collect_rows(store.status()) == {(1, True): 3}
    assert collect_rows(store.archive.read().drop("points")) == Counter(
        [FILES[0], FILES[1], FILES[3]]
    )
    reasons = {3: "bad_json", 5: "bad_date", 6: "bad_code", 7: "no_data", 8: "bad_name"}
    assert collect_rows(store.quarantine.read()) == Counter(
        (*FILES[file_id - 1], reason) for file_id, reason in reasons.items()
    )


def test_ingest_populates_all_tables_and_rerun_modifies_no_files(
    spark, tables, store_dir
):
    data_dir = tables(landed_files=FILES)
    loading.ingest_payloads(spark, data_dir, store_dir)
    assert_all_loaded(Store(spark, store_dir))

    mtimes_before = get_file_mtimes(store_dir)
    loading.ingest_payloads(spark, data_dir, store_dir)
    assert get_file_mtimes(store_dir) == mtimes_before


def test_late_arriving_file_does_not_overwrite_newer_data(spark, tables, store_dir):
    loading.ingest_payloads(spark, tables(landed_files=FILES[1:]), store_dir)
    loading.ingest_payloads(spark, tables(landed_files=FILES[:1]), store_dir)
    assert_all_loaded(Store(spark, store_dir))


@pytest.mark.parametrize(
    "table",
    [
        "nav_history",
        "nav_history_files",
        "scheme_metadata",
        "quarantine",
        "historical_data_status",
        "archive",
    ],
)
def test_next_run_completes_interrupted_ingest(spark, tables, store_dir, table):
    store = Store(spark, store_dir)
    with stopping_at(table):
        loading.ingest_payloads(spark, tables(landed_files=FILES[::2]), store_dir)
    assert store.archive.read().isEmpty()
    assert store.status().isEmpty() == (table != "archive")
    assert store.prices.read().count() == (0 if table.startswith("nav_history") else 2)

    loading.ingest_payloads(spark, tables(landed_files=FILES[1::2]), store_dir)
    assert_all_loaded(store)


def test_resumed_ingest_matches_uninterrupted_ingest(spark, tables, store_dir):
    counts_df = loading.resume_interrupted_ingest(
        spark, tables(landed_files=FILES), store_dir
    )
    assert collect_rows(counts_df) == {(1, 1, 1, 1, 3): 1}
    assert_all_loaded(Store(spark, store_dir))
    assert Store(spark, store_dir).prices.rows.read().count() == 4


def test_compaction_preserves_data_and_allows_further_ingests(spark, tables, store_dir):
    store = Store(spark, store_dir)
    seed_rows = [
        make_price_row(1, "2019-01-01", 5.0),
        make_price_row(1, "2025-01-02", 6.0, "2025-01-05", live=True),
    ]
    data_dir = tables(nav_history=seed_rows, landed_files=FILES[1:3])
    loading.replace_nav_history(spark, data_dir, store_dir)
    loading.ingest_payloads(spark, data_dir, store_dir)
    rows_before = collect_rows(store.prices.read())

    unused_dirs_df = loading.compact_store(spark, store_dir)
    assert collect_rows(store.prices.read()) == rows_before
    assert store.prices.rows.read().count() == 2
    assert unused_dirs_df.count() > 0
    for row in unused_dirs_df.collect():
        shutil.rmtree(row.folder)
    assert collect_rows(store.prices.read()) == rows_before

    loading.ingest_payloads(
        spark, tables(landed_files=FILES[:1] + FILES[3:]), store_dir
    )
    assert_all_loaded(store)
    loading.compact_store(spark, store_dir)
    assert_all_loaded(store)


@pytest.mark.parametrize(
    "job",
    [
        loading.replace_nav_history,
        loading.append_live_prices,
        loading.append_crawl_status,
        loading.compact_nav_history,
        loading.write_partitioned_status,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, store_dir, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, store_dir))
    assert collect_rows(job(spark, awkward_dir, store_dir)) == first_run_rows


def test_repeated_metadata_upsert_reports_no_changes(spark, awkward_dir, store_dir):
    first_df = loading.upsert_scheme_metadata(spark, awkward_dir, store_dir)
    second_df = loading.upsert_scheme_metadata(spark, awkward_dir, store_dir)
    assert collect_rows(second_df.drop("change_kind")) == collect_rows(
        first_df.drop("change_kind")
    )
    assert set(collect_rows(second_df, "change_kind")) == {("unchanged",)}


def test_validation_quarantines_invalid_files_once_without_loading(
    spark, tables, store_dir
):
    data_dir = tables(landed_files=FILES)
    for _ in range(2):
        loading.validate_landed_files(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert collect_rows(store.quarantine.read().drop("reason")) == Counter(
        [FILES[2], *FILES[4:8]]
    )
    assert store.prices.read().isEmpty()


def test_folder_ingest_loads_files_and_leaves_them_in_place(spark, tmp_path, store_dir):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for _, name, _, body in [FILES[0], *FILES[3:]]:
        (landing_dir / name).write_text(body)
    mtimes_before = get_file_mtimes(str(landing_dir))
    assert loading.ingest_folder(spark, str(landing_dir), store_dir).count() == 3
    assert get_file_mtimes(str(landing_dir)) == mtimes_before

    (landing_dir / "1.json").write_text(FILES[1][3])
    reloaded_df = loading.ingest_folder(spark, str(landing_dir), store_dir)
    assert collect_rows(reloaded_df, "nav") == {(None,): 1, (12,): 1}
    assert collect_rows(Store(spark, store_dir).status()) == {(1, True): 3}


def test_folder_ingest_does_not_reread_loaded_files(spark, tmp_path, store_dir):
    def write_payload(code: int, mtime: int) -> Path:
        path = tmp_path / "in [box]" / f"{code}.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text(document(code, ("2-1-2020", code)))
        os.utime(path, (mtime, mtime))
        return path

    loaded_path = write_payload(1, 2000)
    loading.ingest_folder(spark, str(loaded_path.parent), store_dir)
    # A deliberately invalid checksum sidecar makes any read of the file fail.
    loaded_path.with_name(".1.json.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    with pytest.raises(Exception, match="Checksum"):
        spark.read.text(escape_glob(loaded_path)).collect()

    for code, mtime in ((2, 1000), (3, 2000), (4, 3000)):
        write_payload(code, mtime)
    prices_df = loading.ingest_folder(spark, str(loaded_path.parent), store_dir)
    assert collect_rows(prices_df, "nav") == {(1,): 1, (2,): 1, (3,): 1, (4,): 1}


def test_zero_padded_filename_overwrites_same_scheme(spark, tables):
    files = [
        (1, "7.json", MONDAY, document(7, ("2-1-2020", 1))),
        (2, "007.json", TUESDAY, document(7, ("2-1-2020", 2))),
    ]
    assert collect_rows(
        loading.ingest_payloads(spark, tables(landed_files=files)), "nav"
    ) == {(2,): 1}


def test_registered_views_reflect_every_store_write(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "it's [a] store")

    def assert_views_match_store() -> None:
        for name in STORED_TABLES:
            view_df = spark.sql(f"SELECT * FROM funds.{name}")
            stored_df = Store(spark, store_dir).read(name)
            assert (view_df.dtypes, collect_rows(view_df)) == (
                stored_df.dtypes,
                collect_rows(stored_df),
            )

    registered_df = loading.register_store(spark, store_dir, "funds")
    assert {row.tableName for row in registered_df.collect()} == set(STORED_TABLES)
    assert_views_match_store()
    open_store(spark, awkward_dir, store_dir, *STORED_TABLES)
    assert_views_match_store()
    for row in loading.compact_store(spark, store_dir).collect():
        shutil.rmtree(row.folder)
    loading.ingest_payloads(spark, awkward_dir, store_dir)
    lists.refresh_scheme_list(spark, awkward_dir, store_dir)
    assert_views_match_store()

    mtimes_before = get_file_mtimes(store_dir)
    loading.register_store(spark, store_dir, "funds")
    assert get_file_mtimes(store_dir) == mtimes_before


@pytest.mark.parametrize(
    "table", ["nav_history", "nav_history_files", "historical_data_status"]
)
def test_interrupted_compaction_leaves_store_consistent(
    spark, tables, store_dir, table
):
    for files in (FILES[:1], FILES[1:]):
        loading.ingest_payloads(spark, tables(landed_files=files), store_dir)
    with stopping_at(table):
        loading.compact_store(spark, store_dir)
    assert_all_loaded(Store(spark, store_dir))

    loading.compact_store(spark, store_dir)
    mtimes_before = get_file_mtimes(store_dir)
    summary_df = loading.load_and_compact(spark, tables(), store_dir)
    assert collect_rows(summary_df) == {
        (1, 1, 1, 3, date(2025, 1, 3), 12.0, "Alder"): 1
    }
    assert get_file_mtimes(store_dir) == mtimes_before


def test_lookback_on_compacted_store_prunes_earlier_year_partitions(
    spark, tables, store_dir
):
    navs = {"2010-01-04": 1.0, "2019-12-31": 2.0, "2020-01-02": 4.0, "2024-12-31": 6.0}
    data_dir = tables(
        nav_history=[make_price_row(1, *point) for point in navs.items()],
        schemes=[(1, "Alder")],
    )
    open_store(spark, data_dir, store_dir, *STORED_TABLES).compact()
    pruned_files = list(Path(store_dir).rglob("nav_year=201?/*.parquet"))
    for path in pruned_files:
        path.write_text("deliberately corrupted, so that opening it would fail")

    ranking_df = top_returns(spark, store_dir)
    assert len(pruned_files) == 2 and collect_rows(ranking_df) == {
        (1, "Alder", 50.0): 1
    }
    assert (
        "PartitionFilters: [(isnull(nav_year"
        in ranking_df._jdf.queryExecution().toString()
    )


def test_reports_run_directly_on_store(spark, tables, store_dir):
    loading.ingest_payloads(spark, tables(landed_files=FILES), store_dir)
    assert collect_rows(latest_nav(spark, store_dir)) == {
        (1, date(2025, 1, 3), 12.0): 1
    }


def test_status_lookup_by_scheme_reads_single_partition(spark, tables, store_dir):
    data_dir = tables(historical_data_status=[(code, True) for code in range(100)] * 2)
    loading.write_partitioned_status(spark, data_dir, store_dir, buckets=4)

    partitions_by_scheme = {}
    for path in Path(store_dir).rglob("*.parquet"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"
        for code in pq.ParquetFile(path).read()["scheme_code"].to_pylist():
            partitions_by_scheme.setdefault(code, set()).add(path.parent)
    assert {len(partitions) for partitions in partitions_by_scheme.values()} == {1}

    for path in Path(store_dir).rglob("*.parquet"):
        if path.parent not in partitions_by_scheme[42]:
            path.write_text("deliberately corrupted, so that opening it would fail")
    table = PartitionedStatus(
        spark, derive_database_name(store_dir), store_dir, buckets=4
    )
    assert collect_rows(table.read(scheme_code=42)) == {(42, True): 2}

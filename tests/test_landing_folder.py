"""Tests for incremental file discovery and ingestion from mounted and remote folders."""

import os
from pathlib import Path

import pytest

from navledger.plans.loading import ingest_folder
from navledger.sources import mounted_folder
from navledger.sources.folders import escape_glob, resolve_folder_path
from navledger.sources.store import Store
from tests.support import document, collect_rows


def write_landing_file(folder: Path, code: int, mtime: int = 2000) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{code}.json"
    path.write_text(document(code, ("2-1-2020", code)))
    os.utime(path, (mtime, mtime))
    return path


def to_remote_uri(spark, folder: Path) -> str:
    """Mount ``folder`` in ViewFS and return a URI that only Spark's readers can open."""
    mount_name = f"mount{folder.stat().st_ino}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_name}.link./in", folder.as_uri()
    )
    return f"viewfs://{mount_name}/in"


@pytest.mark.parametrize("remote", [False, True])
def test_small_files_are_coalesced_into_few_tasks(
    spark, settings, tmp_path, store_dir, remote
):
    # At this partition size, Spark's reader creates one task per file.
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    cores = spark.sparkContext.defaultParallelism
    landing_dir = tmp_path / "inbox"
    codes = range(3 * cores)
    for code in codes:
        write_landing_file(landing_dir, code)
    prices_df = ingest_folder(
        spark,
        to_remote_uri(spark, landing_dir) if remote else str(landing_dir),
        store_dir,
    )
    assert collect_rows(prices_df, "nav") == {(code,): 1 for code in codes}
    assert len(Store(spark, store_dir).archive.read().inputFiles()) <= cores


def test_executor_listing_and_reads_match_binary_file_reader(spark, tmp_path):
    landing_dir = tmp_path / "in [box] 100% é"
    for code, folder in enumerate(
        ["", "a/b", "_day=1", "old.json", "_temporary/0", ".staging"]
    ):
        write_landing_file(landing_dir / folder, code)
    (landing_dir / "notes.txt").write_text("not a price document")
    # Synthetic content that is deliberately invalid UTF-8.
    (landing_dir / "größe %20 (copy).json").write_bytes(b"\xff\r\n")

    listing_df = mounted_folder.list_files(
        spark, resolve_folder_path(spark, f"{landing_dir}/"), ".json"
    )
    options = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
    expected_df = spark.read.load(escape_glob(landing_dir), "binaryFile", **options)
    assert expected_df.count() == 5
    for actual_df in (listing_df, mounted_folder.read_files(listing_df)):
        assert collect_rows(actual_df) == collect_rows(expected_df, *actual_df.columns)


def test_executors_skip_loaded_and_quarantined_files(spark, tmp_path, store_dir):
    landing_dir = tmp_path / "inbox"
    loaded_file = write_landing_file(landing_dir, 1)
    empty_file = write_landing_file(landing_dir, 2)
    empty_file.write_text("")
    os.utime(empty_file, (2000, 2000))
    ingest_folder(spark, str(landing_dir), store_dir)

    # Reading a file updates its access time, so reset it to detect a second read.
    os.utime(loaded_file, (2000, 2000))
    write_landing_file(landing_dir, 3, 1000)
    assert collect_rows(ingest_folder(spark, str(landing_dir), store_dir), "nav") == {
        (1,): 1,
        (3,): 1,
    }
    assert loaded_file.stat().st_atime == 2000
    quarantine_df = Store(spark, store_dir).quarantine.read()
    assert collect_rows(quarantine_df, "file_name", "body", "reason") == {
        ("2.json", "", "bad_json"): 1
    }


def test_rerun_on_remote_folder_reads_only_new_files(spark, tmp_path, store_dir):
    landing_dir = tmp_path / "inbox"
    write_landing_file(landing_dir, 1)
    ingest_folder(spark, to_remote_uri(spark, landing_dir), store_dir)
    # Write a deliberately invalid checksum so that any read of the file fails.
    (landing_dir / ".1.json.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))

    for code, mtime in ((2, 1000), (3, 2000), (4, 3000)):
        write_landing_file(landing_dir, code, mtime)
    prices_df = ingest_folder(spark, to_remote_uri(spark, landing_dir), store_dir)
    assert collect_rows(prices_df, "nav") == {(1,): 1, (2,): 1, (3,): 1, (4,): 1}

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col

from navledger.sources.batch_table import CSV, BatchTable
from navledger.sources.exports import publish
from tests.support import get_file_mtimes, collect_rows


@pytest.fixture
def table(spark, store_dir):
    return BatchTable(spark, store_dir, "id BIGINT")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_unwritten_table_is_empty(table):
    assert ids(table.read()) == []
    assert table.read().dtypes == [("id", "bigint")]


def test_rewriting_batch_overwrites_only_that_batch(spark, table):
    table.write(spark.range(0, 2), "a")
    table.write(spark.range(2, 4), "b")
    table.write(spark.range(8, 9), "a")
    table.write_once(spark.range(20, 30), "b")
    assert ids(table.read()) == [2, 3, 8]


def test_replace_supersedes_earlier_batches_without_deleting_files(
    spark, table, store_dir
):
    table.append(spark.range(0, 2))
    table.append(spark.range(2, 4))
    snapshot_df = table.read()
    old_folders = table.current()
    old_mtimes = get_file_mtimes(store_dir)

    table.replace(spark.range(7, 8), table.last_batch())
    assert table.is_compact()
    table.append(spark.range(8, 9))

    assert ids(table.read()) == [7, 8]
    assert ids(snapshot_df) == [0, 1, 2, 3]
    assert old_mtimes.items() <= get_file_mtimes(store_dir).items()
    assert table.superseded_folders() == list(old_folders.values())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1, 2]

    table.replace(spark.range(5, 6))
    assert ids(table.read()) == [5]


def test_read_skips_batches_without_success_marker(spark, table):
    table.replace(spark.range(3))
    table.replace(spark.range(5, 6))
    Path(*table.current().values(), "_SUCCESS").unlink()
    assert ids(table.read()) == [0, 1, 2]


def test_table_path_supports_special_characters(spark, tmp_path):
    table = BatchTable(
        spark, f"{tmp_path}/my [old] {{store}} 50%/region=a", "id BIGINT"
    )
    table.append(spark.range(2))
    assert ids(table.read()) == [0, 1]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("a,\"'\r\n\t \\#é😀\ufeff", min_size=1), min_size=40)
)
@example(["\r", "a\r", "\r\n", "\n", '"', '""', '"a', 'a"', "\\", '\\"'])
@example([" ", "#", "null", "x" * 50_000])
def test_csv_table_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    pairs = list(zip(texts, reversed(texts), strict=True))
    df = spark.createDataFrame(pairs, "a STRING, b STRING")
    assert collect_rows(
        publish(df, str(tmp_path_factory.mktemp("csv")), CSV)
    ) == collect_rows(df)

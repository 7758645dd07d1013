"""Helpers for building small input tables and inspecting job output."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from navledger.schemas import TABLES
from navledger.sources.batch_table import BatchTable

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table. Other tables are created empty if missing."""
    for name, schema_ddl in TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if table_dir.exists() and name not in tables:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        fields = map(str.split, schema_ddl.split(","))
        schema = pa.schema(
            (column, ARROW_TYPES[sql_type]) for column, sql_type in fields
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def make_price_row(
    scheme_code,
    nav_date: str | None,
    nav,
    loaded: str = "2024-12-02",
    live: bool = False,
) -> tuple:
    """Build a ``nav_history`` row."""
    return (
        scheme_code,
        nav_date and date.fromisoformat(nav_date),
        nav,
        live,
        date.fromisoformat(loaded),
    )


def document(code, *points: tuple, **meta) -> str:
    """Build a JSON price document from the given ``(date, nav)`` points."""
    data = [{"date": nav_date, "nav": nav} for nav_date, nav in points]
    return json.dumps({"meta": {"scheme_code": code, **meta}, "data": data})


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns of a DataFrame (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def read_csv_lines(df: DataFrame) -> list[str]:
    """Return the header and sorted data lines of a DataFrame's CSV files. Headers must match."""
    files = [
        Path(uri.removeprefix("file://")).read_text().splitlines()
        for uri in df.inputFiles()
    ]
    (header,) = {lines[0] for lines in files}
    return [header, *sorted(line for lines in files for line in lines[1:])]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_at(table_name: str, after_writes: int = 0) -> Iterator[None]:
    """Simulate a crash on a write to the given table and assert that the enclosed job fails."""
    original_write = BatchTable._write
    allowed_writes = iter(range(after_writes))

    def write_or_fail(table: BatchTable, *args) -> None:
        if Path(table.path).name == table_name and next(allowed_writes, None) is None:
            raise OSError("stopped by the test")
        original_write(table, *args)

    with (
        mock.patch.object(BatchTable, "_write", write_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield

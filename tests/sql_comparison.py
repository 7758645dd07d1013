"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same files."""

import importlib
import importlib.util
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from navledger.plans.shared_sql import PRICES
from navledger.schemas import TABLES


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def compute_exact_profiles(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending scheme codes and 2024 monthly log returns for schemes that have all 12."""
    schemes = run_sql(
        f"""WITH {PRICES}, closes AS (
            SELECT scheme_code, date_trunc('month', nav_date) AS month,
                   arg_max(nav, nav_date) AS nav
            FROM prices WHERE nav_date BETWEEN DATE '2023-12-01' AND DATE '2024-12-31' GROUP BY ALL)
        SELECT scheme_code, list(nav ORDER BY month) AS closes FROM closes
        GROUP BY 1 HAVING count(*) = 13 ORDER BY 1""",
        data_dir,
    )
    closes = np.array(schemes["closes"].to_pylist()).reshape(-1, 13)
    return schemes["scheme_code"].to_numpy(), np.log(closes[:, 1:] / closes[:, :-1])


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _compare_columns(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            equal_nan=True,
        )
        return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
    return np.array(
        [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist(), strict=True)]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    columns = [[(c.name, c.type) for c in table.schema] for table in (actual, expected)]
    assert columns[0] == columns[1], f"columns {columns[0]}, expected {columns[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            mismatches = np.flatnonzero(~_compare_columns(actual[name], expected[name]))
            actual_row, expected_row = (
                table.take(mismatches[:1]).to_pylist() for table in (actual, expected)
            )
            assert not len(
                mismatches
            ), f"{name} differs in {len(mismatches)} rows: {actual_row}, expected {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    assert_same_table(actual, run_sql(sql, data_dir))

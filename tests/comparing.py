"""Order-insensitive row assertions and helpers for computing expected results with DuckDB."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the ``NAME.parquet`` tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, sorted_rows(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def _sort_key(row: tuple | list) -> list:
    return [
        (
            value is None,
            (
                _sort_key(value)
                if isinstance(value, list)
                else round(value, 7) if _is_float(value) else value
            ),
        )
        for value in row
    ]


def _is_float(value) -> bool:
    return isinstance(value, float)


def _is_close(found, wanted) -> bool:
    if _is_float(found) and _is_float(wanted):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

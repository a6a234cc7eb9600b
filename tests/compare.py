"""Compare Spark and DuckDB results as multisets of rows."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps normalized to UTC."""
    table = _to_arrow(result)
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def to_sorted_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a sorted list of dictionaries."""
    table = _to_arrow(result)
    return [dict(zip(table.column_names, row)) for row in to_sorted_rows(table)]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].partition("<")[0])
        for field in table.schema
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so that rounding error cannot change the row order."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, _to_sortable(value))
        for value in row
    ]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, list | dict) else value


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs

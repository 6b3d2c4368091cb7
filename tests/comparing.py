"""Helpers for comparing query results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = (result[name].to_pylist() for name in columns or result.column_names)
    return sort_rows(zip(*values))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using float values only as tiebreakers."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in record
        ]
        return exact_key, [value for value in record if isinstance(value, float)]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, comparing floats to nine significant digits."""
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(rows(actual), rows(expected))


def assert_has_columns(result: pa.Table, schema: str) -> None:
    """Assert that the result has exactly the column names and types in the DDL schema string."""
    assert _get_column_types(result) == _get_column_types(
        to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return str(data_type).partition("[")[0]

"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from flightlake.sources.raw import RAW_TABLES, raw_path
from tests.made_up import create_df


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point noise cannot reorder them."""

    def row_key(row: tuple) -> tuple:
        exact_keys = [_sort_key(value) for value in row if not isinstance(value, float)]
        float_keys = [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
        return [value is not None for value in row], exact_keys, float_keys

    return sorted(map(tuple, rows), key=row_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_expression_results(
    spark: SparkSession, input_type: str, expression: Column, cases: Iterable
) -> None:
    """Check an expression over the ``value`` column against ``(input, expected)`` pairs."""
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    input_df = create_df(
        spark, f"number int, value {input_type}", enumerate(value for value, _ in cases)
    )
    actual = dict(collect_sorted_rows(input_df.select("number", expression)))
    for index, (value, expected) in enumerate(cases):
        assert _values_match(
            actual[index], expected
        ), f"{value!r} gave {actual[index]!r}, not {expected!r}"


def get_single_row(df: DataFrame) -> dict:
    """Return the only row of a DataFrame as a dict keyed by column name."""
    (row,) = df.toArrow().to_pylist()
    return row


def get_data_file_mtimes(directory: str) -> dict[str, int]:
    """Map each data file under a directory to its mtime, to detect which files a job wrote."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in RAW_TABLES:
            path = Path(raw_path(data_dir, table_name))
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(value: object) -> object:
    if isinstance(value, datetime):
        return value.timestamp()
    return repr(value) if value is None or isinstance(value, list | dict) else value


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

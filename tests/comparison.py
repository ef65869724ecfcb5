"""Helpers for comparing a DataFrame with a DuckDB query over the same input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.sources.inputs import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame and the query result have the same columns, types and rows, ignoring row order."""
    try:
        assert_same_table(result_df.toArrow(), run_sql(data_dir, query))
    except AssertionError as error:
        error.add_note(f"Input tables: {data_dir}")
        raise


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return "instant"
    return str(data_type).removeprefix("large_")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected

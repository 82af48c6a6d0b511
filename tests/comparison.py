"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa


def run_selected_queries(
    request, queries: dict, spark, data_dir: str
) -> dict[str, Future]:
    """Concurrently run the queries given by the `name` parameter of the module's selected tests.

    Query planning dominates on small tables, so this is much faster than running sequentially.
    """
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    }

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in sorted(query_names, reverse=True)
        }


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_pattern).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: pa.Table, expected: duckdb.DuckDBPyRelation, ordered=False
) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    expected_table = pa.table(expected)
    assert _column_types(actual) == _column_types(expected_table)
    assert (
        actual.num_rows == expected_table.num_rows
    ), f"{actual.num_rows} rows, not {expected_table.num_rows}"
    for row, expected_row in zip(
        _rows(actual, ordered), _rows(expected_table, ordered)
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_fields = [
            field for field in table.schema if not pa.types.is_nested(field.type)
        ]
        sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
        table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

"""Helpers for comparing full result sets, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from routeloom.schemas import INPUT_TABLES
from routeloom.sql_definitions import build_statement
from tests.support.building import make_arrow_table

RELATIVE_TOLERANCE = 1e-9


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return df.toArrow()[column_name].to_pylist()


def collect_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rounded(df: DataFrame, *column_names: str) -> list[tuple]:
    """Like `collect_sorted_tuples`, but round doubles to two decimal places."""
    rows = collect_sorted_tuples(df, *column_names)
    return [
        tuple(round(value, 2) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and register each input table in `input_dir` by name."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register(
            name,
            pq.read_table(
                Path(input_dir, f"{name}.parquet"),
                schema=make_arrow_table(name, []).schema,
            ),
        )
    return connection


def run_sql_definition(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the SQL definition `name` and return the result as an Arrow table."""
    return connection.sql(build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Doubles are compared with a tolerance."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n\ndiffers from\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        if mismatches.size:
            actual_row, expected_row = (
                table.slice(mismatches[0], 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {mismatches.size} rows, such as\n{actual_row}\nexpected\n{expected_row}"
            )


def assert_has_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like `assert_same_rows`, but take the expected rows as dicts keyed by column name."""
    table = actual.toArrow()
    assert_same_rows(table, pa.Table.from_pylist(list(expected), table.schema))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort. Doubles are inexact, so their sort keys are rounded and come last."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_keys = [
        pc.round(column, 4)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null())
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            RELATIVE_TOLERANCE,
            1e-9,
            equal_nan=True,
        )
        return is_close & nulls_match.to_numpy()
    return pc.coalesce(pc.equal(actual, expected), nulls_match).to_numpy()

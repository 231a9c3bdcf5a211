"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from boltgrid.sources.dataset import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a 1e-9 relative tolerance."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_timestamps(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds to avoid time zone and year range issues, then flatten structs."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                i, f"{field.name} (instant)", table[i].cast(pa.int64())
            )
    return table.flatten()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    indices_floats_last = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[i]) for i in indices_floats_last]
    )


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 1, 0)
    return (2, repr(value) if isinstance(value, list) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.sources.landing import FEEDS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(data_dir, f"{feed.table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {feed.table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            first_mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {first_mismatch}")


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(UTC_TIMESTAMP) if pa.types.is_timestamp(column.type) else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    non_float_cols = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in columns.values() if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        *non_float_cols,
        *(pc.round(column, 5) for column in float_cols),
        *float_cols,
    ]
    key_names = [str(i) for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
    )
    return pa.table(columns).take(indices)

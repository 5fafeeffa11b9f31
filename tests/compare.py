"""Compare Spark results with the jobs' SQL definitions, run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.definitions import build_sql_definition


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the Parquet tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(
    result_df: DataFrame, definition_name: str, data_dir: str
) -> None:
    assert_same_table(
        result_df.toArrow(), run_query(data_dir, build_sql_definition(definition_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a small tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_index = next(
                i
                for i, (left, right) in enumerate(zip(actual[name], expected[name]))
                if left != right
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )

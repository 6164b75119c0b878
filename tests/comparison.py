"""Helpers for comparing a job's result with its SQL definition, executed in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fulmen.definitions import load_sql_definition
from fulmen.sources.schemas import TABLE_SCHEMAS
from fulmen.sources.tables import table_path


def load_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the input tables into an in-memory database, via Arrow because Parquet statistics ignore NaN."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if Path(table_path(data_dir, name)).exists():
            connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(
                name
            )
    return connection


def has_sql_definition(name: str) -> bool:
    try:
        return bool(load_sql_definition(name))
    except KeyError:
        return False


def assert_matches_definition(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    assert_same_rows(
        result.toArrow(), connection.sql(load_sql_definition(name)).to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_nested(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i for i in range(len(expected_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )

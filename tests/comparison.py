"""Helpers for comparing Spark results with DuckDB results and with rows computed in Python."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from followgraph.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_matches_sql(
    result_df: DataFrame, conn: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that columns, types and rows match the query result, with a float tolerance for summation order."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(conn.sql(query).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-15, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches_rows(result_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the result is non-empty and matches ``expected_rows``. Non-float columns must form a unique key."""

    def sort_key(row: tuple) -> list:
        return [
            value for value in row if value is not None and not isinstance(value, float)
        ]

    def to_approx(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    actual = sorted(
        (tuple(row.values()) for row in result_df.toArrow().to_pylist()), key=sort_key
    )
    assert actual
    assert actual == [to_approx(row) for row in sorted(expected_rows, key=sort_key)]

"""Compare job output with reference results computed by DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbline.definitions import build_query
from kerbline.sources.tables import SCHEMAS, table_path


def expected_table(sql: str, data_dir: str) -> pa.Table:
    """Run SQL over the input tables, loading them into DuckDB first because Parquet statistics ignore NaN."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if name in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        _assert_same_column(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        row_index = pc.index(pc.not_equal(actual, expected), True).as_py()
        raise AssertionError(
            f"{name} is {actual[row_index]} in sorted row {row_index}, expected {expected[row_index]}"
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables contain the same rows in any order, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), "the columns differ"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    for field in scalar_fields:
        column_index = expected.column_names.index(field.name)
        expected = expected.set_column(
            column_index, field.name, expected[field.name].cast(field.type)
        )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), expected_table(build_query(query_name), data_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as tuples sorted by repr."""
    return sorted(map(tuple, df.selectExpr(*(columns or ["*"])).collect()), key=repr)

"""Compare result schemas and rows, ignoring row order and allowing a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, tolerance=1e-6
) -> None:
    assert_same_rows(df, run_sql(query, data_dir), tolerance)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-6
):
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, data_type in _column_types(actual):
        if pa.types.is_floating(data_type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values of {name}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = sorted(
        _column_types(table), key=lambda column: pa.types.is_floating(column[1])
    )
    return table.sort_by([(name, "ascending") for name, _ in sort_columns])

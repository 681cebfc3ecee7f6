"""Helpers for comparing Spark results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables under ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error does not reorder rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        diff_idx = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            f"{(~matches).sum()} rows differ in {field.name}:\n"
            f"{actual.take(diff_idx).to_pylist()}\nexpected\n{expected.take(diff_idx).to_pylist()}"
        )

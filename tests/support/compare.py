"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9


def assert_same_rows(
    actual, expected, tolerance: float = 1e-9, key: list[str] | None = None
):
    """Assert that floats match within the absolute `tolerance`, and nulls and other values exactly.

    Each input is a DataFrame or an Arrow table; `expected` may also be a list of tuples. Rows
    are aligned by sorting on `key`, which defaults to all non-float, non-nested columns.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            records, pa.schema([(f.name, f.type) for f in actual.schema])
        )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    nested_cols = [
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    ]
    default_key = [
        name for name in actual.column_names if name not in float_cols + nested_cols
    ]
    sort_keys = [(name, "ascending") for name in key or default_key]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in sorted(actual.column_names, key=float_cols.__contains__):
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls of {name}"
        )
        if name in float_cols:
            np.testing.assert_allclose(
                actual_col, expected_col, RELATIVE_TOLERANCE, tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            )
            row_idx = next(i for i, (a, b) in pairs if a != b)
            assert (
                actual.slice(row_idx, 1).to_pylist()
                == expected.slice(row_idx, 1).to_pylist()
            )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, before adaptive query execution rewrites it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each file under `directory`, asserting at least one exists."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    assert mtimes
    return mtimes

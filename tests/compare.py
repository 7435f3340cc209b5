"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scarpline.sources.schemas import SCHEMAS


def collect_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} instead of {wanted}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and compare columns, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert_same_rows(actual, expected)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point rounding errors do not misalign rows."""
    exact_key = [(0, "") if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [round(v, 6) if isinstance(v, float) else -math.inf for v in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    """Assert that the estimate's rank error is at most 0.1% of the row count, plus one row."""
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()

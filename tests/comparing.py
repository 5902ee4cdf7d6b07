"""Helpers for comparing Spark results against each job's reference SQL, run in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.expected import build_expected_sql
from clickloom.sources.schemas import SCHEMAS


def compute_expected(job: Callable, data_dir: str, name: str | None = None) -> pa.Table:
    """What the statement beside ``job`` gives on the tables in ``data_dir``."""
    with duckdb.connect() as db:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return db.sql(build_expected_sql(job, name)).to_arrow_table()


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(tuples(actual), tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, wanted {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares floats last, since their rounding may differ between the two results."""
    exact = tuple(
        (1, value) if value is not None and not isinstance(value, float) else (0,)
        for value in row
    )
    return exact, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

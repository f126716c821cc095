"""Helpers for comparing tables regardless of row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[tuple]


def as_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows match, including duplicates. Floats get a tolerance for summation order."""
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(as_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert len(row) == len(expected_row), f"{row}\n!= {expected_row}"
        assert all(map(_is_close, row, expected_row)), f"{row}\n!= {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, (int, float)):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other

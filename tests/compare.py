"""Order-independent row comparison that is exact except for a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tests.brute_force.terms import Row


def collect_rows(df: DataFrame) -> list[Row]:
    return [Row(row) for row in df.toArrow().to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual)} rows for {len(expected)}, first differing in {_format_row_diff(actual_row, expected_row)}"
    assert len(actual) == len(expected)


def _format_row_diff(actual: Mapping, expected: Mapping) -> str:
    columns = [
        name
        for name in {**actual, **expected}
        if not _is_close(actual.get(name, ...), expected.get(name, ...))
    ]
    return f"{ {name: (actual.get(name), expected.get(name)) for name in columns} } of {str(expected)[:500]}"


def _sort_key(row: Mapping) -> tuple:
    """Build a sort key with exact values first, so that floating-point error cannot change the row order."""
    values = [row[name] for name in sorted(row)]
    exact = [
        repr(value)
        for value in values
        if not isinstance(value, float | list | dict | None)
    ]
    return exact, [
        f"{value:.6f}" if isinstance(value, float) else str(value is None)
        for value in values
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

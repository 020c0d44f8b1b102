"""Compare results as multisets of rows, with a tolerance for floating-point summation error."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from quayledger.definitions import definition
from quayledger.sources.schemas import SCHEMAS
from tests.support.tables import read_arrow_table

Rows = list[dict]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_last_key)


def run_reference_sql(query_name: str, data_dir: str) -> Rows:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, read_arrow_table(data_dir, table))
        result = connection.sql(definition(query_name))
        return [
            dict(zip(result.columns, values, strict=True))
            for values in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual_groups = _group_by_exact_values(actual)
    expected_groups = _group_by_exact_values(expected)
    mismatches = [
        key
        for key in actual_groups.keys() | expected_groups.keys()
        if not _all_close(actual_groups[key], expected_groups[key])
    ]
    examples = "\n".join(
        f"{dict(key)}: found {actual_groups[key]}, expected {expected_groups[key]}"
        for key in mismatches[:5]
    )
    if mismatches:
        raise AssertionError(
            f"{len(mismatches)} difference(s), {len(actual)} vs {len(expected)} rows:\n{examples}"
        )


def _group_by_exact_values(rows: Rows) -> dict[tuple, list[list[float]]]:
    grouped = defaultdict(list)
    for row in rows:
        fields = sorted(row.items())
        group_key = tuple(
            (name, _to_hashable(value))
            for name, value in fields
            if not isinstance(value, float)
        )
        grouped[group_key].append(
            [value for _, value in fields if isinstance(value, float)]
        )
    return grouped


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _all_close(actual: list[list[float]], expected: list[list[float]]) -> bool:
    def sort_and_flatten(rows: list[list[float]]) -> list[float]:
        sorted_rows = sorted(
            rows, key=lambda row: [float(f"{value:.7g}") for value in row]
        )
        return [value for row in sorted_rows for value in row]

    return len(actual) == len(expected) and all(
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        for left, right in zip(
            sort_and_flatten(actual), sort_and_flatten(expected), strict=True
        )
    )


def _nulls_last_key(row: tuple) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in row]

"""Helpers for building small tables and comparing results as multisets of rows."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

NAN, INF = math.nan, math.inf


def data_dir(scale: str) -> str:
    """Return the sample warehouse directory for `scale`, skipping the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sort_key(row: Iterable) -> list:
    """Return a key that sorts values in ascending order, followed by NaN, with nulls last."""
    return [
        (
            (2, 0)
            if value is None
            else (1, 0) if canonicalize(value) == "NaN" else (0, value)
        )
        for value in row
    ]


def is_within_tolerance(one: Any, other: Any, tolerance: Any = 0.01) -> bool | None:
    """Check in pure Python whether two values differ by at most `tolerance`. Return None if either is null."""
    if one is None or other is None:
        return None
    return abs(one - other) <= (
        Decimal(str(tolerance)) if isinstance(one, Decimal) else tolerance
    )


def is_close(one: Any, other: Any, tolerance: Any = 0.01) -> bool:
    """Check in pure Python whether two values are equal or within `tolerance`."""
    return canonicalize(one) == canonicalize(other) or bool(
        is_within_tolerance(one, other, tolerance)
    )


def canonicalize(value: Any, digits: int = 17) -> Any:
    """Return a hashable form of `value` in which NaN equals NaN and floats are rounded to `digits` significant digits."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return canonicalize(list(value.values()), digits)
    if isinstance(value, (list, tuple)):
        return tuple(canonicalize(item, digits) for item in value)
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable, digits: int = 17) -> Counter:
    """Count the occurrences of each canonicalized row."""
    return Counter(
        canonicalize(row, digits)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, digits: int = 17
) -> None:
    """Assert that both inputs contain the same multiset of rows, showing a sample of mismatches on failure."""
    actual_counts = to_multiset(actual, digits)
    expected_counts = to_multiset(expected, digits)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `directory`."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, directory: str) -> None:
    """Assert that `df` has the columns and rows that DuckDB returns for `sql` over the tables in `directory`."""
    cursor = connect_duckdb(directory).execute(sql)
    assert df.columns == [name for name, *_ in cursor.description]
    assert_rows_equal(df, cursor.fetchall(), digits=10)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def metered(rows: DataFrame, n_read: Accumulator) -> DataFrame:
    """Pass `rows` through unchanged, incrementing the `n_read` accumulator every time Spark reads a row."""

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema)


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            costs.append(
                min(
                    prev_costs[j] + (char != other_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def max_matching_size(expected: list[tuple], actual: list[tuple]) -> int:
    """Return the maximum bipartite matching size (Kuhn's algorithm), where rows match if all values are close."""
    adjacency = [
        [j for j, a in enumerate(actual) if all(map(is_close, e, a))] for e in expected
    ]
    actual_to_expected = {}

    def try_augment(i: int, visited: set) -> bool:
        for j in adjacency[i]:
            if j not in visited:
                visited.add(j)
                if j not in actual_to_expected or try_augment(
                    actual_to_expected[j], visited
                ):
                    actual_to_expected[j] = i
                    return True
        return False

    return sum(try_augment(i, set()) for i in range(len(expected)))

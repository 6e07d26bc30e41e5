"""Helpers for combining the expected and actual sides of a comparison into one DataFrame.

Most comparisons here aggregate over a union of both tables instead of joining them. This needs a single shuffle, is
null-safe, and lets partial aggregation reduce hot keys and heavily duplicated rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct
from pyspark.sql.types import BooleanType, DataType, NumericType

from tieout.functions.columns import (
    any_of,
    col,
    other_columns,
    quote,
    quote_all,
    get_column_type,
)
from tieout.functions.comparable import require_comparable
from tieout.functions.digest import with_digest
from tieout.functions.times import TIME_TYPES

EXPECTED, ACTUAL = SIDES = ("expected", "actual")
IS_EXPECTED = "__is_expected"
FIXED_WIDTH_TYPES = (NumericType, BooleanType, *TIME_TYPES)


def union_sides(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union both DataFrames, flagging the side of each row in `IS_EXPECTED`.

    If `columns` is given, they are selected from each side by name. Otherwise, all columns are matched by position.
    """
    if columns is not None:
        expected = expected.select(*quote_all(columns))
        actual = actual.select(*quote_all(columns))
    require_comparable(expected)
    return expected.selectExpr("*", f"true AS {IS_EXPECTED}").union(
        actual.selectExpr("*", "false")
    )


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a unioned DataFrame back into its expected and actual sides."""
    return df.filter(on_side(EXPECTED)).drop(IS_EXPECTED), df.filter(
        on_side(ACTUAL)
    ).drop(IS_EXPECTED)


def union_sides_with_digest(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Apply `union_sides` and add a digest of each full row."""
    return with_digest(union_sides(expected, actual), expected.columns)


def with_common_types(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Widen each of `columns` to a common type on both sides, since a value's hash depends on its type."""
    mismatched = [
        name
        for name in dict.fromkeys(columns)
        if get_column_type(expected, name) != get_column_type(actual, name)
    ]
    if not mismatched:
        return expected, actual
    unioned = union_sides(expected, actual, mismatched)
    casts = {
        name: col(name).cast(get_column_type(unioned, name)) for name in mismatched
    }
    return expected.withColumns(casts), actual.withColumns(casts)


def on_side(side: str) -> Column:
    """Return a predicate that is true for unioned rows from `side`."""
    return expr(_side_predicate_sql(side))


def side_name() -> Column:
    """Return the side of a unioned row as a string column."""
    return expr(f"if({IS_EXPECTED}, '{EXPECTED}', '{ACTUAL}')")


def side_sign() -> Column:
    """Return 1 for expected rows and -1 for actual rows of a union, so that matching rows sum to zero."""
    return expr(f"if({IS_EXPECTED}, 1, -1)")


def side_counts(prefix: str = "n") -> list[Column]:
    """Build the aggregates `<prefix>_expected` and `<prefix>_actual`, which count the unioned rows per side."""
    return [
        expr(f"count_if({_side_predicate_sql(side)}) AS {prefix}_{side}")
        for side in SIDES
    ]


def pivot_sides(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pivot a union to one row per key: `aggregates`, then `<column>_expected` and `<column>_actual` for `columns`.

    The pivoted values are only meaningful when a side has at most one row for the key.
    """
    if all(
        isinstance(get_column_type(df, name), FIXED_WIDTH_TYPES) for name in columns
    ):
        return df.groupBy(*quote_all(keys)).agg(
            *aggregates, *_first_of_each_side(columns)
        )
    # Variable-width types force sort aggregation instead of hash aggregation, and it is twice as fast on one struct.
    packed = df.withColumn("__row", struct(*map(col, columns)))
    pivoted = packed.groupBy(*quote_all(keys)).agg(
        *aggregates, *_first_of_each_side(["__row"])
    )
    for side in SIDES:
        # Avoid per-field aliases: with a filter on many columns, each would double the optimizer's inferred constraints.
        fields = inline(array(f"__row_{side}")).alias(*suffixed(columns, side))
        pivoted = pivoted.select("*", fields).drop(f"__row_{side}")
    return pivoted


def _first_of_each_side(columns: Sequence[str]) -> list[Column]:
    return [
        expr(
            f"first(if({_side_predicate_sql(side)}, {quote(name)}, NULL), true) AS {quote(f'{name}_{side}')}"
        )
        for side in SIDES
        for name in columns
    ]


def _side_predicate_sql(side: str) -> str:
    return IS_EXPECTED if side == EXPECTED else f"NOT {IS_EXPECTED}"


def suffixed(columns: Sequence[str], side: str) -> list[str]:
    """Append `_<side>` to each column name, as used in a paired DataFrame."""
    return [f"{name}_{side}" for name in columns]


def with_suffix(df: DataFrame, side: str) -> DataFrame:
    """Rename every column of `df` with the `_<side>` suffix."""
    return df.toDF(*suffixed(df.columns, side))


def pair_columns(name: str) -> tuple[Column, Column]:
    """Return the columns `<name>_expected` and `<name>_actual`."""
    return col(f"{name}_{EXPECTED}"), col(f"{name}_{ACTUAL}")


def pair_type(pairs: DataFrame, name: str) -> DataType:
    """Return the data type shared by both sides of column `name` in a paired DataFrame."""
    return get_column_type(pairs, f"{name}_{EXPECTED}")


def differs(name: str) -> Column:
    """Return a null-safe predicate that is true when the expected and actual values of `name` differ."""
    return expr(
        f"{quote(f'{name}_{EXPECTED}')} IS DISTINCT FROM {quote(f'{name}_{ACTUAL}')}"
    )


def unique_pairs(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key that occurs exactly once on each side, with both sides' values of `columns`.

    `columns` defaults to all non-key columns. Duplicate and unmatched keys are handled by `key_count_diff`.
    """
    columns = (
        other_columns(expected, keys)
        if columns is None
        else list(dict.fromkeys(columns))
    )
    unioned = union_sides(expected, actual, list(dict.fromkeys([*keys, *columns])))
    pivoted = pivot_sides(unioned, keys, columns, *side_counts("__n"))
    return pivoted.filter("__n_expected = 1 AND __n_actual = 1").drop(
        "__n_expected", "__n_actual"
    )


def changed_pairs(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `unique_pairs` that differ in at least one of `columns`."""
    columns = other_columns(expected, keys) if columns is None else columns
    return unique_pairs(expected, actual, keys, columns).filter(
        any_of(map(differs, columns))
    )

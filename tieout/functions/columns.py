"""Helpers for referencing and combining columns. Names are literal and may contain dots, spaces or backticks."""

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, inline, lit, named_struct, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, StructType, MapType)


def quote(name: str) -> str:
    """Quote `name` with backticks so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each name as a Spark identifier."""
    return [quote(name) for name in names]


def col(name: str) -> Column:
    """Return a reference to the column with exactly this name."""
    return F.col(quote(name))


def ascending(names: Iterable[str]) -> list[Column]:
    """Return the library's standard sort order: ascending, strings by code point, NaN after numbers, nulls last."""
    return [asc_nulls_last(quote(name)) for name in names]


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of a top-level column."""
    return df.schema[name].dataType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names that are not in `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `ValueError` if the output column names contain duplicates, ignoring case."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"The result would have more than one column named {', '.join(duplicates)}; rename the input"
        )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return _combine_conditions(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR, returning false if there are none."""
    return _combine_conditions(operator.or_, list(conditions) or [lit(False)])


def _combine_conditions(
    op: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Combine conditions as a balanced tree, since chaining thousands of columns would overflow Spark's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(
        _combine_conditions(op, conditions[:middle]),
        _combine_conditions(op, conditions[middle:]),
    )


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def make_struct(**fields: Column | str | int | bool | None) -> Column:
    """Build a struct from the given fields. Python values, including strings, become literals."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct."""
    return inline(array(*structs))

"""Comparisons of structs, arrays and JSON strings, for rows whose key occurs exactly once on each side."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, array_size, isnull, lit, sort_array, when
from pyspark.sql.types import ArrayType, DataType, StructType

from tieout.functions.columns import (
    first_matching_label,
    explode_structs,
    quote_all,
    make_struct,
)
from tieout.functions.json_content import changed_json_keys
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, values_match
from tieout.plans.sides import pair_columns, changed_pairs, pair_type


def nested_field_diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare structs recursively and return one row per key and dotted `path` that differs.

    `kind` is `null_mismatch` (one side is null, so its child fields are not reported), `reordered` (two arrays hold
    the same multiset of elements) or `changed`. Numeric values are compared within `tolerance`.
    """
    pairs_df = changed_pairs(expected, actual, keys, columns)

    def compare_field(
        path: str,
        old: Column,
        new: Column,
        data_type: DataType,
        parents_not_null: Column,
    ) -> Iterator[Column]:
        kind_rules = {"null_mismatch": old.isNull() != new.isNull()}
        if isinstance(data_type, StructType):
            both_not_null = old.isNotNull() & new.isNotNull()
            for field in data_type:
                values = old.getField(field.name), new.getField(field.name)
                yield from compare_field(
                    f"{path}.{field.name}", *values, field.dataType, both_not_null
                )
        else:
            if isinstance(data_type, ArrayType):
                kind_rules["reordered"] = (old != new) & (
                    sort_array(old) == sort_array(new)
                )
            kind_rules["changed"] = ~values_match(old, new, data_type, tolerance)
        yield make_struct(
            path=path, kind=when(parents_not_null, first_matching_label(kind_rules))
        )

    field_diffs = [
        diff
        for name in columns
        for diff in compare_field(
            name, *pair_columns(name), pair_type(pairs_df, name), lit(True)
        )
    ]
    return pairs_df.select(*quote_all(keys), explode_structs(field_diffs)).filter(
        "kind IS NOT NULL"
    )


def json_content_diff(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return one row per key whose JSON strings differ, with `status` and the top-level `changed_keys`.

    `status` is `unreadable` if either string is not a JSON object, `equivalent` if only the formatting differs, and
    `different` otherwise.
    """
    pairs_df = changed_pairs(expected, actual, keys, [column]).withColumn(
        "__keys", changed_json_keys(*pair_columns(column))
    )
    status = first_matching_label(
        {"unreadable": isnull("__keys"), "equivalent": array_size("__keys") == 0},
        otherwise="different",
    )
    changed_keys = when(array_size("__keys") > 0, array_join("__keys", ","))
    return pairs_df.select(
        *quote_all(keys), status.alias("status"), changed_keys.alias("changed_keys")
    )

"""Column-by-column comparison of the rows whose key occurs exactly once on each side."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DataType, NumericType

from tieout.functions.columns import (
    all_of,
    any_of,
    col,
    explode_structs,
    other_columns,
    quote_all,
    make_struct,
)
from tieout.functions.times import TIME_TYPES
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Rule, Tolerance, values_match
from tieout.plans.sides import (
    SIDES,
    pair_columns,
    changed_pairs,
    differs,
    pair_type,
    unique_pairs,
)

DISPLAY_TYPES = {"text": "string", "number": "double", "time": "timestamp_ntz"}


def cell_diff(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and `column_name` where the expected and actual values differ.

    Values are compared in their native type and reported in `expected_<kind>` and `actual_<kind>`, where the kind is
    `number`, `time`, or `text` for everything else. The columns of the other kinds are null.
    """
    pairs = changed_pairs(expected, actual, keys)
    null_columns = {
        f"{side}_{kind}": lit(None).cast(display_type)
        for kind, display_type in DISPLAY_TYPES.items()
        for side in SIDES
    }

    def build_cell_diff(name: str) -> Column:
        kind = _display_kind(pair_type(pairs, name))
        values = {
            f"{side}_{kind}": value.cast(DISPLAY_TYPES[kind])
            for side, value in zip(SIDES, pair_columns(name))
        }
        return when(
            differs(name), make_struct(column_name=name, **(null_columns | values))
        )

    cells = pairs.select(
        *quote_all(keys),
        explode_structs(map(build_cell_diff, other_columns(expected, keys))),
    )
    return cells.filter("column_name IS NOT NULL")


def _display_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if isinstance(data_type, TIME_TYPES) else "text"


def column_mismatch_rates(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each column's mismatch rate and its counts of equal, nulled, filled, within-tolerance and changed pairs."""
    pairs = unique_pairs(expected, actual, keys)

    def count_outcomes(name: str) -> Column:
        expected_value, actual_value = pair_columns(name)
        return make_struct(
            column_name=name,
            n_equal=count_if(expected_value.eqNullSafe(actual_value)),
            n_nulled=count_if(isnotnull(expected_value) & isnull(actual_value)),
            n_filled=count_if(isnull(expected_value) & isnotnull(actual_value)),
            n_agreeing=count_if(
                values_match(
                    expected_value, actual_value, pair_type(pairs, name), tolerance
                )
            ),
            n_pairs=count("*"),
        )

    return (
        pairs.agg(
            array(*map(count_outcomes, other_columns(expected, keys))).alias("columns")
        )
        .select(inline("columns"))
        .selectExpr(
            "column_name",
            "n_equal",
            "n_nulled",
            "n_filled",
            "n_agreeing - n_equal AS n_within_tolerance",
            "n_pairs - n_agreeing - n_nulled - n_filled AS n_changed",
            "try_divide(n_pairs - n_agreeing, n_pairs) AS mismatch_rate",
        )
    )


def mismatch_pattern(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the `columns` in which a pair differs."""
    return concat_ws(",", *(when(differs(name), name) for name in columns))


def mismatch_patterns(
    expected: DataFrame, actual: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Group changed rows by the set of mismatched columns, since one root cause tends to produce one `pattern`.

    Reports `n_rows`, the smallest key as an example, and the min and max of the expected `time_column`.
    """
    pattern = mismatch_pattern(other_columns(expected, [key])).alias("pattern")
    return (
        changed_pairs(expected, actual, [key])
        .groupBy(pattern)
        .agg(
            count("*").alias("n_rows"),
            F.min(col(key)).alias(f"example_{key}"),
            F.min(col(f"{time_column}_expected")).alias(f"first_{time_column}"),
            F.max(col(f"{time_column}_expected")).alias(f"last_{time_column}"),
        )
    )


def rule_violations(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Rule],
) -> DataFrame:
    """Return the keys where any column violates its rule, with a `<column>_equal` flag for every rule."""
    pairs = unique_pairs(expected, actual, keys, list(rules))
    flags = {
        f"{name}_equal": rule(*pair_columns(name), pair_type(pairs, name))
        for name, rule in rules.items()
    }
    return (
        pairs.withColumns(flags)
        .select(*quote_all([*keys, *flags]))
        .filter(~all_of(map(col, flags)))
    )


def tolerance_sweep(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    thresholds: Sequence[Decimal],
) -> DataFrame:
    """Count failing pairs out of `n_pairs` per `threshold` and `measure` (plus an `any` rollup) in a single pass."""
    pairs = unique_pairs(expected, actual, keys, measures)
    results = []
    for threshold in thresholds:
        failure_conditions = {
            name: ~values_match(*pair_columns(name), pair_type(pairs, name), threshold)
            for name in measures
        }
        results += [
            make_struct(
                measure=name,
                threshold=lit(threshold),
                n_pairs=count("*"),
                n_failing=count_if(condition),
            )
            for name, condition in [
                *failure_conditions.items(),
                ("any", any_of(failure_conditions.values())),
            ]
        ]
    return pairs.agg(array(*results).alias("results")).select(inline("results"))

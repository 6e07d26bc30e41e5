"""Tolerance-based comparison of every expected row with every actual row that has the same key.

Keys are joined with null-safe equality. Each measure gets a flag `<measure>_equal`: null if either value is null,
otherwise whether the two are within the tolerance. By default the numeric columns, including ids, are the measures
and all others are the keys.

A key with m expected and n actual rows produces m * n pairs, so a table with duplicate keys can differ from itself.
See `tieout.operators.pairing` for one-to-one matching, and `violation_counts` to count pairs without generating them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tieout.functions.columns import (
    all_of,
    col,
    numeric_columns,
    other_columns,
    quote_all,
    require_distinct_names,
    get_column_type,
)
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    Tolerance,
    parse_tolerance,
    within_tolerance,
)
from tieout.plans.apart import join_outside_tolerance
from tieout.plans.lookup import lookup_join
from tieout.plans.nearby import join_within_tolerance, anti_join_within_tolerance
from tieout.plans.repeat import repeat_rows
from tieout.plans.running import running_total
from tieout.plans.scratch import materialize
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    SIDES,
    pair_columns,
    on_side,
    side_counts,
    union_sides,
    suffixed,
    with_common_types,
)
from tieout.plans.sweep_matching import compute_sweep_totals
from tieout.plans.tiled_join import tiled_join

Keys = Sequence[str | Column]


class _Comparison:
    """Prepares two tables for a tolerance join and defines the output columns for each row pair."""

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        tolerance: Tolerance,
        keys: Keys | None,
        measures: Sequence[str] | None,
        both_sides: bool,
    ):
        parse_tolerance(tolerance)
        keys = (
            other_columns(expected, numeric_columns(expected)) if keys is None else keys
        )
        if not keys:
            raise ValueError(
                "Without keys every row would pair with every other; pass keys"
            )
        self.keys = [
            key if isinstance(key, str) else f"__key_{index}"
            for index, key in enumerate(keys)
        ]
        self.measures = (
            [m for m in numeric_columns(expected) if m not in self.keys]
            if measures is None
            else measures
        )

        self._shown = dict(zip(suffixed(expected.columns, EXPECTED), expected.columns))
        if both_sides:
            self._shown = {
                name: name for name in [*self._shown, *suffixed(actual.columns, ACTUAL)]
            }

        key_exprs = {
            name: key for name, key in zip(self.keys, keys) if isinstance(key, Column)
        }
        expected, actual = expected.withColumns(key_exprs), actual.withColumns(
            key_exprs
        )
        if not both_sides:
            actual = actual.select(
                *quote_all(dict.fromkeys([*self.keys, *self.measures]))
            )
        self.tables = with_common_types(expected, actual, self.measures)

        self._flags = {
            f"{name}_equal": within_tolerance(
                *pair_columns(name), get_column_type(self.tables[0], name), tolerance
            )
            for name in self.measures
        }
        self.all_within = all_of(self._flags.values())
        require_distinct_names([*self._shown.values(), *self._flags])

    def report(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(*quote_all(self._shown), *self._flags.values()).toDF(
            *self._shown.values(), *self._flags
        )


def tolerance_flags(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    keys: Keys | None = None,
    measures: Sequence[str] | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Full outer join the tables on `keys` and return the expected columns followed by the tolerance flags.

    Keys may be column names or expressions. With `both_sides`, every column appears as `<column>_expected` and
    `<column>_actual`. For unmatched rows, the missing side's columns and the flags are null.
    """
    comparison = _Comparison(expected, actual, tolerance, keys, measures, both_sides)
    return comparison.report(tiled_join(*comparison.tables, comparison.keys, "full"))


def violations(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    keys: Keys | None = None,
    measures: Sequence[str] | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Return the rows of `tolerance_flags` with at least one false flag. A null flag is not a violation."""
    comparison = _Comparison(expected, actual, tolerance, keys, measures, both_sides)
    return comparison.report(
        join_outside_tolerance(
            *comparison.tables, comparison.keys, comparison.measures, tolerance
        )
    )


def matches(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    keys: Keys | None = None,
    measures: Sequence[str] | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Return the rows of `tolerance_flags` whose flags are all true. Only rows with nearby values are joined."""
    comparison = _Comparison(expected, actual, tolerance, keys, measures, both_sides)
    pairs = join_within_tolerance(
        *comparison.tables,
        comparison.keys,
        comparison.measures,
        tolerance,
        comparison.all_within,
    )
    return comparison.report(pairs)


def find_tolerance_violations(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the keys and measures of actual rows that no expected row with the same key matches on every measure.

    One expected row may match many actual rows. `reason` is `unknown_key` or `violation`. Intended for validating a
    small batch against a large expected table, which is scanned once and filtered to the batch's keys.
    """
    projected = expected.select(*quote_all([*keys, *measures]))
    batch_keys = actual.select(*quote_all(keys)).distinct()
    candidates = materialize(lookup_join(projected, batch_keys, keys, "semi"))
    deduplicated = actual.groupBy(*quote_all([*keys, *measures])).agg(
        count("*").alias("__repeats")
    )
    unmatched = anti_join_within_tolerance(
        candidates, deduplicated, keys, measures, tolerance
    )
    known_keys = candidates.select(
        *quote_all(keys), lit("violation").alias("reason")
    ).distinct()
    labeled = lookup_join(unmatched, known_keys, keys, "left").withColumn(
        "reason", expr("nvl(reason, 'unknown_key')")
    )
    return repeat_rows(labeled, "__repeats")


def violation_counts(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measure: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Count how many of each key's `n_pairs` would be flagged null, true and false, without generating the pairs.

    Each expected value defines a tolerance interval. In a sweep over the sorted values, its number of matches is the
    running count of actual rows at the end of the interval minus the count just before its start.
    """
    unioned = union_sides(expected, actual, [*keys, measure])
    running_count = running_total("__points")
    match_count = F.col("__closes") * running_count - F.col("__opens") * (
        running_count - F.col("__points")
    )

    # Compute row counts and sweep totals in a single aggregation; each input populates only its own columns.
    sweep_counts = compute_sweep_totals(unioned, keys, measure, tolerance).select(
        *quote_all(keys), match_count.alias("__partners")
    )
    agg_input = unioned.unionByName(sweep_counts, allowMissingColumns=True)
    totals = agg_input.groupBy(*quote_all(keys)).agg(
        *side_counts("__n"),
        *(
            count_if(on_side(side) & col(measure).isNotNull()).alias(f"__known_{side}")
            for side in SIDES
        ),
        expr("nvl(sum(__partners), 0) AS n_within"),
    )
    return totals.selectExpr(
        *quote_all(keys),
        "__n_expected * __n_actual AS n_pairs",
        "__n_expected * __n_actual - __known_expected * __known_actual AS n_unknown",
        "n_within",
        "__known_expected * __known_actual - n_within AS n_violations",
    )

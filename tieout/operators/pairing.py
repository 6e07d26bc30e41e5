"""Approximate comparison that pairs rows one-to-one within a key, detecting missing rows and allowing duplicate keys.

Rows are paired in sorted order. A pass always yields a valid pairing, and with a single measure a failure proves that
none exists. With multiple measures another valid pairing may still exist; use `best_pairing` to check. A missing
row also shifts the later ranks within its key, so a real business key gives the most readable report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count_if, expr, when

from tieout.functions.columns import (
    all_of,
    any_of,
    col,
    first_matching_label,
    numeric_columns,
    other_columns,
    quote_all,
    require_distinct_names,
    get_column_type,
)
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    Tolerance,
    values_match,
    parse_tolerance,
    difference,
    is_finite,
)
from tieout.operators.schema import STRICT, SchemaRules, require_same_schema
from tieout.plans.rank_pairing import RANK, has_side, pair_by_rank
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    SIDES,
    pair_columns,
    differs,
    pair_type,
    suffixed,
)

PASSING_STATUSES = ("equal", "within_tolerance")
STATUSES = (*PASSING_STATUSES, "mismatch", "only_expected", "only_actual")


class _RankedPairs:
    """Rows of two tables paired by rank, with a match flag per measure and an overall status."""

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        keys: Sequence[str],
        tolerance: Tolerance,
        n_rows: int | None = None,
    ):
        parse_tolerance(tolerance)
        measures = [name for name in numeric_columns(expected) if name not in keys]
        exact_match_cols = other_columns(expected, [*keys, *measures])
        self.rows = pair_by_rank(
            expected, actual, keys, [*exact_match_cols, *measures], n_rows
        )
        self.flags: dict[str, Column] = {
            f"{name}_equal": values_match(
                *pair_columns(name), pair_type(self.rows, name), tolerance
            )
            for name in measures
        }
        self.status = first_matching_label(
            {
                "only_expected": ~has_side(ACTUAL),
                "only_actual": ~has_side(EXPECTED),
                "mismatch": any_of(map(differs, exact_match_cols))
                | ~all_of(self.flags.values()),
                "within_tolerance": any_of(map(differs, measures)),
            },
            otherwise="equal",
        )


def approx_diff(
    expected: DataFrame,
    actual: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    keys: Sequence[str] | None = None,
    rules: SchemaRules = STRICT,
    n_rows: int | None = None,
) -> DataFrame:
    """Report every row of both tables once, with `status`, both sides' columns and `<measure>_equal` flags.

    Keys default to the non-numeric columns; an empty list ranks the whole table as one group. Numeric non-key columns
    are measures, and all remaining columns must match exactly. `status` is one of `STATUSES`. A flag is true if the
    values are equal (null to null, NaN to NaN) or within the tolerance, and false on unpaired rows.
    Pass `n_rows`, the combined row count of both tables, to skip counting them.
    """
    require_same_schema(expected, actual, rules)
    if keys is None:
        keys = other_columns(expected, numeric_columns(expected))
        if not keys:
            raise ValueError(
                "All columns are numeric, so none can line the rows up; pass keys"
            )
    pairs = _RankedPairs(expected, actual, keys, tolerance, n_rows)

    def get_side_column(name: str, side: str) -> Column:
        output_name = f"{name}_{side}"
        return (
            when(has_side(side), col(name)).alias(output_name)
            if name in keys
            else col(output_name)
        )

    value_cols = (
        get_side_column(name, side) for side in SIDES for name in expected.columns
    )
    is_paired = has_side(EXPECTED) & has_side(ACTUAL)
    flags = ((is_paired & flag).alias(name) for name, flag in pairs.flags.items())
    return pairs.rows.select(pairs.status.alias("status"), *value_cols, *flags)


def keyed_diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    rules: SchemaRules = STRICT,
) -> DataFrame:
    """Return the non-`equal` results of `approx_diff` as the key, `pair_no`, `status` and both sides' other columns."""
    require_same_schema(expected, actual, rules)
    value_cols = [
        name for side in SIDES for name in suffixed(other_columns(expected, keys), side)
    ]
    require_distinct_names([*keys, "pair_no", "status", *value_cols])
    pairs = _RankedPairs(expected, actual, keys, tolerance)
    report_df = pairs.rows.select(
        *quote_all(keys),
        F.col(RANK).alias("pair_no"),
        pairs.status.alias("status"),
        *quote_all(value_cols),
    )
    return report_df.filter("status != 'equal'")


def pairing_counts(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return per-key `n_<status>` counts for each of `STATUSES`, comparing only `measures`."""
    columns = quote_all([*keys, *measures])
    pairs = _RankedPairs(
        expected.select(*columns), actual.select(*columns), keys, tolerance
    )
    count_exprs = (
        expr(f"count_if(__status = '{status}') AS n_{status}") for status in STATUSES
    )
    return (
        pairs.rows.withColumn("__status", pairs.status)
        .groupBy(*quote_all(keys))
        .agg(*count_exprs)
    )


def smallest_passing_tolerance(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measure: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each key's `tolerance_needed` to pair all finite values one-to-one, and whether it `passed` at `tolerance`.

    Pairing in sorted order minimizes the maximum difference. If the counts differ, no tolerance is sufficient and
    `tolerance_needed` is null.
    """
    finite_dfs = [
        df.filter(is_finite(col(measure), get_column_type(df, measure)))
        for df in (expected, actual)
    ]
    pairs_df = pair_by_rank(*finite_dfs, keys, [measure])
    data_type = pair_type(pairs_df, measure)
    per_key_df = pairs_df.groupBy(*quote_all(keys)).agg(
        count_if(has_side(EXPECTED)).alias("n_expected"),
        count_if(has_side(ACTUAL)).alias("n_actual"),
        F.max(F.abs(difference(*pair_columns(measure), data_type))).alias(
            "tolerance_needed"
        ),
        bool_and(values_match(*pair_columns(measure), data_type, tolerance)).alias(
            "passed"
        ),
    )
    return per_key_df.withColumn(
        "tolerance_needed", expr("if(n_expected = n_actual, tolerance_needed, NULL)")
    )

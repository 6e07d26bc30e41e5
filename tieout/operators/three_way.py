"""Three-way diff and merge of two tables against their common ancestor.

For each key, every table holds a possibly empty multiset of rows. Values are compared exactly, without a tolerance.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, first, lit, struct, when

from tieout.functions.columns import (
    any_of,
    first_matching_label,
    other_columns,
    quote_all,
    require_distinct_names,
)
from tieout.functions.comparable import require_comparable
from tieout.functions.digest import digests_match, with_digest
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import materialize, union_all
from tieout.plans.sides import ACTUAL, EXPECTED, SIDES

BASE = "base"
ORIGINS = (BASE, *SIDES)


class MergeResult(NamedTuple):
    """The result of a three-way merge.

    `rows` holds the merged rows with their key's `outcome`. `conflicts` holds the rows of conflicting keys from all
    three tables, tagged with their `origin`.
    """

    rows: DataFrame
    conflicts: DataFrame


def three_way_diff(
    base: DataFrame, expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ across the three tables, with row counts, change types and `changed_by`.

    `change_expected` and `change_actual` are `unchanged`, `inserted`, `deleted` or `updated`. `changed_by` is
    `expected`, `actual`, `both_alike` or `both_differently`. Requires a single shuffle, of keys and digests only.
    """

    def origins_match(left: str, right: str) -> Column:
        return digests_match(_is_from(left).cast("int") - _is_from(right).cast("int"))

    def classify_change(side: str) -> Column:
        presence_rules = {
            "inserted": col("n_base") == 0,
            "deleted": col(f"n_{side}") == 0,
        }
        return first_matching_label(
            {"unchanged": col(f"__kept_{side}"), **presence_rules}, "updated"
        ).alias(f"change_{side}")

    grouped = with_digest(
        _union_with_origin(base, expected, actual), base.columns
    ).groupBy(*quote_all(keys))
    compared = grouped.agg(
        *(count_if(_is_from(origin)).alias(f"n_{origin}") for origin in ORIGINS),
        *(origins_match(BASE, side).alias(f"__kept_{side}") for side in SIDES),
        origins_match(EXPECTED, ACTUAL).alias("__alike"),
    )
    changed_by_rules = {
        EXPECTED: col("__kept_actual"),
        ACTUAL: col("__kept_expected"),
        "both_alike": col("__alike"),
    }
    return compared.filter("NOT (__kept_expected AND __kept_actual)").select(
        *quote_all(keys),
        *(f"n_{origin}" for origin in ORIGINS),
        *map(classify_change, SIDES),
        first_matching_label(changed_by_rules, "both_differently").alias("changed_by"),
    )


def three_way_merge(
    base: DataFrame, expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> MergeResult:
    """Merge the changes that both sides made to `base` into one table.

    A key's `outcome` is `agreed` if the sides are equal, and `from_expected` or `from_actual` if only that side
    changed. It is `combined` (merged column by column) if each table has one row and no column has three different
    values. Otherwise it is a `conflict`, and the expected rows are kept.
    """
    require_distinct_names([*base.columns, "outcome", "origin"])
    unioned = _union_with_origin(base, expected, actual)
    changed_by = col("changed_by")
    outcome_rules = {f"from_{side}": changed_by == side for side in SIDES}
    outcome_rules["combined"] = expr("n_base = 1 AND n_expected = 1 AND n_actual = 1")
    diverged_keys = three_way_diff(base, expected, actual, keys).filter(
        changed_by != "both_alike"
    )
    outcome_lookup = Lookup(
        diverged_keys.select(
            *quote_all(keys),
            first_matching_label(outcome_rules, "conflict").alias("outcome"),
        ),
        keys,
    )

    # In one pass, fetch the rows changed in actual and, for keys changed on both sides, the rows of all three tables.
    both_changed = expr("outcome IN ('combined', 'conflict')")
    actual_rows = outcome_lookup.join(unioned.filter(_is_from(ACTUAL)), "inner").filter(
        "outcome != 'from_expected'"
    )
    other_rows = lookup_join(
        unioned.filter(~_is_from(ACTUAL)),
        outcome_lookup.table.filter(both_changed),
        keys,
        "inner",
    )
    changed_rows = materialize(actual_rows.unionByName(other_rows))

    merge_candidates = _merge_changes(
        changed_rows.filter("outcome = 'combined'"), keys, other_columns(base, keys)
    )
    combined = Lookup(merge_candidates.filter("outcome = 'combined'"), keys)
    conflicts = combined.join(changed_rows.filter(both_changed), "anti").withColumn(
        "outcome", lit("conflict")
    )

    expected_rows = outcome_lookup.join(
        unioned.filter(_is_from(EXPECTED)), "left"
    ).withColumn("outcome", expr("nvl(outcome, 'agreed')"))
    output_dfs = (
        expected_rows.filter("outcome IN ('agreed', 'from_expected')"),
        changed_rows.filter("outcome = 'from_actual'"),
        combined.table,
        conflicts.filter(_is_from(EXPECTED)),
    )
    return MergeResult(
        union_all(df.select(*quote_all(base.columns), "outcome") for df in output_dfs),
        conflicts.select(col("__origin").alias("origin"), *quote_all(base.columns)),
    )


def _union_with_origin(*dfs: DataFrame) -> DataFrame:
    require_comparable(dfs[0])
    columns = quote_all(dfs[0].columns)
    return union_all(
        df.select(*columns, lit(origin).alias("__origin"))
        for origin, df in zip(ORIGINS, dfs)
    )


def _is_from(origin: str) -> Column:
    return col("__origin") == origin


def _merge_changes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge both sides' changes column by column and flag conflicts. Each key must have one row in each table."""
    row = struct(*quote_all(columns))
    versions = (
        first(when(_is_from(origin), row), ignorenulls=True).alias(f"__{origin}")
        for origin in ORIGINS
    )
    merged_columns, conflict_flags = [], []
    for name in columns:
        base, expected, actual = (
            col(f"__{origin}").getField(name) for origin in ORIGINS
        )
        merged_columns.append(
            when(expected.eqNullSafe(base), actual).otherwise(expected).alias(name)
        )
        conflict_flags.append(
            ~(
                expected.eqNullSafe(base)
                | actual.eqNullSafe(base)
                | expected.eqNullSafe(actual)
            )
        )
    outcome = first_matching_label(
        {"conflict": any_of(conflict_flags)}, "combined"
    ).alias("outcome")
    return (
        df.groupBy(*quote_all(keys))
        .agg(*versions)
        .select(*quote_all(keys), *merged_columns, outcome)
    )

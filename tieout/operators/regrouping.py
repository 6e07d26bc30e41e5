"""Reconciliation of unmatched rows as splits and merges: groups of rows with equal totals on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    struct,
    try_add,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType

from tieout.functions.columns import (
    all_of,
    col,
    first_matching_label,
    quote_all,
    require_distinct_names,
    get_column_type,
)
from tieout.functions.digest import DIGEST_COLUMNS, with_digest
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    MAX_PRECISION,
    Tolerance,
    values_match,
    is_floating,
)
from tieout.operators.exact import COUNT_DIFF, diff_row_counts
from tieout.plans.allotment import allocate_by_component
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.nearby import join_within_tolerance
from tieout.plans.scratch import materialize, materialize_and_measure, union_all
from tieout.plans.sides import (
    EXPECTED,
    IS_EXPECTED,
    SIDES,
    pair_columns,
    on_side,
    side_counts,
    side_name,
)
from tieout.plans.tiled_join import tiled_join

ADDED_COLUMNS = ("side", "n_rows", "kind", "match_id", "matched_on")
SIBLING_KEYS = ("__group", IS_EXPECTED, "__family")


def split_merge_matching(
    expected: DataFrame,
    actual: DataFrame,
    grains: Sequence[Sequence[str]],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    halves_share: Sequence[str] = (),
) -> DataFrame:
    """Return every row of `exact_diff`, labeled with the `kind` of match that reconciles it.

    Rows are grouped by each of `grains` in turn, finest first. A match is a set of rows in one group for which every
    measure has the same total on both sides, within the tolerance. For groups of any size, matches are tried in order:
    one row against any one or two rows; one row against all remaining rows on the other side; all remaining rows on
    both sides. Unmatched rows move on to the next grain. Removing small matches first allows a split to be detected
    in a group that also has other discrepancies.

    Finding two rows with a given sum is quadratic in a group's number of distinct amounts. The `halves_share` columns,
    such as product and price, act as a blocking key: two-row combinations that agree on them are matched first, and
    only the remaining rows are combined without that restriction.

    `kind` is `one_to_one`, `split`, `merge`, `many_to_many` or `unexplained`. The rows of a match share a `match_id`,
    and `matched_on` names its grain.
    """
    if not grains:
        raise ValueError("Rows can only be matched within some grain")
    require_distinct_names([*expected.columns, *ADDED_COLUMNS])
    diff_df = diff_row_counts(expected, actual).selectExpr(
        "*", f"{COUNT_DIFF} > 0 AS {IS_EXPECTED}", f"abs({COUNT_DIFF}) AS n_rows"
    )
    unmatched_df = diff_df = materialize(
        _with_hash_id(
            _with_hash_id(diff_df, "__row", expected.columns), "__family", halves_share
        )
    )
    matcher = _SumMatcher(diff_df, measures, tolerance)
    match_dfs = []
    for grain in grains:
        grouped_df = _with_hash_id(
            unmatched_df.withColumn("matched_on", lit(",".join(grain))),
            "__group",
            ["matched_on", *grain],
        )
        matches = Lookup(matcher.matches(grouped_df), ["__row"])
        match_dfs.append(matches.table.withColumn("matched_on", lit(",".join(grain))))
        unmatched_df = matches.join(unmatched_df, "anti")
        if not matches.is_small:
            unmatched_df = materialize(unmatched_df)

    joined_df = lookup_join(diff_df, union_all(match_dfs), ["__row"], "left")
    has_one_expected, has_one_actual = (
        F.sum(when(on_side(side), F.col("n_rows"))) == 1 for side in SIDES
    )
    kind = first_matching_label(
        {
            "one_to_one": has_one_expected & has_one_actual,
            "split": has_one_expected,
            "merge": has_one_actual,
        },
        "many_to_many",
    )
    match_kinds_df = (
        joined_df.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(kind.alias("kind"))
    )
    labeled_df = lookup_join(joined_df, match_kinds_df, ["match_id"], "left")
    labeled_df = labeled_df.withColumns(
        {"side": side_name(), "kind": expr("nvl(kind, 'unexplained')")}
    )
    return labeled_df.select(*quote_all(expected.columns), *ADDED_COLUMNS)


def _with_hash_id(df: DataFrame, output_col: str, columns: Sequence[str]) -> DataFrame:
    return (
        with_digest(df, columns)
        .withColumn(output_col, md5(concat_ws(":", *DIGEST_COLUMNS)))
        .drop(*DIGEST_COLUMNS)
    )


def _filter_multi_family_groups(df: DataFrame) -> DataFrame:
    """Return the groups that have rows on both sides and multiple blocking keys (`__family`) on at least one."""
    per_side_df = df.groupBy("__group", IS_EXPECTED).agg(
        expr("min(__family) != max(__family) AS is_mixed")
    )
    per_group_df = per_side_df.groupBy("__group").agg(
        expr("count(*) = 2 AND bool_or(is_mixed) AS is_mixed")
    )
    return per_group_df.filter("is_mixed").select("__group")


class _SumMatcher:
    """Finds sets of rows with equal totals. Each matching method returns the `__row` and `match_id` of matched rows."""

    def __init__(self, df: DataFrame, measures: Sequence[str], tolerance: Tolerance):
        self._tolerance = tolerance
        self._types = {}
        self._amounts = {}
        for index, name in enumerate(measures):
            source_type = get_column_type(df, name)
            sum_type = (
                DoubleType()
                if is_floating(source_type)
                else DecimalType(MAX_PRECISION, getattr(source_type, "scale", 0))
            )
            self._types[f"__sum_{index}"] = sum_type
            self._amounts[f"__sum_{index}"] = (
                col(name).cast(sum_type) * F.col("n_rows")
            ).cast(sum_type)

    def matches(self, grouped_df: DataFrame) -> DataFrame:
        amounts_df = grouped_df.withColumns(self._amounts).select(
            "__row", *SIBLING_KEYS, *self._amounts
        )
        is_group_match = self._add_up() & expr("least(n_expected, n_actual) = 1")
        candidates_df = self._totals(amounts_df).filter(
            is_group_match | expr("n_expected + n_actual > 2")
        )
        candidate_groups = Lookup(
            candidates_df.select("__group", is_group_match.alias("is_whole")),
            ["__group"],
            all=F.min("is_whole"),
        )
        members_df = candidate_groups.join(amounts_df, "inner")
        group_matches_df = members_df.filter("is_whole").selectExpr(
            "__row", "__group AS match_id"
        )
        if candidate_groups.is_empty or candidate_groups.measured["all"]:
            return group_matches_df
        pending_df = materialize(members_df.filter("NOT is_whole"))
        within_block_matches = Lookup(self._against_one_or_two(pending_df), ["__row"])
        match_dfs = [group_matches_df, within_block_matches.table]
        unmatched_df = within_block_matches.join(pending_df, "anti")
        multi_block_groups = Lookup(
            _filter_multi_family_groups(unmatched_df), ["__group"]
        )
        if not multi_block_groups.is_empty:
            single_block_df = materialize(
                multi_block_groups.join(unmatched_df, "semi").withColumn(
                    "__family", lit("")
                )
            )
            cross_block_matches = Lookup(
                self._against_one_or_two(single_block_df), ["__row"]
            )
            match_dfs = [*match_dfs, cross_block_matches.table]
            unmatched_df = cross_block_matches.join(unmatched_df, "anti")
        return union_all([*match_dfs, self._against_the_rest(unmatched_df)])

    def _against_one_or_two(self, df: DataFrame) -> DataFrame:
        """Match single rows against one or two rows on the other side.

        Rows with equal amounts are pooled so that only distinct amounts are combined, in tiles if there are many.
        """
        pooled_df = _with_hash_id(df, "pool", [*SIBLING_KEYS, *self._amounts])
        pools_df = materialize(
            pooled_df.select(*SIBLING_KEYS, *self._amounts, "pool").distinct()
        )
        pair_sums_df = tiled_join(
            pools_df, pools_df, SIBLING_KEYS, keep=expr("pool_expected <= pool_actual")
        ).select(
            *(pair_columns(name)[0].alias(name) for name in ("__group", IS_EXPECTED)),
            *(
                coalesce(try_add(*pair_columns(name)), *pair_columns(name)).alias(name)
                for name in self._amounts
            ),
            array(*pair_columns("pool")).alias("parts"),
        )
        sums_df = (
            pools_df.withColumn("parts", array("pool"))
            .drop("pool", "__family")
            .unionByName(pair_sums_df)
        )
        targets_df = pools_df.withColumn(IS_EXPECTED, ~F.col(IS_EXPECTED))
        matching_sums_df = join_within_tolerance(
            sums_df,
            targets_df,
            ["__group", IS_EXPECTED],
            [*self._amounts],
            self._tolerance,
            self._add_up(),
        )

        candidates_df = (
            matching_sums_df.selectExpr(
                "__group_expected AS circle",
                "array_append(parts_expected, pool_actual) AS pools",
            )
            .withColumn("pool", explode(array_distinct("pools")))
            .selectExpr(
                "circle",
                "concat(size(pools), md5(array_join(pools, ''))) AS option",
                "pool",
                "size(pools) - size(array_remove(pools, pool)) AS needs",
            )
        )
        candidates_df, metrics = materialize_and_measure(candidates_df, n=count("*"))
        if not metrics["n"]:
            return candidates_df.selectExpr("pool AS __row", "option AS match_id")
        allocated_df = allocate_by_component(
            pooled_df.selectExpr("pool", "__row AS member"), candidates_df
        )
        return allocated_df.selectExpr(
            "member AS __row", "md5(concat_ws(':', option, instance)) AS match_id"
        )

    def _against_the_rest(self, df: DataFrame) -> DataFrame:
        with_totals_df = lookup_join(df, self._totals(df), ["__group"], "inner")
        matches_other_total = all_of(
            values_match(
                col(name),
                when(on_side(EXPECTED), pair_columns(name)[1]).otherwise(
                    pair_columns(name)[0]
                ),
                sum_type,
                self._tolerance,
            )
            for name, sum_type in self._types.items()
        )
        group_status_df = with_totals_df.groupBy("__group").agg(
            F.min(when(matches_other_total, struct("__row", IS_EXPECTED))).alias(
                "single"
            ),
            bool_and(self._add_up()).alias("is_balanced"),
        )
        with_status_df = lookup_join(df, group_status_df, ["__group"], "inner")
        matched_df = with_status_df.filter(
            f"is_balanced OR __row = single.__row OR {IS_EXPECTED} != single.{IS_EXPECTED}"
        )
        return matched_df.selectExpr("__row", "__group AS match_id")

    def _totals(self, df: DataFrame) -> DataFrame:
        """Return counts and sums per side for groups that have rows on both sides."""
        sum_exprs = (
            F.sum(when(on_side(side), col(name))).alias(f"{name}_{side}")
            for name in self._types
            for side in SIDES
        )
        return (
            df.groupBy("__group")
            .agg(*side_counts(), *sum_exprs)
            .filter("least(n_expected, n_actual) > 0")
        )

    def _add_up(self) -> Column:
        return all_of(
            values_match(*pair_columns(name), sum_type, self._tolerance)
            for name, sum_type in self._types.items()
        )

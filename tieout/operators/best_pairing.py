"""Maximum bipartite matching of rows within tolerance, avoiding the false mismatches of pairing in sorted order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count, count_if, expr, isnull, when

from tieout.functions.columns import all_of, col, quote_all, get_column_type
from tieout.functions.digest import DIGEST_COLUMNS, with_digest
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, values_match
from tieout.plans.dense_matching import compute_matching_sizes
from tieout.plans.lookup import lookup_join
from tieout.plans.scratch import materialize, materialize_and_measure
from tieout.plans.sides import side_counts, union_sides


def best_pairing(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return `n_expected`, `n_actual`, the maximum matching size (`n_paired`) and whether all rows pair, per key.

    Two rows can pair if each measure is equal or within the tolerance. Nearly all keys are resolved from counts
    alone; the maximum matching search runs only on the rest.
    """
    rows = union_sides(expected, actual, [*keys, *measures])
    groups, metrics = materialize_and_measure(
        _count_trivial_matches(rows, keys, measures, tolerance),
        n_open=count_if(isnull("n_paired")),
    )
    if metrics["n_open"]:
        unresolved_groups = with_digest(
            groups.filter("n_paired IS NULL").drop("n_paired"), keys
        )
        unresolved_rows = materialize(
            lookup_join(
                rows,
                unresolved_groups.select(*quote_all(keys), *DIGEST_COLUMNS),
                keys,
                "inner",
            )
        )
        resolved_groups = unresolved_groups.join(
            compute_matching_sizes(unresolved_rows, measures, tolerance),
            list(DIGEST_COLUMNS),
        ).drop(*DIGEST_COLUMNS)
        groups = groups.filter("n_paired IS NOT NULL").unionByName(resolved_groups)
    return groups.selectExpr(
        "*", "n_paired = n_expected AND n_paired = n_actual AS passed"
    )


def _count_trivial_matches(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    """Return the row counts and `n_paired` per key. `n_paired` is null if a matching search is required."""

    def all_within_tolerance(name: str) -> Column:
        value = col(name)
        nulls_match = bool_and(value.isNull()) == bool_or(value.isNull())
        return nulls_match & values_match(
            F.min(value), F.max(value), get_column_type(rows, name), tolerance
        )

    min_side_count = expr("least(sum(__n_expected), sum(__n_actual))")
    n_exact_matches = expr("sum(least(__n_expected, __n_actual))")
    # If a key has only two distinct rows and they are outside tolerance, each can match only its own duplicates.
    exact_matches_suffice = (n_exact_matches == min_side_count) | (count("*") == 2)
    n_paired = when(all_of(map(all_within_tolerance, measures)), min_side_count).when(
        exact_matches_suffice, n_exact_matches
    )
    return (
        rows.groupBy(*quote_all([*keys, *measures]))
        .agg(*side_counts("__n"))
        .groupBy(*quote_all(keys))
        .agg(
            F.sum("__n_expected").alias("n_expected"),
            F.sum("__n_actual").alias("n_actual"),
            n_paired.alias("n_paired"),
        )
    )

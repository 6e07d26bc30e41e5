"""Maximum matching sizes for large groups, avoiding a row-level search where possible.

A large group is split into subgroups by the values that must match exactly. A subgroup in which only one measure's
range exceeds the tolerance is matched with a sweep.

If several measures exceed it and many distinct values lie within a few tolerances, the rows are bucketed into a fine
grid and the cell counts are matched twice. Matching cells whose values are all within tolerance gives a lower bound,
and matching cells whose values may be within tolerance gives an upper bound. If the two are equal, the size is exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    collect_set,
    count_if,
    least,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import any_of, col, get_column_type
from tieout.functions.digest import DIGEST_COLUMNS, with_digest
from tieout.functions.tolerance import (
    Tolerance,
    values_match,
    requires_exact_match,
    is_finite,
)
from tieout.plans.lookup import Lookup
from tieout.plans.matching import maximum_matching
from tieout.plans.scratch import materialize, union_all
from tieout.plans.sides import side_counts
from tieout.plans.sweep_matching import match_by_sweep
from tieout.settings import TILE_ROWS, get_setting

# The tolerance spans `resolution + 0.5` cells, which leaves a margin for rounding. Coarser grids are tried first.
RESOLUTIONS = (8, 32)
# Grid matching is only tried on subgroups with at least this many distinct rows per occupied cell.
MIN_ROWS_PER_CELL = 4
LAST_EXACT_CELL = 2.0**40


def compute_matching_sizes(
    df: DataFrame, measures: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    """Return the same result as `maximum_matching`, optimized for large groups. `df` should be cheap to re-read."""
    large_group_counts = (
        df.groupBy(*DIGEST_COLUMNS)
        .count()
        .filter(F.col("count") > get_setting(df.sparkSession, TILE_ROWS))
    )
    large_groups = Lookup(large_group_counts, DIGEST_COLUMNS)
    small_group_matches = maximum_matching(
        large_groups.join(df, "anti"), dict.fromkeys(measures, tolerance)
    )
    return (
        small_group_matches
        if large_groups.is_empty
        else small_group_matches.union(
            _match_by_subgroup(large_groups.join(df, "semi"), measures, tolerance)
        )
    )


def _match_by_subgroup(
    df: DataFrame, measures: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    inexact_types = {
        name: get_column_type(df, name)
        for name in measures
        if not requires_exact_match(get_column_type(df, name), tolerance)
    }
    exact_columns = [col(name) for name in measures if name not in inexact_types]
    exact_columns += [
        when(is_finite(col(name), inexact_types[name]), 0).otherwise(col(name))
        for name in inexact_types
    ]
    keyed = df.withColumns(
        {"__whole": struct(*DIGEST_COLUMNS), "__exact": struct(*exact_columns)}
    )
    df = materialize(with_digest(keyed, ["__whole", "__exact"]).drop("__exact"))

    range_checks = (
        when(
            ~values_match(
                F.min(col(name)), F.max(col(name)), inexact_types[name], tolerance
            ),
            name,
        )
        for name in inexact_types
    )
    wide_measures = array_compact(array(*range_checks).cast("array<string>")).alias(
        "__wide"
    )
    summaries = df.groupBy(*DIGEST_COLUMNS, "__whole").agg(
        wide_measures, least(*side_counts()).alias("__fewer")
    )
    subgroups = Lookup(summaries, DIGEST_COLUMNS, kinds=collect_set("__wide"))
    df = subgroups.join(df.drop("__whole"), "inner")

    matching_sizes = [
        subgroups.table.filter("size(__wide) = 0").select(
            *DIGEST_COLUMNS, F.col("__fewer").alias("n_paired")
        )
    ]
    for (name,) in (names for names in subgroups.measured["kinds"] if len(names) == 1):
        matching_sizes.append(
            match_by_sweep(df.filter(F.col("__wide") == lit([name])), name, tolerance)
        )
    if any(len(names) > 1 for names in subgroups.measured["kinds"]):
        matching_sizes.append(
            _match_on_grids(
                df.filter("size(__wide) > 1"), list(inexact_types), tolerance
            )
        )
    grouped = (
        union_all(matching_sizes)
        .join(subgroups.table, list(DIGEST_COLUMNS))
        .groupBy("__whole")
    )
    return grouped.agg(F.sum("n_paired").alias("n_paired")).select(
        "__whole.*", "n_paired"
    )


def _match_on_grids(
    df: DataFrame, measures: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    matching_sizes = []
    for resolution in RESOLUTIONS:
        cell_exprs = {
            name: rint(
                col(name).cast("double") / (float(tolerance) / (resolution + 0.5))
            )
            for name in measures
        }
        dense_subgroups = Lookup(_find_dense_subgroups(df, cell_exprs), DIGEST_COLUMNS)
        if dense_subgroups.is_empty:
            break
        gridded = materialize(dense_subgroups.join(df, "semi").withColumns(cell_exprs))
        lower_bounds, upper_bounds = (
            maximum_matching(gridded, dict.fromkeys(measures, cell_tolerance))
            for cell_tolerance in (resolution - 1, resolution + 1)
        )
        resolved = Lookup(lower_bounds.intersect(upper_bounds), DIGEST_COLUMNS)
        matching_sizes.append(resolved.table)
        df = resolved.join(df, "anti")
    return union_all(
        [*matching_sizes, maximum_matching(df, dict.fromkeys(measures, tolerance))]
    )


def _find_dense_subgroups(df: DataFrame, cell_exprs: dict[str, Column]) -> DataFrame:
    is_out_of_range = any_of(
        is_finite(col(name), get_column_type(df, name))
        & (F.abs(cell) > LAST_EXACT_CELL)
        for name, cell in cell_exprs.items()
    )
    stats = df.groupBy(*DIGEST_COLUMNS).agg(
        approx_count_distinct(xxhash64(*map(col, cell_exprs))).alias("n_points"),
        approx_count_distinct(xxhash64(*cell_exprs.values())).alias("n_cells"),
        count_if(is_out_of_range).alias("n_off"),
    )
    return stats.filter(
        f"n_points >= {MIN_ROWS_PER_CELL} * n_cells AND n_off = 0"
    ).select(*DIGEST_COLUMNS)

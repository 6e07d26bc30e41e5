"""An output-sensitive join for row pairs with equal keys and at least one measure outside the tolerance.

The values that are out of tolerance for a row lie at the two ends of the other side's sorted values. For a hot key,
these sorted values are split into bands that double in size from each end inwards, and a row is joined only to bands
with a bound outside its tolerance. Even the innermost such band has no more rows than the row joins to further out,
so the cost is proportional to the number of pairs returned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    when,
)

from tieout.functions.columns import any_of, col, quote_all, get_column_type
from tieout.functions.tolerance import Tolerance, within_tolerance
from tieout.plans.lookup import Lookup
from tieout.plans.running import group_total, running_totals, running_total
from tieout.plans.scratch import materialize, union_all
from tieout.plans.sides import (
    SIDES,
    pair_columns,
    on_side,
    union_sides,
    suffixed,
    with_common_types,
)
from tieout.plans.tiled_join import join_sides, split_by_hot_keys, tiled_join

BAND_COLUMNS = ("__measure", "__band")


def join_outside_tolerance(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Return the row pairs with equal `keys` where any measure is non-null on both sides and outside the tolerance.

    Columns are suffixed by side. Both tables are read more than once.
    """
    expected, actual = with_common_types(expected, actual, [*keys, *measures])
    is_mismatch = {
        name: ~within_tolerance(
            *pair_columns(name), get_column_type(expected, name), tolerance
        )
        for name in measures
    }
    regular_dfs, hot_dfs = split_by_hot_keys(expected, actual, keys)
    regular_pairs = join_sides(*regular_dfs, keys, "inner").filter(
        any_of(is_mismatch.values())
    )
    mismatched_measures = (
        _find_mismatched_measures(*hot_dfs, keys, measures, tolerance)
        if hot_dfs and measures
        else []
    )
    if not mismatched_measures:
        return regular_pairs

    hot_dfs = [materialize(df) for df in hot_dfs]
    banded = (
        _assign_bands(*hot_dfs, keys, name, tolerance) for name in mismatched_measures
    )
    # To avoid duplicates, keep a pair that mismatches on several measures only for the first of them.
    first_mismatch = coalesce(
        *(when(is_mismatch[name], name) for name in mismatched_measures)
    )
    hot_pairs = tiled_join(
        *map(union_all, zip(*banded)),
        [*keys, *BAND_COLUMNS],
        keep=first_mismatch == F.col("__measure_expected")
    )
    return regular_pairs.unionByName(
        hot_pairs.drop(
            *(name for side in SIDES for name in suffixed(BAND_COLUMNS, side))
        )
    )


def _find_mismatched_measures(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance,
) -> list[str]:
    """Return the measures with any pair outside the tolerance, using each key's min and max (NaN sorts highest)."""

    def has_mismatch(name: str) -> Column:
        expected_value, actual_value = (
            when(on_side(side), col(name)) for side in SIDES
        )
        extremes = (F.min(expected_value), F.max(actual_value)), (
            F.max(expected_value),
            F.min(actual_value),
        )
        return any_of(
            ~within_tolerance(*pair, get_column_type(expected, name), tolerance)
            for pair in extremes
        )

    grouped = union_sides(
        expected, actual, list(dict.fromkeys([*keys, *measures]))
    ).groupBy(*quote_all(keys))
    key_flags = grouped.agg(array(*map(has_mismatch, measures)).alias("__off"))
    measure_flags = key_flags.agg(
        *(bool_or(F.col("__off")[index]) for index in range(len(measures)))
    ).first()
    return [name for name, is_mismatch in zip(measures, measure_flags) if is_mismatch]


def _assign_bands(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measure: str,
    tolerance: Tolerance,
) -> tuple[DataFrame, DataFrame]:
    """Assign each expected row to every band with a mismatch on `measure`, and each actual row to its own band."""
    value = col(measure)
    data_type = get_column_type(actual, measure)
    actual_values = actual.filter(value.isNotNull()).withColumn("__value", value)
    ranked = running_totals(actual_values, keys, ["__value"], {"__n": count("*")})
    rank_asc = running_total("__n")
    rank_desc = group_total("__n") - running_total("__n") + F.col("__n")
    band_id = 2 * floor(log2(least(rank_asc, rank_desc))) + (rank_desc < rank_asc).cast(
        "int"
    )
    band_bounds = ranked.groupBy(*quote_all(keys), band_id.alias("__band")).agg(
        expr(
            "struct(__band AS number, min(__value) AS low, max(__value) AS high) AS __ends"
        )
    )
    # The collected list stays small: a key with n rows has at most 2 * (floor(log2(n)) + 1) bands.
    band_lookup = Lookup(
        band_bounds.groupBy(*quote_all(keys)).agg(
            collect_list("__ends").alias("__bands")
        ),
        keys,
    )

    def explode_bands(df: DataFrame, selected_bands: Column) -> DataFrame:
        exploded = band_lookup.join(df, "inner").withColumn(
            "__band", explode(selected_bands["number"])
        )
        return exploded.withColumn("__measure", lit(measure)).drop("__bands")

    def contains_mismatch(band: Column) -> Column:
        return any_of(
            ~within_tolerance(value, band[bound], data_type, tolerance)
            for bound in ("low", "high")
        )

    return (
        explode_bands(expected, F.filter("__bands", contains_mismatch)),
        explode_bands(
            actual, F.filter("__bands", lambda band: value.between(band.low, band.high))
        ),
    )

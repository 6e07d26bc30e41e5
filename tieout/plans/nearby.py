"""Joins on equal keys and measures within tolerance, without a per-key cross join.

Candidate pairs come from an equi-join on grid cells. This spreads a hot key across its cells, so the cost scales with
the number of nearby pairs rather than quadratically with the key's row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from tieout.functions.columns import (
    all_of,
    col,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.neighbours import fine_cell, grid_cell, candidate_cells
from tieout.functions.tolerance import Tolerance, values_match, requires_exact_match
from tieout.plans.lookup import lookup_join
from tieout.plans.scratch import materialize_and_measure
from tieout.plans.sides import ACTUAL, SIDES, pair_columns, suffixed, with_common_types
from tieout.plans.tiled_join import tiled_join

# Each inexact measure multiplies a row's candidate cells. Measures beyond this limit are checked only by the filter.
MAX_INEXACT_AXES = 3


def join_within_tolerance(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance,
    condition: Column,
) -> DataFrame:
    """Run an inner `tiled_join` on `condition`, which must imply that all measures are equal or within tolerance."""
    expected, actual, cells = assign_grid_cells(
        expected, actual, dict.fromkeys(measures, tolerance)
    )
    pairs = tiled_join(expected, actual, [*keys, *cells], keep=condition)
    return pairs.drop(*(name for side in SIDES for name in suffixed(cells, side)))


def anti_join_within_tolerance(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Return the distinct actual rows that no expected row with the same key matches within tolerance on all measures.

    The expected rows in each cell are aggregated into bounding boxes no wider than the tolerance, so even a dense
    cell has few boxes. The bounds almost always determine whether a box contains a match. Only rows that overlap just
    a corner of a box are compared with its rows, using a tiled join. `expected` should be cheap to recompute.
    """
    columns = actual.columns
    expected_values = expected.select(*quote_all([*keys, *measures]))
    points, probe_df, cells = assign_grid_cells(
        expected_values, actual, dict.fromkeys(measures, tolerance)
    )
    fine_cells = (
        fine_cell(col(name), get_column_type(points, name), tolerance)
        for name in cells.values()
    )
    points = points.withColumn("__box", xxhash64(lit(0), *cells, *fine_cells))

    # Wrap values in a struct so that min and max treat null as the smallest value instead of ignoring it.
    values = [make_struct(value=col(name)) for name in measures]
    bounds = {
        f"ends_{index}": array(F.min(value), F.max(value))
        for index, value in enumerate(values)
    }
    boxes = points.groupBy(*quote_all(keys), *cells, "__box").agg(
        make_struct(id=F.col("__box"), **bounds).alias("__extent")
    )
    boxes_by_cell = boxes.groupBy(*quote_all(keys), *cells).agg(
        collect_list("__extent").alias("__boxes")
    )

    def classify_box(box: Column) -> Column:
        """Return the box's `id` and `is_sure`, or null if it cannot contain a match.

        A match is guaranteed if at most one of the box's bounds is outside the row's tolerance.
        """
        n_mismatches, overlaps = lit(0), []
        for name, value, field in zip(measures, values, bounds):
            matches_low, matches_high = (
                values_match(
                    col(name),
                    box[field][bound].value,
                    get_column_type(points, name),
                    tolerance,
                )
                for bound in (0, 1)
            )
            n_mismatches += (~matches_low).cast("int") + (~matches_high).cast("int")
            overlaps.append(
                matches_low | matches_high | value.between(box[field][0], box[field][1])
            )
        return when(all_of(overlaps), make_struct(id=box.id, is_sure=n_mismatches <= 1))

    candidate_boxes = F.filter(
        transform("__boxes", classify_box), lambda box: box.isNotNull()
    )
    joined = lookup_join(probe_df, boxes_by_cell, [*keys, *cells], "left").withColumn(
        "__reached", candidate_boxes
    )
    match_status = joined.groupBy(*quote_all(columns)).agg(
        expr("bool_or(array_contains(__reached.is_sure, true)) AS __confirmed"),
        expr("flatten(collect_set(__reached.id)) AS __corners"),
    )
    unconfirmed, metrics = materialize_and_measure(
        match_status.filter("__confirmed IS NOT TRUE"),
        n_corners=F.sum(size("__corners")),
    )
    unmatched = unconfirmed.select(*quote_all(columns))
    if not metrics["n_corners"]:
        return unmatched
    within_tolerance = all_of(
        values_match(*pair_columns(name), get_column_type(points, name), tolerance)
        for name in measures
    )
    corner_candidates = unconfirmed.select(
        *quote_all(columns), explode("__corners").alias("__box")
    )
    confirmed = tiled_join(
        points, corner_candidates, [*keys, "__box"], keep=within_tolerance
    )
    return unmatched.subtract(
        confirmed.select(*quote_all(suffixed(columns, ACTUAL))).distinct()
    )


def assign_grid_cells(
    build_df: DataFrame, probe_df: DataFrame, tolerances: Mapping[str, Tolerance]
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Assign each `build_df` row to its grid cell, and explode each `probe_df` row to all cells that may hold a match.

    Returns both DataFrames and a mapping from cell column name to measure name.
    """
    build_df, probe_df = with_common_types(build_df, probe_df, list(tolerances))
    exact_axes = [
        name
        for name, tolerance in tolerances.items()
        if requires_exact_match(get_column_type(build_df, name), tolerance)
    ]
    axes = (
        exact_axes
        + [name for name in tolerances if name not in exact_axes][:MAX_INEXACT_AXES]
    )
    cells = {f"__cell_{index}": name for index, name in enumerate(axes)}
    for cell, name in cells.items():
        cell_args = col(name), get_column_type(build_df, name), tolerances[name]
        build_df = build_df.withColumn(cell, grid_cell(*cell_args))
        probe_df = probe_df.withColumn(cell, explode(candidate_cells(*cell_args)))
    return build_df, probe_df, cells

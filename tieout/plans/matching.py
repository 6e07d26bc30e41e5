"""Compute the size of a maximum bipartite matching of rows within tolerance, for groups of any size.

Identical rows are aggregated into one point, with a supply (expected row count) and a capacity (actual row count).
Regular groups are matched whole, many per task. Hot groups are split into blocks of neighbouring points. Boundary
points are replicated to every block with candidate matches, and unmatched supply moves to the block nearest to spare
capacity until none is reachable. This is the exact push-relabel algorithm for matroid union (Frank and Miklós, 2012).
"""

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    lead,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tieout.functions.columns import all_of, any_of, col, quote_all, get_column_type
from tieout.functions.digest import DIGEST_COLUMNS
from tieout.functions.neighbours import tolerance_interval
from tieout.functions.tolerance import Tolerance, values_match, is_finite
from tieout.plans.block_matching import SENTINEL_RANK, match_block
from tieout.plans.hot_groups import HotGroups, find_hot_groups
from tieout.plans.nearby import assign_grid_cells
from tieout.plans.scratch import materialize, materialize_and_measure, union_all
from tieout.plans.sides import EXPECTED, pair_columns, side_counts, suffixed
from tieout.plans.tiled_join import tiled_join
from tieout.settings import SLICE_ROWS, get_setting, get_shuffle_partitions


def maximum_matching(df: DataFrame, tolerances: Mapping[str, Tolerance]) -> DataFrame:
    """Return the maximum number of pairs (`n_paired`) per `DIGEST_COLUMNS` group.

    `df` is the union of both sides. Two rows can be paired if every measure is equal or within its tolerance.
    """
    axes = {
        f"axis_{index}": tolerance
        for index, tolerance in enumerate(tolerances.values())
    }
    counts = df.groupBy(*DIGEST_COLUMNS, *quote_all(tolerances)).agg(
        *side_counts("__n")
    )
    points, metrics = materialize_and_measure(
        counts.toDF(*DIGEST_COLUMNS, *axes, "supply", "capacity"), n=F.count("*")
    )

    build_df, probe_df, cells = assign_grid_cells(points, points, axes)
    hot = find_hot_groups(build_df, DIGEST_COLUMNS, [*cells, *axes])
    n_blocks = max(
        1, math.ceil(metrics["n"] / get_setting(df.sparkSession, SLICE_ROWS))
    )
    regular_points = (points.filter(~hot.is_hot) if hot else points).withColumns(
        {
            "block": pmod(DIGEST_COLUMNS[0], lit(n_blocks)),
            "is_shared": lit(False),
            "exit_distance": lit(SENTINEL_RANK),
        }
    )
    matched = _match_blocks(regular_points, axes).select(*DIGEST_COLUMNS, "matched")
    if hot:
        blocks = _replicate_boundary_points(build_df, probe_df, hot, axes, cells)
        matched = matched.union(_match_across_blocks(blocks, axes))
    return matched.groupBy(*DIGEST_COLUMNS).agg(F.sum("matched").alias("n_paired"))


def _match_blocks(points: DataFrame, axes: Mapping[str, Tolerance]) -> DataFrame:
    def build_interval(name: str) -> Column:
        value = col(name)
        data_type = get_column_type(points, name)
        bounds = array(*tolerance_interval(value, data_type, axes[name]))
        bounds = when(is_finite(value, data_type), bounds).otherwise(
            array(value, value, value)
        )
        return struct(
            bounds[0].alias("low"), bounds[1].alias("value"), bounds[2].alias("high")
        ).alias(name)

    boxes = points.withColumns(
        {"group": struct(*DIGEST_COLUMNS), "box": struct(*map(build_interval, axes))}
    )
    output_schema = StructType(
        [
            *boxes.schema,
            *StructType.fromDDL("matched bigint, distance int, is_open boolean"),
        ]
    )
    # Blocks are small in bytes, so set an explicit partition count to stop Spark from coalescing them into one task.
    partitioned = boxes.repartition(
        get_shuffle_partitions(points.sparkSession), "block"
    )
    return (
        partitioned.groupBy("block")
        .applyInArrow(match_block, output_schema)
        .drop("group", "box")
    )


def _replicate_boundary_points(
    build_df: DataFrame,
    probe_df: DataFrame,
    hot: HotGroups,
    axes: Mapping[str, Tolerance],
    cells: Sequence[str],
) -> DataFrame:
    """Assign each hot-group point to a block and replicate it to other blocks whose value range is within tolerance.

    Replicas have zero supply and capacity.
    """
    point_cols = [*DIGEST_COLUMNS, *axes]
    primary_points = build_df.filter(hot.is_hot).withColumn("block", hot.slice_no)
    extents = (array(F.min(axis), F.max(axis)).alias(axis) for axis in axes)
    block_extents = materialize(
        primary_points.filter("capacity > 0")
        .groupBy(*DIGEST_COLUMNS, *cells, "block")
        .agg(*extents)
    )

    def overlaps_extent(axis: str) -> Column:
        value, extent = pair_columns(axis)
        bound_matches = (
            values_match(
                value, extent[bound], get_column_type(build_df, axis), axes[axis]
            )
            for bound in (0, 1)
        )
        return any_of(
            [value.isNull(), value.between(extent[0], extent[1]), *bound_matches]
        )

    supply_points = probe_df.filter(hot.is_hot).filter("supply > 0")
    replicas = tiled_join(
        supply_points,
        block_extents,
        [*DIGEST_COLUMNS, *cells],
        keep=all_of(map(overlaps_extent, axes)),
    )
    return (
        primary_points.select(*point_cols, "block", "supply", "capacity")
        .union(
            replicas.selectExpr(
                *suffixed(point_cols, EXPECTED), "block_actual", "0", "0"
            )
        )
        .groupBy(*point_cols, "block")
        .agg(F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity"))
        .withColumn("is_shared", F.count("*").over(Window.partitionBy(*point_cols)) > 1)
        .withColumn(
            "exit_distance", when(F.col("is_shared"), 1).otherwise(SENTINEL_RANK)
        )
    )


def _match_across_blocks(points: DataFrame, axes: Mapping[str, Tolerance]) -> DataFrame:
    """Return each point's `matched` count, iterating until no unmatched supply can reach spare capacity in any block."""
    point_window = Window.partitionBy(*DIGEST_COLUMNS, *axes).orderBy(
        "distance", "block"
    )
    full_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_nearest = row_number().over(point_window) == 1
    second_nearest = lead("distance", 1, SENTINEL_RANK).over(point_window)
    nearest = F.min("distance").over(full_window)
    nearest_other = when(is_nearest, second_nearest).otherwise(nearest)
    unmatched = F.sum(expr("supply - matched")).over(full_window)
    push_relabel_updates = {
        "supply": F.col("matched") + when(is_nearest, unmatched).otherwise(0),
        "exit_distance": least(nearest_other + 1, lit(SENTINEL_RANK)),
    }
    finalized = []
    while True:
        points, metrics = materialize_and_measure(
            _match_blocks(points, axes).withColumns(push_relabel_updates),
            distances=collect_set("distance"),
            nearest_unmatched=expr(
                f"min(if(supply > matched, distance, {SENTINEL_RANK}))"
            ),
        )
        # Gap heuristic: distance to spare capacity drops by one per block, so points beyond a gap cannot reach any.
        gap = next(
            distance for distance in count() if distance not in metrics["distances"]
        )
        if metrics["nearest_unmatched"] > gap:
            return union_all([*finalized, points]).select(*DIGEST_COLUMNS, "matched")
        finalized.append(points.filter("NOT is_open"))
        relabeled_distance = when(
            F.col("exit_distance") > gap + 1, SENTINEL_RANK
        ).otherwise(F.col("exit_distance"))
        points = (
            points.filter("is_open")
            .withColumn("exit_distance", relabeled_distance)
            .drop("matched", "distance", "is_open")
        )

"""Cluster changed rows into incidents so they can be investigated together instead of row by row.

Clustering is divisive, with a data-driven number of clusters. It starts with one cluster per set of mismatched
columns. A cluster is split at statistically significant gaps in mismatch magnitude or time, and wherever the
mismatches shift to a disjoint set of locations.
"""

from collections.abc import Sequence
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    mode,
    row_number,
    unix_date,
    xxhash64,
)

from tieout.functions.columns import col, other_columns, quote_all
from tieout.functions.times import truncate_to_day
from tieout.learning.features import severities
from tieout.operators.cells import mismatch_pattern
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.running import running_totals, running_total
from tieout.plans.scratch import materialize
from tieout.plans.sides import changed_pairs

# Number of magnitude bins on the severity scale, roughly four per power of ten.
SIZE_STEPS = 64
# Minimum gap, in bins or days, required to split a cluster. A weekend is too short to cause a split.
MIN_GAP = {"__size": 2, "__day": 4}
# Acceptable false positive rate for splitting a uniformly distributed cluster.
SIGNIFICANCE = 0.001
# A run of days forms its own cluster if its row count exceeds its location count by at least this much.
MIN_RECURRENCES = 4
CELL_COLUMNS = ["pattern", "__size", "__day", "__place"]


def cluster_mismatches(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    location_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return each changed pair with its `cluster_id`, numbered from 1 in descending order of cluster size.

    Pairs share a cluster if the same columns (`pattern`) differ by a similar amount (`severity`, 0 to 1) at around the
    same time, possibly across several locations. Location and time values come from the expected row.
    """
    columns = other_columns(expected, keys)
    pairs = changed_pairs(expected, actual, keys)
    mismatches_df = pairs.select(
        *quote_all(keys),
        *(
            col(f"{name}_expected").alias(name)
            for name in [*location_columns, time_column]
        ),
        mismatch_pattern(columns).alias("pattern"),
        array(*severities(pairs, columns).values()).alias("__sizes"),
    )
    feature_exprs = {
        "severity": array_max("__sizes"),
        "__size": expr(
            f"floor(aggregate(__sizes, 0D, (sum, size) -> sum + size) * {SIZE_STEPS} + 0.5)"
        ),
        "__day": unix_date(truncate_to_day(col(time_column))),
        "__place": xxhash64(
            lit(0),
            *(
                part
                for name in location_columns
                for part in (col(name).isNull(), col(name))
            ),
        ),
    }
    features_df = materialize(mismatches_df.withColumns(feature_exprs).drop("__sizes"))
    cells = _split_clusters(
        features_df.groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("n"))
        .withColumn("cluster", F.col("pattern"))
    )

    cluster_sizes = materialize(
        cells.groupBy("cluster").agg((-F.sum("n")).alias("order"))
    )
    ranked_df = running_totals(
        cluster_sizes, [], ["order", "cluster"], {"rank": count("*")}
    )
    cluster_ids = ranked_df.select(
        "cluster", running_total("rank").cast("int").alias("cluster_id")
    )
    labeled_cells = lookup_join(cells, cluster_ids, ["cluster"], "inner")
    clustered_df = lookup_join(
        features_df,
        labeled_cells.select(*CELL_COLUMNS, "cluster_id"),
        CELL_COLUMNS,
        "inner",
    )
    return clustered_df.select(
        *quote_all(keys),
        "cluster_id",
        "pattern",
        "severity",
        *quote_all([*location_columns, time_column]),
    )


def _split_clusters(cells: DataFrame) -> DataFrame:
    """Cycle through the split strategies until none finds a split. Windows run over bins or days, never raw rows."""
    strategies = [
        partial(_find_gap_splits, "__size"),
        partial(_find_gap_splits, "__day"),
        _find_location_splits,
    ]
    cells, n_unchanged_passes = materialize(cells), 0
    for find_splits in cycle(strategies):
        axis, split_points = find_splits(cells)
        splits = Lookup(
            split_points.groupBy("cluster").agg(collect_list("start").alias("starts")),
            ["cluster"],
        )
        n_unchanged_passes = n_unchanged_passes + 1 if splits.is_empty else 0
        if n_unchanged_passes == len(strategies):
            return cells
        if not splits.is_empty:
            subcluster = expr(
                f"concat_ws('/', cluster, array_size(filter(starts, start -> start <= {axis})))"
            )
            cells = materialize(
                splits.join(cells, "left")
                .withColumn("cluster", subcluster)
                .drop("starts")
            )


def _find_gap_splits(axis: str, cells: DataFrame) -> tuple[str, DataFrame]:
    """Find significant gaps along `axis`. For n uniform rows, P(gap >= fraction s of the span) <= n (1 - s)^(n - 2)."""
    cluster_window = Window.partitionBy("cluster")
    bin_counts = (
        cells.dropna(subset=[axis])
        .groupBy("cluster", F.col(axis).alias("start"))
        .agg(F.sum("n").alias("n"))
    )
    gap = F.col("start") - lag("start").over(cluster_window.orderBy("start"))
    span = F.max("start").over(cluster_window) - F.min("start").over(cluster_window) + 1
    n = F.sum("n").over(cluster_window)
    is_split = (gap >= MIN_GAP[axis]) & (
        n * F.pow(1 - (gap - 1) / span, n - 2) < SIGNIFICANCE
    )
    return axis, bin_counts.withColumn("is_cut", is_split).filter("is_cut")


def _find_location_splits(cells: DataFrame) -> tuple[str, DataFrame]:
    """Find split points between runs of days, formed by merging the overlapping mismatch date ranges of locations."""
    by_location = cells.dropna(subset=["__day"]).groupBy("cluster", "__place")
    intervals = (
        by_location.agg(
            F.min("__day").alias("start"),
            F.max("__day").alias("end"),
            (F.sum("n") - 1).alias("repeats"),
        )
        .groupBy("cluster", "start")
        .agg(F.max("end").alias("end"), F.sum("repeats").alias("repeats"))
    )
    cluster_window = Window.partitionBy("cluster").orderBy("start")
    is_run_start = F.col("start") > F.max("end").over(
        cluster_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = intervals.withColumn("begins_run", is_run_start).withColumn(
        "run", count_if("begins_run").over(cluster_window)
    )
    run_totals = runs.groupBy("cluster", "run").agg(
        F.min("start").alias("start"), F.sum("repeats").alias("repeats")
    )
    eligible_runs = run_totals.filter(F.col("repeats") >= MIN_RECURRENCES)
    return "__day", eligible_runs.withColumn(
        "number", row_number().over(cluster_window)
    ).filter("number > 1")


def summarize_incidents(
    clustered_df: DataFrame, key: str, location_columns: Sequence[str], time_column: str
) -> DataFrame:
    """Summarize each `cluster_mismatches` cluster: size, most common pattern and locations, time range, example key."""
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("n_rows"),
        *(
            mode(col(name), deterministic=True).alias(f"usual_{name}")
            for name in ["pattern", *location_columns]
        ),
        avg("severity").alias("mean_severity"),
        F.min(col(time_column)).alias(f"first_{time_column}"),
        F.max(col(time_column)).alias(f"last_{time_column}"),
        F.min(col(key)).alias(f"example_{key}"),
    )

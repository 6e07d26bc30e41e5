"""Running totals over groups of any size, used by all rank, exact quantile and sweep operations in the library."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tieout.functions.columns import ascending, quote_all
from tieout.plans.hot_groups import GROUP, HotGroups, find_hot_groups, group_hash
from tieout.plans.lookup import join_on_keys

SLICE = "__slice"


def running_total(name: str) -> Column:
    """Return the `running_totals` output column with the sum of `name` up to and including the current row."""
    return col(f"{name}_so_far")


def group_total(name: str) -> Column:
    """Return the `running_totals` output column with the sum of `name` over the row's whole group."""
    return col(f"{name}_in_group")


def contains_percentile(count_col: str, percentile: int) -> Column:
    """Return whether this row contains its group's nearest-rank `percentile`. `count_col` holds the row's frequency."""
    target = group_total(count_col) * percentile
    return ((running_total(count_col) - col(count_col)) * 100 < target) & (
        running_total(count_col) * 100 >= target
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Group by `keys` and `order_by`, returning each of `aggregates` with its `running_total` and `group_total`.

    Aggregates must not be null. `df` is sampled for hot groups, so it should be cheap to recompute.
    """
    hot = find_hot_groups(df, keys, order_by)
    if hot:
        return sliced_running_totals(df, keys, order_by, aggregates, hot)
    partitioned = df.withColumn(GROUP, group_hash(keys)).repartition(GROUP)
    aggregated = _aggregate(partitioned, [GROUP, *keys, *order_by], aggregates)
    return _add_cumulative_sums(
        aggregated, [GROUP, *keys], order_by, list(aggregates)
    ).drop(GROUP)


def sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotGroups,
) -> DataFrame:
    """Compute `running_totals` given known hot groups: sum within each slice, then add the preceding slices' totals."""
    names = list(aggregates)
    aggregated = _aggregate(df, [*keys, *order_by], aggregates).withColumn(
        SLICE, hot.slice_no
    )

    # One row per slice of a hot group, so the broadcast size is bounded by the number of slice boundaries.
    slice_totals = _aggregate(
        aggregated.filter(hot.is_hot),
        [*keys, SLICE],
        {name: F.sum(name) for name in names},
    )
    offsets = _add_cumulative_sums(
        slice_totals.withColumn(GROUP, group_hash(keys)), [GROUP, *keys], [SLICE], names
    ).select(
        *quote_all([*keys, SLICE]),
        *(
            (running_total(name) - col(name)).alias(f"__before_{name}")
            for name in names
        ),
        *(group_total(name).alias(f"__whole_{name}") for name in names),
    )

    local_totals = _add_cumulative_sums(aggregated, [*keys, SLICE], order_by, names)
    adjusted_totals = {}
    for name in names:
        adjusted_totals[f"{name}_so_far"] = running_total(name) + coalesce(
            f"__before_{name}", lit(0)
        )
        adjusted_totals[f"{name}_in_group"] = coalesce(
            f"__whole_{name}", group_total(name)
        )
    joined = join_on_keys(local_totals, broadcast(offsets), [*keys, SLICE], "left")
    return (
        joined.withColumns(adjusted_totals)
        .select(*quote_all(local_totals.columns))
        .drop(SLICE)
    )


def _aggregate(
    df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*quote_all(group_by)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _add_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*quote_all(keys)).orderBy(*ascending(order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in names:
        sums[f"{name}_so_far"] = F.sum(name).over(running_window)
        sums[f"{name}_in_group"] = F.sum(name).over(full_window)
    return df.withColumns(sums)

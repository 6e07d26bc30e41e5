"""Pair the rows of two DataFrames one-to-one by rank within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, row_number

from tieout.functions.columns import ascending, explode_structs, quote_all, make_struct
from tieout.plans.hot_groups import GROUP, HotGroups, find_hot_groups, group_hash
from tieout.plans.repeat import expand_ranges
from tieout.plans.running import sliced_running_totals, running_total
from tieout.plans.sides import (
    EXPECTED,
    IS_EXPECTED,
    SIDES,
    on_side,
    union_sides,
    pivot_sides,
)

RANK = "__rank"


def has_side(side: str) -> Column:
    """Return the `pair_by_rank` output column indicating whether `side` has a row for this key and rank."""
    return col(f"__has_{side}")


def pair_by_rank(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per key and `RANK`, with `has_side` flags and both sides' values of the `order_by` columns.

    Each side is ranked by `order_by`, starting at 1. Tied rows are identical, so the result is deterministic.
    Regular keys are ranked and paired in a single shuffle; only hot keys use the more expensive sliced ranking.
    Pass `n_rows`, the combined row count of both inputs, to skip counting them.
    """
    df = union_sides(expected, actual, [*keys, *order_by])
    hot = find_hot_groups(df, keys, order_by, n_rows)
    if not hot:
        return _pivot_sides(_rank_with_window(df, keys, order_by), keys, order_by)
    regular_pairs = _pivot_sides(
        _rank_with_window(df.filter(~hot.is_hot), keys, order_by), keys, order_by
    )
    return regular_pairs.unionByName(
        _pivot_sides(
            _rank_in_slices(df.filter(hot.is_hot), keys, order_by, hot), keys, order_by
        )
    )


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    side_window = Window.partitionBy(GROUP, *quote_all(keys), IS_EXPECTED).orderBy(
        *ascending(order_by or [GROUP])
    )
    partitioned = df.withColumn(GROUP, group_hash(keys)).repartition(GROUP)
    return partitioned.withColumn(RANK, row_number().over(side_window).cast("bigint"))


def _rank_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotGroups
) -> DataFrame:
    """Rank hot groups by counting each distinct row's duplicates and deriving their ranks from the running count."""
    counts = {f"__n_{side}": count_if(on_side(side)) for side in SIDES}
    rank_ranges = explode_structs(
        make_struct(
            **{IS_EXPECTED: side == EXPECTED},
            __first=running_total(f"__n_{side}") - col(f"__n_{side}") + 1,
            __last=running_total(f"__n_{side}"),
        )
        for side in SIDES
    )
    ranked = sliced_running_totals(df, keys, order_by, counts, hot).select(
        *quote_all([*keys, *order_by]), rank_ranges
    )
    return expand_ranges(
        ranked.filter("__first <= __last"), keys, "__first", "__last", RANK
    )


def _pivot_sides(
    ranked: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key and rank. `ranked` is already partitioned by `GROUP`, so no shuffle is needed."""
    presence_flags = (bool_or(on_side(side)).alias(f"__has_{side}") for side in SIDES)
    return pivot_sides(ranked, [GROUP, *keys, RANK], order_by, *presence_flags).drop(
        GROUP
    )

"""Greedy allocation of interchangeable members to competing options by priority, using each member at most once.

Allocation runs in distributed passes, each filling the options that rank first in all of their pools. If options
compete only within known components, non-skewed components are filled sequentially in one pass, with the same result.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit

from tieout.plans.hot_groups import find_hot_groups
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.repeat import expand_ranges
from tieout.plans.running import running_totals, running_total
from tieout.plans.scratch import materialize, union_all

# The `winner` option is allocated a pool's members ranked `first` to `last`, with `each` members per instance.
ALLOCATION_SCHEMA = "pool string, winner string, each long, first long, last long"
ALLOCATIONS_PER_BATCH = 10_000


def allocate(members: DataFrame, options: DataFrame) -> DataFrame:
    """Return each allocated `member` with its `option` and the 1-based `instance` of that option.

    `members` has one row per `pool` and `member`. `options` has one row per `option` and `pool`, where `needs` is the
    number of members required per instance. Options are filled in ascending order, each as many times as its pools
    allow, using the smallest members first. Both tables are read more than once.
    """
    return _assign_members(
        members, _allocate_in_passes(_with_pool_size(options, members))
    )


def allocate_by_component(members: DataFrame, options: DataFrame) -> DataFrame:
    """Like `allocate`, but for options grouped into components by the `circle` column.

    Components must not share a pool, and `pool` and `option` must be strings.
    """
    demands = _with_pool_size(options, members)
    hot_groups = find_hot_groups(options, ["circle"])
    if not hot_groups:
        return _assign_members(members, _allocate_sequentially(demands))
    return _assign_members(
        members,
        _allocate_sequentially(demands.filter(~hot_groups.is_hot)).union(
            _allocate_in_passes(demands.filter(hot_groups.is_hot))
        ),
    )


def _with_pool_size(options: DataFrame, members: DataFrame) -> DataFrame:
    pool_sizes = members.groupBy("pool").agg(count("*").alias("stock"))
    return lookup_join(options, pool_sizes, ["pool"], "left").fillna({"stock": 0})


def _assign_members(members: DataFrame, allocations: DataFrame) -> DataFrame:
    slots = expand_ranges(
        allocations.withColumn("start", col("first")), ["pool"], "first", "last", "rank"
    )
    ranked = running_totals(
        members, ["pool"], ["member"], {"n": count("*")}
    ).withColumn("rank", running_total("n"))
    assigned = slots.join(ranked, ["pool", "rank"])
    return assigned.selectExpr(
        "member", "winner AS option", "(rank - start) div each + 1 AS instance"
    )


def _allocate_sequentially(options: DataFrame) -> DataFrame:
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        demands = (demand for batch in batches for demand in batch.to_pylist())
        allocations = (
            allocation
            for _, component in groupby(demands, itemgetter("circle"))
            for allocation in _allocate_component(component)
        )
        while chunk := list(islice(allocations, ALLOCATIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return (
        options.repartition("circle")
        .sortWithinPartitions("circle", "option")
        .mapInArrow(allocate_partition, ALLOCATION_SCHEMA)
    )


def _allocate_component(demands: Iterable[dict]) -> Iterator[dict]:
    used = Counter()
    for option, option_demands in groupby(demands, itemgetter("option")):
        pools = [
            (demand["pool"], demand["needs"], demand["stock"])
            for demand in option_demands
        ]
        if n_instances := min(
            (pool_size - used[pool]) // n_required
            for pool, n_required, pool_size in pools
        ):
            for pool, n_required, _ in pools:
                first_rank = used[pool] + 1
                used[pool] += n_instances * n_required
                yield {
                    "pool": pool,
                    "winner": option,
                    "each": n_required,
                    "first": first_rank,
                    "last": used[pool],
                }


def _allocate_in_passes(options: DataFrame) -> DataFrame:
    allocation_exprs = (
        "pool",
        "option AS winner",
        "needs AS each",
        "used + 1 AS first",
        "used + times * needs AS last",
    )
    option_window = Window.partitionBy("option")
    options = options.withColumn("used", lit(0))
    allocations = []
    while True:
        n_instances = F.min(expr("(stock - used) div needs")).over(option_window)
        options = materialize(
            options.withColumn("times", n_instances).filter("times > 0")
        )
        top_options = Lookup(
            options.groupBy("pool").agg(F.min("option").alias("leader")), ["pool"]
        )
        if top_options.is_empty:
            return union_all(allocations or [options.selectExpr(*allocation_exprs)])
        is_selected = bool_and(expr("option = leader")).over(option_window)
        selected = Lookup(
            top_options.join(options, "inner")
            .withColumn("wins", is_selected)
            .filter("wins")
            .selectExpr(*allocation_exprs),
            ["pool"],
        )
        allocations.append(selected.table)
        options = selected.join(options, "left").selectExpr(
            "option", "pool", "needs", "stock", "nvl(last, used) AS used"
        )

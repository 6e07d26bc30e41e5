"""Detect hot groups (too large for one task) and split them into ordered slices.

Slice boundaries are sampled, but this affects only load balancing: any fixed boundaries give the same result.
They are embedded in the plan as a literal, so slice assignment is deterministic across stages and task retries.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tieout.functions.columns import (
    VARIABLE_WIDTH_TYPES,
    col,
    quote_all,
    get_column_type,
)
from tieout.settings import SLICE_ROWS, get_setting, get_shuffle_partitions

GROUP = "__group"

SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 17
MAX_BOUNDARY_TEXT_LENGTH = 256


@dataclass(frozen=True)
class HotGroups:
    """Expressions that identify and slice hot groups, based on the sampled DataFrame's key and order columns."""

    is_hot: Column
    """Whether the row belongs to an oversized group."""
    slice_no: Column
    """Slice index: non-decreasing in sort order within a group, and 0 for groups that are not hot."""


def group_hash(keys: Sequence[str]) -> Column:
    """Hash `keys` for cheap partitioning and sorting. Hashes can collide, so never use this to test key equality."""
    return expr(_hash_sql(keys))


def in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the row's `group_hash` is in `hashes`, which may contain thousands of values."""
    return expr(
        f"{_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in sorted(set(hashes)))})"
    )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *quote_all(keys)])})"


def max_slices(spark: SparkSession) -> int:
    """Return the number of slices sufficient to balance load across shuffle tasks."""
    return SLICES_PER_PARTITION * get_shuffle_partitions(spark)


def find_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> HotGroups | None:
    """Detect groups in `df` that are larger than one slice. Return None if there are none.

    Samples `df` and counts it unless `n_rows` is given, so `df` should be cheap to recompute. The sample size and
    the number of boundaries are bounded by the shuffle partition count, regardless of input size.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    # Without keys, the whole DataFrame is one group and is sliced regardless of size.
    min_slice_rows = get_setting(spark, SLICE_ROWS) if keys else 1
    slice_rows = max(min_slice_rows, math.ceil(n_rows / max_slices(spark)))
    if n_rows <= slice_rows:
        return None
    # Most tables have no hot groups. Checking the fixed-width keys first can confirm that without reading other columns.
    probe_keys = [
        key
        for key in keys
        if not isinstance(get_column_type(df, key), VARIABLE_WIDTH_TYPES)
    ] or keys
    if 0 < len(probe_keys) < len(keys) + len(order_by) - 1 and not _slice_hot_groups(
        df, probe_keys, (), slice_rows
    ):
        return None
    return _slice_hot_groups(df, keys, order_by, slice_rows)


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> HotGroups | None:
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sort_key = _sort_key(keys, order_by)
    text_cols = [
        name
        for name in order_by
        if isinstance(get_column_type(df, name), (StringType, BinaryType))
    ]
    # Boundaries need not be actual rows, so truncate long values before collecting them and embedding them in the plan.
    truncated = {
        name: substring(col(name), 1, MAX_BOUNDARY_TEXT_LENGTH)
        for name in text_cols
        if name not in keys
    }
    sample = (
        df.sample(stride / slice_rows, SAMPLE_SEED)
        .withColumns(truncated)
        .select(sort_key.alias("place"))
    )
    position = row_number().over(Window.partitionBy("place.group").orderBy("place"))
    boundaries = (
        sample.withColumn("position", position)
        .filter(F.col("position") % stride == 0)
        .select("place.group", to_json("place").alias("json"))
        .take(2 * max_slices(df.sparkSession))
    )
    if not boundaries:
        return None

    is_hot = in_groups(keys, (boundary.group for boundary in boundaries))
    boundaries_json = lit(
        "[" + ",".join(boundary.json for boundary in boundaries) + "]"
    )
    sorted_boundaries = sort_array(
        from_json(boundaries_json, ArrayType(sample.schema["place"].dataType))
    )
    return HotGroups(
        is_hot,
        when(
            is_hot,
            _count_boundaries_below(sorted_boundaries, len(boundaries), sort_key),
        ).otherwise(0),
    )


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by group hash, then by each `order_by` column with nulls last."""
    fields = [group_hash(keys).alias("group")]
    for index, name in enumerate(order_by):
        fields += [
            isnull(col(name)).alias(f"null_{index}"),
            col(name).alias(f"value_{index}"),
        ]
    return struct(*fields)


def _count_boundaries_below(
    sorted_boundaries: Column, n_boundaries: int, sort_key: Column
) -> Column:
    """Count the boundaries less than `sort_key` using binary search."""
    steps = lit([1 << bit for bit in reversed(range(n_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return when(
                get(sorted_boundaries, acc + step - 1) < target, acc + step
            ).otherwise(acc)

        return aggregate(steps, lit(0), advance)

    # The single-element array makes Spark evaluate `sort_key` once per row instead of once per step.
    return transform(array(sort_key), binary_search)[0]

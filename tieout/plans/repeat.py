"""Expand counts into rows, distributing large expansions across tasks to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from tieout.functions.columns import col, other_columns, quote
from tieout.plans.hot_groups import GROUP, group_hash
from tieout.settings import SLICE_ROWS, get_setting, get_shuffle_partitions

BLOCK = "__block"
COPY = "__copy"


def expand_ranges(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range from `start_col` to `end_col` into `output_col`. Requires start <= end.

    Ranges are split into blocks and exploded after the shuffle. The result is partitioned by `GROUP`, which is equal
    for rows with the same `keys` and `output_col`, so grouping by all three needs no further shuffle.
    """
    block_size = get_setting(df.sparkSession, SLICE_ROWS)
    start, end = quote(start_col), quote(end_col)
    blocks = expr(f"sequence({start} div {block_size}, {end} div {block_size})")
    block_values = expr(
        f"sequence(greatest({start}, {BLOCK} * {block_size}), least({end}, ({BLOCK} + 1) * {block_size} - 1))"
    )
    return (
        df.withColumn(BLOCK, explode(blocks))
        .withColumn(GROUP, group_hash([*keys, BLOCK]))
        # An explicit partition count stops Spark from coalescing partitions that are small now but large once exploded.
        .repartition(get_shuffle_partitions(df.sparkSession), GROUP)
        .withColumn(output_col, explode(block_values))
        .drop(BLOCK, start_col, end_col)
    )


def repeat_rows(
    df: DataFrame, count_col: str, max_count: int | None = None
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive.

    Pass `max_count`, if known, to skip the shuffle when all counts are small.
    """
    if max_count is not None and max_count <= get_setting(df.sparkSession, SLICE_ROWS):
        return df.withColumn(COPY, explode(sequence(lit(1), col(count_col)))).drop(
            COPY, count_col
        )
    ranges = df.withColumn("__first", lit(1))
    return expand_ranges(
        ranges, other_columns(df, [count_col]), "__first", count_col, COPY
    ).drop(COPY, GROUP)

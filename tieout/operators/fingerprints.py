"""Locate differences by comparing fingerprints of partitions or ID ranges, without shuffling the underlying rows."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    date_from_unix_date,
    lit,
    pmod,
    unix_date,
)

from tieout.functions.columns import (
    any_of,
    col,
    explode_structs,
    other_columns,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.digest import digests_match, fingerprint, with_digest
from tieout.functions.times import truncate_to_day
from tieout.plans.lookup import Lookup
from tieout.plans.sides import (
    pair_columns,
    differs,
    side_counts,
    side_sign,
    union_sides,
    union_sides_with_digest,
    split_sides,
    pivot_sides,
)

FINGERPRINT_COLUMNS = ("n", "fingerprint")
PARTITION = "__partition"
MAX_FILTER_GAPS = 63


def fingerprints(table: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Return the row count `n` and an order-independent `fingerprint`, grouped by the named expressions in `by`."""
    groups = with_digest(table, table.columns).groupBy(*by)
    return groups.agg(count("*").alias("n"), fingerprint().alias("fingerprint"))


def compare_fingerprints(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two `fingerprints` results, adding `is_equal`. A missing side has a zero count and a null fingerprint."""
    group_columns = other_columns(expected, FINGERPRINT_COLUMNS)
    return (
        pivot_sides(union_sides(expected, actual), group_columns, FINGERPRINT_COLUMNS)
        .select(
            *quote_all(group_columns), *pair_columns("n"), *pair_columns("fingerprint")
        )
        .fillna(0, ["n_expected", "n_actual"])
        .withColumn("is_equal", ~differs("fingerprint"))
    )


def differing_partitions(
    expected: DataFrame, actual: DataFrame, partition_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the partitions, such as days or hash buckets, in which they differ.

    When differences are confined to a few partitions, a check on the result still finds all of them, and avoids
    shuffling the matching partitions at the cost of one extra scan.
    """
    rows = union_sides(expected, actual).withColumn(PARTITION, partition_expr)
    return split_sides(
        _find_mismatched_partitions(rows, expected.columns)
        .join(rows, "semi")
        .drop(PARTITION)
    )


def differing_days(
    expected: DataFrame, actual: DataFrame, time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Filter like `differing_partitions`, by day, pushing range predicates on `time_column` down to the second scan."""
    rows = union_sides(expected, actual).withColumn(
        PARTITION, unix_date(truncate_to_day(col(time_column)))
    )
    mismatched_partitions = _find_mismatched_partitions(rows, expected.columns)

    def is_in_day_range(first_day: int, last_day: int) -> Column:
        start, end = (
            date_from_unix_date(lit(day)).cast(get_column_type(rows, time_column))
            for day in (first_day, last_day + 1)
        )
        return (col(time_column) >= start) & (col(time_column) < end)

    # Safe to collect: there is at most one row per calendar day.
    days = {row[PARTITION] for row in mismatched_partitions.table.collect()}
    day_filter = any_of(
        [
            *(
                is_in_day_range(*bounds)
                for bounds in _merge_days_into_ranges(days - {None})
            ),
            col(time_column).isNull() & lit(None in days),
        ]
    )
    return split_sides(
        mismatched_partitions.join(rows.filter(day_filter), "semi").drop(PARTITION)
    )


def _find_mismatched_partitions(rows: DataFrame, columns: Sequence[str]) -> Lookup:
    partition_results = (
        with_digest(rows, columns)
        .groupBy(PARTITION)
        .agg(digests_match(side_sign()).alias("is_equal"))
    )
    return Lookup(partition_results.filter("NOT is_equal"), [PARTITION])


def _merge_days_into_ranges(days: set[int]) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover all `days`, split at the widest gaps (at most `MAX_FILTER_GAPS`)."""
    gaps = nlargest(
        MAX_FILTER_GAPS, pairwise(sorted(days)), key=lambda gap: gap[1] - gap[0]
    )
    inner_bounds = [
        day
        for prev_day, next_day in gaps
        if next_day - prev_day > 1
        for day in (prev_day, next_day)
    ]
    bounds = sorted([min(days), *inner_bounds, max(days)]) if days else []
    return list(zip(bounds[::2], bounds[1::2]))


def differing_ranges(
    expected: DataFrame, actual: DataFrame, key: str, widths: Sequence[int]
) -> DataFrame:
    """Return `range_start`, `n_expected` and `n_actual` for the ID ranges whose rows differ, at each `width`.

    Rows are compared as multisets. The narrowest ranges are fingerprinted in one scan and the wider ones rolled up
    from them, so every width must be a multiple of the smallest.
    """
    min_width = min(widths)
    if min_width < 1 or any(width % min_width for width in widths):
        raise ValueError(
            f"Widths must be positive multiples of the smallest, got {list(widths)}"
        )

    def get_range_start(value: Column, width: int) -> Column:
        return value - pmod(value, lit(width))

    leaf_ranges = (
        union_sides_with_digest(expected, actual)
        .groupBy(get_range_start(col(key).cast("bigint"), min_width).alias("leaf"))
        .agg(*side_counts(), digests_match(side_sign()).alias("is_equal"))
    )
    ranges = explode_structs(
        make_struct(
            width=lit(width).cast("bigint"),
            range_start=get_range_start(F.col("leaf"), width),
        )
        for width in widths
    )
    return (
        leaf_ranges.select("*", ranges)
        .filter(f"width > {min_width} OR NOT is_equal")
        .groupBy("width", "range_start")
        .agg(
            F.sum("n_expected").alias("n_expected"),
            F.sum("n_actual").alias("n_actual"),
            bool_and("is_equal").alias("is_equal"),
        )
        .filter("NOT is_equal")
        .drop("is_equal")
    )

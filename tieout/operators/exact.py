"""Exact comparison of two tables as multisets of rows.

Row order is ignored, but duplicates count. Null equals only null, NaN equals NaN and 0.0 equals -0.0, including inside
structs and arrays. Columns are matched by position, as in SQL's EXCEPT.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tieout.functions.columns import (
    ascending,
    col,
    other_columns,
    quote_all,
    require_distinct_names,
)
from tieout.functions.digest import DIGEST_COLUMNS
from tieout.plans.lookup import skew_join
from tieout.plans.repeat import repeat_rows
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    IS_EXPECTED,
    on_side,
    side_counts,
    side_sign,
    union_sides,
    union_sides_with_digest,
)

COUNT_DIFF = "__surplus"


def diff_row_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row whose counts differ, with `COUNT_DIFF`: its expected count minus its actual count.

    Computes both directions in one shuffle, whereas two EXCEPT ALL queries would need two.
    """
    grouped = union_sides(expected, actual).groupBy(*quote_all(expected.columns))
    return grouped.agg(F.sum(side_sign()).alias(COUNT_DIFF)).filter(
        f"{COUNT_DIFF} != 0"
    )


def exact_diff(
    expected: DataFrame,
    actual: DataFrame,
    side_column: str = "side",
    count_column: str = "n_rows",
) -> DataFrame:
    """Return each distinct row whose counts differ, with the side that has more and the absolute count difference."""
    require_distinct_names([*expected.columns, side_column, count_column])
    side = when(F.col(COUNT_DIFF) > 0, EXPECTED).otherwise(ACTUAL)
    return (
        diff_row_counts(expected, actual)
        .withColumns({side_column: side, count_column: F.abs(COUNT_DIFF)})
        .drop(COUNT_DIFF)
    )


def missing_rows(
    expected: DataFrame, actual: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return rows in expected but not in actual, like EXCEPT ALL, or like EXCEPT DISTINCT if `distinct` is set."""
    if distinct:
        grouped = union_sides(expected, actual).groupBy(*quote_all(expected.columns))
        return (
            grouped.agg(bool_and(IS_EXPECTED).alias(IS_EXPECTED))
            .filter(IS_EXPECTED)
            .drop(IS_EXPECTED)
        )
    return repeat_rows(
        diff_row_counts(expected, actual).filter(f"{COUNT_DIFF} > 0"), COUNT_DIFF
    )


def unexpected_rows(
    expected: DataFrame, actual: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return rows in actual but not in expected, like EXCEPT ALL, or like EXCEPT DISTINCT if `distinct` is set."""
    return missing_rows(actual, expected, distinct)


def flag_matched_rows(
    expected: DataFrame, actual: DataFrame, flag_column: str = "confirmed"
) -> DataFrame:
    """Return every row of actual, with `flag_column` indicating whether expected contains an equal row."""
    require_distinct_names([*expected.columns, flag_column])
    rows = union_sides_with_digest(expected, actual)
    expected_digests = (
        rows.filter(on_side(EXPECTED))
        .select(*DIGEST_COLUMNS)
        .distinct()
        .withColumn("__found", lit(True))
    )
    flagged = skew_join(
        rows.filter(on_side(ACTUAL)), expected_digests, DIGEST_COLUMNS, "left"
    )
    return flagged.select(
        *quote_all(expected.columns), isnotnull("__found").alias(flag_column)
    )


def mismatch_sample(
    expected: DataFrame, actual: DataFrame, n: int = 10, side_column: str = "side"
) -> DataFrame:
    """Return the first `n` unmatched rows per side, deterministically sorted by all columns, with a `sample_no`."""
    require_distinct_names([*expected.columns, "sample_no"])
    columns = quote_all(expected.columns)
    row_number = F.row_number().over(
        Window.partitionBy(col(side_column)).orderBy(*ascending(expected.columns))
    )

    def limit_per_side(rows: DataFrame) -> DataFrame:
        # Spark applies this limit in every task before the shuffle, so no partition receives an entire side.
        return rows.withColumn("sample_no", row_number).filter(F.col("sample_no") <= n)

    top_rows = limit_per_side(exact_diff(expected, actual, side_column, "__copies"))
    exploded_rows = top_rows.withColumn(
        "__copy", explode(sequence(lit(1), least("__copies", lit(n))))
    )
    return limit_per_side(exploded_rows).select(col(side_column), "sample_no", *columns)


def summarize_row_diff(
    expected: DataFrame, actual: DataFrame, by: Sequence[Column]
) -> DataFrame:
    """Return `n_expected`, `n_actual`, `n_missing` and `n_unexpected`, grouped by the named expressions in `by`."""
    rows = union_sides_with_digest(expected, actual).select(
        *by, *DIGEST_COLUMNS, IS_EXPECTED
    )
    group_columns = quote_all(other_columns(rows, [*DIGEST_COLUMNS, IS_EXPECTED]))
    return (
        rows.groupBy(*group_columns, *DIGEST_COLUMNS)
        .agg(*side_counts())
        .groupBy(*group_columns)
        .agg(
            expr("sum(n_expected) AS n_expected"),
            expr("sum(n_actual) AS n_actual"),
            expr("sum(greatest(n_expected - n_actual, 0)) AS n_missing"),
            expr("sum(greatest(n_actual - n_expected, 0)) AS n_unexpected"),
        )
    )

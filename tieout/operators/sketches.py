"""Low-cost screening checks for very large tables, using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    forall,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tieout.functions.columns import (
    col,
    explode_structs,
    other_columns,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.digest import DIGEST_COLUMNS, value_hash, with_digest
from tieout.functions.tolerance import difference, is_floating
from tieout.plans.lookup import lookup_join
from tieout.plans.running import contains_percentile, running_totals
from tieout.plans.scratch import materialize_and_measure
from tieout.plans.sides import (
    IS_EXPECTED,
    SIDES,
    pair_columns,
    on_side,
    union_sides,
    pivot_sides,
)
from tieout.settings import get_shuffle_partitions

# Sketches hold 2^14 entries, for a standard error below 1%.
SKETCH_LG_SIZE = 14
# A quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of decimal digits guaranteed to round-trip through a double.
DOUBLE_DIGITS = 15


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so it does not grow with the table.

    Each input partition produces one sketch per group, and a single task has to merge all of a group's sketches.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def approx_distinct_diff(
    expected: DataFrame, actual: DataFrame, suspect_percent: int = 10
) -> DataFrame:
    """Estimate both sides' distinct counts per column, flagging differences above `suspect_percent` as `suspect`."""
    combined_df = _limit_partitions(union_sides(expected, actual, expected.columns))

    def estimate_distinct_counts(name: str) -> Column:
        hashed = when(
            isnotnull(col(name)),
            value_hash(col(name), get_column_type(combined_df, name)),
        )
        sketches = {
            f"distinct_{side}": hll_sketch_agg(
                when(on_side(side), hashed), SKETCH_LG_SIZE
            )
            for side in SIDES
        }
        return make_struct(
            column_name=name,
            **{
                label: hll_sketch_estimate(sketch) for label, sketch in sketches.items()
            },
        )

    n_expected, n_actual = pair_columns("distinct")
    estimates_df = combined_df.agg(
        array(*map(estimate_distinct_counts, expected.columns)).alias("columns")
    ).select(inline("columns"))
    return estimates_df.withColumn(
        "suspect",
        F.abs(n_expected - n_actual) * 100
        > greatest(n_expected, n_actual) * suspect_percent,
    )


def approx_quantile_diff(
    expected: DataFrame,
    actual: DataFrame,
    by: Sequence[str],
    amount_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return both sides' approximate quantiles and the `gap` between them, per `by` group and `percentile`.

    Spark's sketch uses doubles. Groups whose estimates exceed double precision fall back to exact ranking,
    so a reported amount always occurs in the data.
    """
    combined_df = _limit_partitions(
        union_sides(expected, actual, [*by, amount_col])
    ).filter(col(amount_col).isNotNull())
    data_type = get_column_type(combined_df, amount_col)
    group_cols = [*by, IS_EXPECTED]
    approx_quantiles = percentile_approx(
        col(amount_col).cast("double"),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    precision_limit = 10.0 ** (DOUBLE_DIGITS - getattr(data_type, "scale", 0))
    fits_in_double = lit(is_floating(data_type)) | forall(
        "__amounts", lambda value: F.abs(value) < precision_limit
    )
    estimates_df, metrics = materialize_and_measure(
        combined_df.groupBy(*quote_all(group_cols)).agg(
            approx_quantiles.alias("__amounts")
        ),
        n_unsafe=count_if(~fits_in_double),
    )

    quantiles_df = estimates_df.filter(fits_in_double).withColumn(
        "__amounts", transform("__amounts", lambda x: x.cast(data_type))
    )
    if metrics["n_unsafe"]:
        fallback_df = lookup_join(
            combined_df,
            estimates_df.filter(~fits_in_double).drop("__amounts"),
            group_cols,
            "semi",
        )
        ranked_df = running_totals(
            fallback_df, group_cols, [amount_col], {"__n": count("*")}
        )
        exact_quantiles = array(
            *(
                F.max(when(contains_percentile("__n", p), col(amount_col)))
                for p in percentiles
            )
        )
        quantiles_df = quantiles_df.unionByName(
            ranked_df.groupBy(*quote_all(group_cols)).agg(
                exact_quantiles.alias("__amounts")
            )
        )

    unpivot_expr = explode_structs(
        make_struct(percentile=p, amount=F.col("__amounts")[index])
        for index, p in enumerate(percentiles)
    )
    pairs_df = pivot_sides(
        quantiles_df.select(*quote_all(group_cols), unpivot_expr),
        [*by, "percentile"],
        ["amount"],
    )
    return pairs_df.withColumn("gap", difference(*pair_columns("amount"), data_type))


def row_sketches(table: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Build a theta `sketch` of the distinct rows in each group defined by the named expressions in `by`."""
    grouped = with_digest(_limit_partitions(table), table.columns).groupBy(*by)
    return grouped.agg(
        theta_sketch_agg(DIGEST_COLUMNS[0], SKETCH_LG_SIZE).alias("sketch")
    )


def sketch_overlap(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of each group's distinct rows from two `row_sketches` results."""
    group_cols = other_columns(expected, ["sketch"])
    expected_sketch, actual_sketch = pair_columns("sketch")
    n_shared = theta_sketch_estimate(theta_intersection(expected_sketch, actual_sketch))
    n_only_expected = theta_sketch_estimate(
        theta_difference(expected_sketch, actual_sketch)
    )
    n_only_actual = theta_sketch_estimate(
        theta_difference(actual_sketch, expected_sketch)
    )
    # A union sketch would be downsampled again; summing the three parts ensures identical sets score exactly 1.
    overlap = zeroifnull(
        try_divide(n_shared, n_shared + n_only_expected + n_only_actual)
    )
    return pivot_sides(union_sides(expected, actual), group_cols, ["sketch"]).select(
        *quote_all(group_cols), overlap.alias("overlap")
    )


def frequent_values(
    table: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values (`key_value`, as strings) of `columns` found in at least `min_share` of rows, with `n_rows`.

    The first pass finds candidates in fixed memory and the second counts only those, so the full set of distinct
    values is never shuffled and the counts are exact.
    """
    strings_df = table.select(*(col(name).cast("string") for name in columns)).toDF(
        *(f"c{i}" for i in range(len(columns)))
    )
    # At most 2 / min_share candidates per column.
    candidates = (
        _limit_partitions(strings_df)
        .freqItems(strings_df.columns, min_share / 2)
        .first()
    )

    def build_candidate_struct(
        name: str, string_col: Column, candidate_values: list[str | None]
    ) -> Column:
        is_candidate = string_col.isNull() | string_col.isin(
            [value for value in candidate_values if value is not None]
        )
        return when(is_candidate, make_struct(column_name=name, key_value=string_col))

    return (
        strings_df.select(
            explode_structs(
                map(
                    build_candidate_struct,
                    columns,
                    map(F.col, strings_df.columns),
                    candidates,
                )
            )
        )
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= math.ceil(round(min_share * table.count(), 6)))
    )

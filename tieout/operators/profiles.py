"""Exact comparisons of column statistics and distributions, for tables that cannot be matched row by row."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, inline, lit, try_divide
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tieout.functions.columns import (
    any_of,
    col,
    first_matching_label,
    explode_structs,
    quote_all,
    make_struct,
    get_column_type,
)
from tieout.functions.times import truncate_to_week
from tieout.functions.tolerance import is_finite
from tieout.operators.exact import summarize_row_diff
from tieout.plans.running import group_total, running_totals, running_total
from tieout.plans.scratch import materialize_and_measure, small_table
from tieout.plans.sides import IS_EXPECTED, SIDES, on_side, side_counts, union_sides

# Maps each metric to its applicable types and a SQL aggregate over a column's distinct values and their row counts.
METRICS = {
    "nulls": (DataType, "sum({n}) FILTER (WHERE {value} IS NULL)"),
    "distinct": (DataType, "count({value}) FILTER (WHERE {n} > 0)"),
    "zeros": (NumericType, "sum({n}) FILTER (WHERE {value} = 0)"),
    "negatives": (NumericType, "sum({n}) FILTER (WHERE {value} < 0)"),
    "non_finite": (
        FloatType | DoubleType,
        "sum({n}) FILTER (WHERE abs({value}) >= double('Infinity'))",
    ),
    "empty": (StringType, "sum({n}) FILTER (WHERE octet_length({value}) = 0)"),
    "max_length": (StringType, "max(length({value})) FILTER (WHERE {n} > 0)"),
}


def _unpivot_by_type(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> tuple[Column, dict[DataType, str]]:
    """Return an expression that unpivots `columns`, and a mapping from each data type to its value column.

    `label_col` holds the source column name. Using one value column per type preserves the original types and keeps
    rows narrow regardless of the table's width.
    """
    column_types = {name: get_column_type(df, name) for name in columns}
    value_cols = {
        data_type: f"__value_{index}"
        for index, data_type in enumerate(dict.fromkeys(column_types.values()))
    }
    typed_nulls = {
        value_col: lit(None).cast(data_type)
        for data_type, value_col in value_cols.items()
    }
    structs = (
        make_struct(
            **{label_col: name, **typed_nulls, value_cols[data_type]: col(name)}
        )
        for name, data_type in column_types.items()
    )
    return explode_structs(structs), value_cols


def column_profile_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute both sides' exact `METRICS` for each `column_name` in a single scan, and flag whether they agree."""
    combined_df = union_sides(expected, actual, expected.columns)
    unpivot_expr, value_cols = _unpivot_by_type(
        combined_df, expected.columns, "column_name"
    )
    value_counts_df = (
        combined_df.select(IS_EXPECTED, unpivot_expr)
        .groupBy("column_name", *value_cols.values())
        .agg(*side_counts())
    )

    def get_metrics_for_type(data_type: DataType) -> dict[str, str]:
        return {
            metric: template
            for metric, (types, template) in METRICS.items()
            if isinstance(data_type, types)
        }

    metric_structs = [
        make_struct(
            slot=value_col,
            metric=metric,
            **{
                f"{side}_value": expr(template.format(value=value_col, n=f"n_{side}"))
                for side in SIDES
            },
        )
        for data_type, value_col in value_cols.items()
        for metric, template in get_metrics_for_type(data_type).items()
    ]
    metrics_df = (
        value_counts_df.groupBy("column_name")
        .agg(array(*metric_structs).alias("all"))
        .select("column_name", inline("all"))
    )

    fields = combined_df.drop(IS_EXPECTED).schema
    metric_keys = [
        (field.name, value_cols[field.dataType], metric)
        for field in fields
        for metric in get_metrics_for_type(field.dataType)
    ]
    metric_keys_df = small_table(
        combined_df.sparkSession,
        metric_keys,
        "column_name string, slot string, metric string",
    )
    profile_df = (
        metric_keys_df.join(metrics_df, metric_keys_df.columns, "left")
        .drop("slot")
        .fillna(0)
    )
    return profile_df.selectExpr("*", "expected_value = actual_value AS agrees")


def value_frequency_diff(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of `columns` whose frequencies differ between the two sides.

    `code` is the value cast to a string, and `kind` is `vanished`, `appeared` or `shifted`.
    """
    unpivot_expr = explode_structs(
        make_struct(column_name=name, code=col(name).cast("string")) for name in columns
    )
    kind = first_matching_label(
        {"vanished": expr("n_actual = 0"), "appeared": expr("n_expected = 0")},
        otherwise="shifted",
    )
    return (
        union_sides(expected, actual, columns)
        .select(IS_EXPECTED, unpivot_expr)
        .groupBy("column_name", "code")
        .agg(*side_counts())
        .filter("n_expected != n_actual")
        .withColumn("kind", kind)
    )


def distribution_distance(
    expected: DataFrame, actual: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov `distance` over finite values, per `measure` and `by` group.

    The distance is the maximum absolute difference between the two empirical CDFs, or null if a side has no values.
    """
    combined_df = union_sides(expected, actual, [*by, *measures])
    unpivot_expr, value_cols = _unpivot_by_type(combined_df, measures, "measure")
    has_finite_value = any_of(
        is_finite(F.col(value_col), data_type)
        for data_type, value_col in value_cols.items()
    )
    cumulative_df = running_totals(
        combined_df.select(*quote_all(by), IS_EXPECTED, unpivot_expr).filter(
            has_finite_value
        ),
        ["measure", *by],
        list(value_cols.values()),
        {f"n_{side}": count_if(on_side(side)) for side in SIDES},
    )
    expected_cdf, actual_cdf = (
        try_divide(running_total(f"n_{side}"), group_total(f"n_{side}"))
        for side in SIDES
    )
    return cumulative_df.groupBy("measure", *quote_all(by)).agg(
        F.sum("n_expected").alias("n_expected"),
        F.sum("n_actual").alias("n_actual"),
        F.max(F.abs(expected_cdf - actual_cdf)).alias("distance"),
    )


def mismatch_hotspots(
    expected: DataFrame,
    actual: DataFrame,
    dimensions: Sequence[str],
    time_col: str,
    min_missing: int = 5,
    min_lift: float = 2,
) -> DataFrame:
    """Find segments (one value of one dimension in one week) with an unusually high rate of missing rows.

    `lift` is the segment's missing-row rate divided by the rate for the whole table.
    """
    group_cols = [
        *map(col, dimensions),
        truncate_to_week(col(time_col)).alias("week_start"),
    ]
    summary_df, totals = materialize_and_measure(
        summarize_row_diff(expected, actual, group_cols),
        n_rows=F.sum("n_expected"),
        n_missing=F.sum("n_missing"),
    )
    unpivot_expr = explode_structs(
        make_struct(dimension=name, segment_value=col(name).cast("string"))
        for name in dimensions
    )
    observed = F.col("n_missing").cast("decimal(18,0)") * lit(totals["n_rows"] or 0)
    baseline = F.col("n_rows").cast("decimal(18,0)") * lit(totals["n_missing"] or 0)
    return (
        summary_df.select(unpivot_expr, "week_start", "n_expected", "n_missing")
        .groupBy("dimension", "segment_value", "week_start")
        .agg(F.sum("n_expected").alias("n_rows"), F.sum("n_missing").alias("n_missing"))
        .filter(
            (F.col("n_missing") >= min_missing)
            & (observed >= baseline * lit(Decimal(str(min_lift))))
        )
        .withColumn(
            "lift", try_divide(observed.cast("double"), baseline.cast("double"))
        )
    )

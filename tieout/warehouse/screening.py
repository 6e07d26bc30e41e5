"""Low-cost screening checks that identify where the invoice lines need a full comparison."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.functions.times import truncate_to_day, truncate_to_month
from tieout.jobs.summaries import store_summaries
from tieout.operators import exact, sketches
from tieout.operators.fingerprints import (
    compare_fingerprints,
    differing_days,
    differing_ranges,
    fingerprints,
)
from tieout.operators.key_filters import key_filter, find_absent_keys
from tieout.operators.keys import sampled_key_status
from tieout.plans.scratch import union_all
from tieout.plans.sides import SIDES
from tieout.session import run_concurrently
from tieout.warehouse.tables import LINE_KEY, invoice_lines, resolve_output_dir

RANGE_WIDTHS = (1048576, 65536, 4096, 256, 16)
PERCENTILES = (1, 25, 50, 75, 99)


def compare_partition_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify the booking days that differ by comparing each side's stored daily fingerprints."""
    fingerprint_by_day = partial(
        fingerprints, by=[truncate_to_day(col("booked_at")).alias("booked_day")]
    )
    summary_dir = resolve_output_dir(spark, output_dir)
    return compare_fingerprints(
        *store_summaries(
            *invoice_lines(spark, data_dir), fingerprint_by_day, summary_dir
        )
    )


def diff_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full exact diff, shuffling only the booking days whose fingerprints differ."""
    return exact.exact_diff(
        *differing_days(*invoice_lines(spark, data_dir), "booked_at")
    )


def bisect_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow mismatches from wide line ID ranges down to ranges of 16, so only those rows need to be fetched."""
    return differing_ranges(*invoice_lines(spark, data_dir), "line_id", RANGE_WIDTHS)


def compare_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate distinct counts per column between the two sides."""
    return sketches.approx_distinct_diff(*invoice_lines(spark, data_dir))


def compare_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate amount percentiles per currency between the two sides."""
    return sketches.approx_quantile_diff(
        *invoice_lines(spark, data_dir), ["currency"], "net_amount", PERCENTILES
    )


def check_sampled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a deterministic 10% sample of line IDs to estimate the mismatch rate before a full run."""
    return sampled_key_status(*invoice_lines(spark, data_dir), LINE_KEY, fraction=0.1)


def estimate_row_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the fraction of identical rows per month from each side's stored sketches."""
    sketch_by_month = partial(
        sketches.row_sketches,
        by=[truncate_to_month(col("booked_at")).alias("month_start")],
    )
    summary_dir = resolve_output_dir(spark, output_dir)
    return sketches.sketch_overlap(
        *store_summaries(*invoice_lines(spark, data_dir), sketch_by_month, summary_dir)
    )


def detect_missing_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find line IDs present on only one side by probing the other side's stored key filter, which may miss a few."""
    line_dfs = invoice_lines(spark, data_dir)
    filters = store_summaries(
        *line_dfs,
        partial(key_filter, keys=LINE_KEY),
        resolve_output_dir(spark, output_dir)
    )
    return union_all(
        find_absent_keys(df, LINE_KEY, other_filter).select(
            "line_id", lit(side).alias("side"), "n_rows"
        )
        for side, df, other_filter in zip(SIDES, line_dfs, reversed(filters))
    )


def detect_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, SKUs and invoices with at least 1% of a side's lines, to catch data skew before a comparison."""
    columns = ["account_id", "sku", "invoice_no"]
    tasks = [
        partial(sketches.frequent_values, df, columns)
        for df in invoice_lines(spark, data_dir)
    ]
    return union_all(
        hot_keys_df.select(
            lit(side).alias("side"),
            "column_name",
            "key_value",
            col("n_rows").alias("estimated_rows"),
        )
        for side, hot_keys_df in zip(SIDES, run_concurrently(spark, tasks))
    )

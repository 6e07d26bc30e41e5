"""Mismatch diagnostics: cell-level diffs, summary statistics and root cause analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.times import truncate_to_day, truncate_to_month
from tieout.operators import causes, cells, nested, profiles
from tieout.warehouse.tables import (
    ACCOUNT_KEY,
    LINE_KEY,
    LINE_MEASURES,
    load_accounts,
    invoice_lines,
)


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed cell in the invoice lines, with its old and new value."""
    return cells.cell_diff(*invoice_lines(spark, data_dir), LINE_KEY)


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize equal, within-tolerance, nulled, filled and changed values per column."""
    return cells.column_mismatch_rates(*invoice_lines(spark, data_dir), LINE_KEY)


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changed lines by their set of mismatched columns."""
    return _rename_row_count_to_lines(
        cells.mismatch_patterns(*invoice_lines(spark, data_dir), "line_id", "booked_at")
    )


def mismatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depots, currencies and weeks whose missing-line rate is at least twice the overall rate."""
    return profiles.mismatch_hotspots(
        *invoice_lines(spark, data_dir), ["depot", "currency"], "booked_at"
    )


def measure_delta_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of numeric deltas per measure and currency."""
    return causes.delta_stats(
        *invoice_lines(spark, data_dir),
        LINE_KEY,
        LINE_MEASURES,
        {"currency": col("currency")}
    )


def numeric_diff_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each changed amount by likely cause: null handling, rounding, sign flip or unit mismatch."""
    return causes.numeric_causes(
        *invoice_lines(spark, data_dir), LINE_KEY, "net_amount"
    )


def systematic_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scale factor to changed amounts per currency and month to detect incorrect units, rates or taxes."""
    segments = {
        "currency": col("currency"),
        "month_start": truncate_to_month(col("booked_at")),
    }
    return _rename_row_count_to_lines(
        causes.factor_fit(
            *invoice_lines(spark, data_dir), LINE_KEY, "net_amount", segments
        )
    )


def timestamp_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect time zone shifts and precision loss in booking timestamps per depot."""
    line_dfs = invoice_lines(spark, data_dir)
    return _rename_row_count_to_lines(
        causes.timestamp_shifts(
            *line_dfs, LINE_KEY, "booked_at", {"depot": col("depot")}
        )
    )


def cutoff_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines and amounts whose booking day changed, to explain offsetting variances in daily totals."""
    booked_day = truncate_to_day(col("booked_at"))
    segments = {"currency": col("currency")}
    period_shifts_df = causes.period_moves(
        *invoice_lines(spark, data_dir), LINE_KEY, booked_day, "net_amount", segments
    )
    return _rename_row_count_to_lines(period_shifts_df)


def text_diff_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKU and memo mismatches as formatting (whitespace, Unicode normalization, case) or content changes."""
    return causes.text_causes(
        *invoice_lines(spark, data_dir), LINE_KEY, ["sku", "memo"]
    )


def code_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines affected by each old-to-new substitution of a SKU, depot or currency code."""
    return _rename_row_count_to_lines(
        causes.substitutions(
            *invoice_lines(spark, data_dir), LINE_KEY, ["sku", "depot", "currency"]
        )
    )


def nested_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accounts' nested `address` and `tags` columns field by field."""
    return nested.nested_field_diff(
        *load_accounts(spark, data_dir), ACCOUNT_KEY, ["address", "tags"]
    )


def json_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changed keys in the accounts' JSON preferences, ignoring formatting."""
    return nested.json_content_diff(
        *load_accounts(spark, data_dir), ACCOUNT_KEY, "prefs"
    )


def _rename_row_count_to_lines(report_df: DataFrame) -> DataFrame:
    return report_df.withColumnRenamed("n_rows", "n_lines")

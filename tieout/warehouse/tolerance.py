"""Tolerance checks for quantities, prices, amounts and scores."""

import string
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, trim

from tieout.functions.times import truncate_to_day
from tieout.functions.tolerance import (
    DEFAULT_TOLERANCE,
    absolute_tolerance,
    exact_match,
    relative_tolerance,
    time_tolerance,
)
from tieout.jobs.exports import APPROX, Exports, export_violations
from tieout.operators import cells, pairing, tolerance
from tieout.operators.best_pairing import best_pairing as largest_pairing
from tieout.warehouse.tables import (
    LINE_KEY,
    LINE_MEASURES,
    load_demand_scores,
    invoice_lines,
    resolve_output_dir,
)

SWEEP_THRESHOLDS = [
    Decimal(text) for text in ("0", "0.0001", "0.001", "0.01", "0.1", "1", "10", "100")
]


def tolerance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lines on invoice and SKU and return every pair with one tolerance flag per measure."""
    return tolerance.tolerance_flags(
        *invoice_lines(spark, data_dir),
        keys=["invoice_no", "sku"],
        measures=LINE_MEASURES
    )


def compare_lines_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy and migrated rows for each line ID side by side, with their tolerance flags."""
    line_dfs = invoice_lines(spark, data_dir)
    return tolerance.tolerance_flags(
        *line_dfs, keys=LINE_KEY, measures=LINE_MEASURES, both_sides=True
    )


def violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy lines, with flags, where a migrated row with the same ID is out of tolerance on any measure."""
    return tolerance.violations(
        *invoice_lines(spark, data_dir), keys=LINE_KEY, measures=LINE_MEASURES
    )


def violations_one_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-tolerance amounts among lines joined on invoice, booking day and trimmed, uppercased SKU."""
    normalized_sku = translate(
        trim("sku"), string.ascii_lowercase, string.ascii_uppercase
    )
    join_keys = ["invoice_no", normalized_sku, truncate_to_day(col("booked_at"))]
    columns = ["invoice_no", "sku", "booked_at", "line_id", "net_amount"]
    line_dfs = (df.select(columns) for df in invoice_lines(spark, data_dir))
    return tolerance.violations(
        *line_dfs, keys=join_keys, measures=["net_amount"], both_sides=True
    ).selectExpr(
        "invoice_no_expected AS invoice_no",
        "line_id_expected",
        "net_amount_expected",
        "line_id_actual",
        "net_amount_actual",
    )


def find_tolerance_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy lines where a migrated row with the same ID is within tolerance on every measure."""
    expected, actual = invoice_lines(spark, data_dir)
    return tolerance.matches(
        expected, actual, keys=LINE_KEY, measures=LINE_MEASURES
    ).select(expected.columns)


def export_tolerance_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the lines on all non-numeric columns, export the tolerance violations to CSV and read them back."""
    exports = Exports(resolve_output_dir(spark, output_dir))
    result = export_violations(*invoice_lines(spark, data_dir), exports)
    return exports.read(spark, APPROX, result.rows.schema)


def count_violations_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing demand score pairs per category, since there are too many pairs to list."""
    return tolerance.violation_counts(
        *load_demand_scores(spark, data_dir), ["category"], "score"
    )


def approx_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all invoice lines one-to-one on their non-numeric columns and assign each a status."""
    return pairing.approx_diff(*invoice_lines(spark, data_dir))


def diff_by_key_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare by line ID and return rows that are missing, unexpected, changed, or unequal but within tolerance."""
    return pairing.keyed_diff(*invoice_lines(spark, data_dir), LINE_KEY)


def compare_duplicate_keys_with_tolerance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Pair each account's amounts in sorted order and count the outcomes per account."""
    return pairing.pairing_counts(
        *invoice_lines(spark, data_dir), ["account_id"], ["net_amount"]
    )


def best_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the maximum bipartite matching of lines within tolerance, per invoice and SKU."""
    return largest_pairing(
        *invoice_lines(spark, data_dir), ["invoice_no", "sku"], LINE_MEASURES
    )


def find_min_passing_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum tolerance per category at which the recomputed demand scores would pass."""
    return pairing.smallest_passing_tolerance(
        *load_demand_scores(spark, data_dir), ["category"], "score"
    )


def sweep_tolerance_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would fail at each candidate threshold, to help choose a tolerance."""
    return cells.tolerance_sweep(
        *invoice_lines(spark, data_dir), LINE_KEY, LINE_MEASURES, SWEEP_THRESHOLDS
    )


def check_per_column_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that violate a column tolerance: quantity (exact), price (1e-6 relative), amount (0.01), time (1 ms)."""
    rules = {
        "quantity": exact_match(),
        "unit_price": relative_tolerance(0.000001),
        "net_amount": absolute_tolerance(DEFAULT_TOLERANCE),
        "booked_at": time_tolerance(timedelta(milliseconds=1)),
    }
    return cells.rule_violations(*invoice_lines(spark, data_dir), LINE_KEY, rules)

"""Aggregate reconciliation of totals, balances, reports and column statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tieout.functions.times import truncate_to_month
from tieout.operators import profiles, totals
from tieout.warehouse.tables import (
    LINE_KEY,
    LINE_MEASURES,
    load_accounts,
    invoice_lines,
    load_payments,
    table,
)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line counts and amount totals per currency at the daily, monthly and overall levels."""
    return totals.control_totals(
        *invoice_lines(spark, data_dir), ["currency"], "booked_at", "net_amount"
    )


def compare_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines differ and report whether the totals changed or lines were only split or rekeyed."""
    line_dfs = invoice_lines(spark, data_dir)
    return totals.document_total_diff(
        *line_dfs, ["invoice_no"], "line_id", "quantity", "net_amount"
    )


def build_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each currency's total variance into missing, unexpected, duplicated and changed lines."""
    return totals.variance_bridge(
        *invoice_lines(spark, data_dir), ["currency"], LINE_KEY, "net_amount"
    )


def find_top_account_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the largest variance per currency, to prioritize the costliest discrepancies."""
    line_dfs = (
        df.dropna(subset=["account_id", "currency"])
        for df in invoice_lines(spark, data_dir)
    )
    accounts_df = table(spark, data_dir, "accounts").select(
        "account_id", "account_name"
    )
    variances_df = totals.top_gaps(
        *line_dfs, ["currency"], "account_id", "net_amount"
    ).join(accounts_df, "account_id", "left")
    return variances_df.select(
        "currency",
        "place",
        "account_id",
        "account_name",
        "amount_expected",
        "amount_actual",
        "gap",
    )


def find_running_balance_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first day on which each account's running balances diverged and report whether they reconverged."""
    line_dfs = (
        df.filter("account_id IS NOT NULL") for df in invoice_lines(spark, data_dir)
    )
    return totals.running_balance_divergence(
        *line_dfs, ["account_id", "currency"], "booked_at", "net_amount"
    )


def compare_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose outstanding balance, net of payments, differs between the two systems."""
    # A payment with no invoice reference is unapplied cash and does not reduce any invoice's balance.
    ledger_dfs = (
        lines_df.select("invoice_no", "net_amount").union(
            payments_df.filter(trim(invoice_col) != "").select(
                invoice_col, -payments_df.amount
            )
        )
        for lines_df, payments_df, invoice_col in zip(
            invoice_lines(spark, data_dir),
            load_payments(spark, data_dir),
            ("invoice_no", "invoice_ref"),
        )
    )
    return totals.open_balance_diff(*ledger_dfs, ["invoice_no"], "net_amount")


def check_report_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by sector, currency and month between the legacy and migrated tables."""
    month_start = truncate_to_month(col("booked_at"))
    line_dfs = tuple(
        df.withColumn("month_start", month_start)
        for df in invoice_lines(spark, data_dir)
    )
    fact_group_cols = ["currency", "month_start"]
    return totals.report_parity(
        line_dfs,
        load_accounts(spark, data_dir),
        "account_id",
        ["sector"],
        fact_group_cols,
        "net_amount",
    )


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact statistics for every invoice line column, without requiring a join key."""
    return profiles.column_profile_diff(*invoice_lines(spark, data_dir))


def compare_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU, depot and currency codes that were removed, were added or changed in frequency."""
    return profiles.value_frequency_diff(
        *invoice_lines(spark, data_dir), ["sku", "depot", "currency"]
    )


def compute_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each measure's legacy and migrated distributions per currency."""
    return profiles.distribution_distance(
        *invoice_lines(spark, data_dir), LINE_MEASURES, ["currency"]
    )

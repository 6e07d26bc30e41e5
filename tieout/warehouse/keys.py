"""Key integrity and record linkage checks for line IDs and account IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tieout.operators import hierarchy, keys, regrouping, totals
from tieout.operators.relink import relink_records
from tieout.warehouse.tables import ACCOUNT_KEY, LINE_KEY, load_accounts, invoice_lines

# Ordered from the finest grain (the same sale with other columns edited) to the coarsest (the whole invoice).
REGROUPING_GRAINS = (
    ("invoice_no", "currency", "sku", "quantity", "net_amount"),
    ("invoice_no", "currency", "line_id"),
    ("invoice_no", "currency", "sku", "unit_price"),
    ("invoice_no", "currency", "sku"),
    ("invoice_no", "currency"),
)


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate join keys for invoice lines by uniqueness and join cardinality."""
    columns = ["line_id", "invoice_no", "account_id", "sku", "booked_at"]
    return keys.key_candidates(*invoice_lines(spark, data_dir), columns)


def key_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line IDs that are missing or unexpected, have fewer or more duplicates, or have conflicting versions."""
    return keys.key_count_diff(*invoice_lines(spark, data_dir), LINE_KEY)


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse missing line IDs into ranges for backfilling."""
    return keys.missing_id_ranges(*invoice_lines(spark, data_dir), "line_id")


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new IDs of lines where only the ID changed."""
    return keys.rekeyed_rows(
        *invoice_lines(spark, data_dir), "line_id", show=["invoice_no"]
    )


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose account, depot or currency had one value before the migration and has several after it."""
    return keys.functional_dependency_violations(
        *invoice_lines(spark, data_dir),
        ["invoice_no"],
        ["account_id", "depot", "currency"]
    )


def latest_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each legacy account with its latest version in the migrated table."""
    return keys.latest_version_diff(
        *load_accounts(spark, data_dir), ACCOUNT_KEY, "updated_at"
    )


def relink_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link missing accounts to their new IDs by fuzzy matching names within the same postcode."""
    return relink_records(
        *load_accounts(spark, data_dir),
        "account_id",
        lower("account_name"),
        col("address.postcode")
    )


def orphan_reference_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned account references in the invoice lines and report whether the migration introduced them."""
    return totals.orphan_diff(
        invoice_lines(spark, data_dir), load_accounts(spark, data_dir), ACCOUNT_KEY
    )


def hierarchy_root_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose root account or hierarchy depth changed in the migration."""
    return hierarchy.hierarchy_root_diff(
        *load_accounts(spark, data_dir), "account_id", "parent_id"
    )


def split_merge_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile groups of unmatched lines by total quantity and amount to identify splits, merges and edits."""
    line_dfs = invoice_lines(spark, data_dir)
    measures = ["quantity", "net_amount"]
    return regrouping.split_merge_matching(
        *line_dfs, REGROUPING_GRAINS, measures, halves_share=["sku", "unit_price"]
    )

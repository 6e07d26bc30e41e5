"""Checks for planned schema changes in the payments table and schema drift across the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.conversions import digits_as_int, iso_date, rounded_decimal
from tieout.operators import catalog, conversion, schema
from tieout.operators.conversion import ColumnMapping
from tieout.sources.tables import DEFAULT_SUFFIX
from tieout.warehouse.tables import load_payments, table

PAYMENTS_MAPPING = (
    ColumnMapping("payment_id", "payment_id"),
    ColumnMapping("account_id", "account_id"),
    ColumnMapping("invoice_no", "invoice_ref"),
    ColumnMapping("amount", "amount", rounded_decimal(12, 2)),
    ColumnMapping("pay_method", "channel"),
    ColumnMapping("paid_on", "paid_on", iso_date),
    ColumnMapping("batch_no", "batch_no", digits_as_int),
    ColumnMapping("bank_ref", "bank_ref"),
)


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between the legacy and migrated payments schemas by column position."""
    return schema.schema_diff(*load_payments(spark, data_dir))


def diff_mapped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that still differ after applying the mapped column renames and type conversions."""
    return conversion.mapped_diff(*load_payments(spark, data_dir), PAYMENTS_MAPPING)


def audit_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy payment values that casting to the new column types would preserve, alter or lose."""
    return conversion.cast_loss_audit(
        table(spark, data_dir, "payments"), PAYMENTS_MAPPING, "payment_id"
    )


def infer_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the mapping from legacy to migrated payments columns using only their values."""
    return conversion.infer_column_mapping(*load_payments(spark, data_dir))


def detect_catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict schema check on every table pair in the catalog."""
    return catalog.catalog_schema_drift(
        table(spark, data_dir, "catalog_columns"), DEFAULT_SUFFIX
    )


def check_catalog_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalog table has a migrated table whose schema is compatible with the legacy data."""
    return catalog.catalog_compatibility(
        table(spark, data_dir, "catalog_columns"), DEFAULT_SUFFIX
    )


def analyze_lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables affected, directly or downstream, by a missing migrated table or by schema drift."""
    return catalog.lineage_impact(
        table(spark, data_dir, "catalog_columns"), DEFAULT_SUFFIX
    )


def plan_validation_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the catalog's tables for validation and cutover, with upstream tables first and each cycle in one wave."""
    return catalog.validation_waves(
        table(spark, data_dir, "catalog_columns"), DEFAULT_SUFFIX
    )

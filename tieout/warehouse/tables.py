"""Loaders for the wholesaler's legacy (`<data_dir>/<name>.parquet`) and migrated (`<name>_vpc.parquet`) tables."""

from pyspark.sql import DataFrame, SparkSession

from tieout.session import new_scratch_path
from tieout.sources.tables import FolderSource, Migration

MIGRATED_TABLES = ("invoice_lines", "accounts", "demand_scores", "payments")
LINE_KEY = ["line_id"]
LINE_MEASURES = ["quantity", "unit_price", "net_amount"]
ACCOUNT_KEY = ["account_id"]


def create_migration(spark: SparkSession, data_dir: str) -> Migration:
    """Create a `Migration` that reads both the legacy and migrated tables from `data_dir`."""
    source = FolderSource(spark, data_dir)
    return Migration(source, source)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a single table by its exact name."""
    return FolderSource(spark, data_dir).read(name)


def invoice_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the legacy and migrated invoice lines."""
    return create_migration(spark, data_dir).read_pair("invoice_lines")


def load_accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the legacy and migrated accounts."""
    return create_migration(spark, data_dir).read_pair("accounts")


def load_demand_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the legacy demand scores and those recomputed on the new platform."""
    return create_migration(spark, data_dir).read_pair("demand_scores")


def load_payments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the legacy and migrated payments, which have different schemas."""
    return create_migration(spark, data_dir).read_pair("payments")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path under the session's shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")

"""Exact-match checks for missing and unexpected rows in the migrated tables."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.exports import Exports, export_exact_diff, read_exact_diff
from tieout.operators import exact
from tieout.warehouse.tables import load_accounts, invoice_lines, resolve_output_dir


def exact_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct invoice line whose count differs between the tables, with its side and surplus count."""
    return exact.exact_diff(*invoice_lines(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines missing from the migrated table, ignoring the ID and memo, which a migration may rewrite."""
    return exact.missing_rows(
        *(df.drop("line_id", "memo") for df in invoice_lines(spark, data_dir))
    )


def unexpected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra invoice lines in the migrated table, including duplicates caused by replays."""
    return exact.unexpected_rows(*invoice_lines(spark, data_dir))


def unexpected_rows_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct migrated invoice lines that do not exist in the legacy table."""
    return exact.unexpected_rows(*invoice_lines(spark, data_dir), distinct=True)


def mismatch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten unmatched invoice lines on each side as a deterministic sample."""
    return exact.mismatch_sample(*invoice_lines(spark, data_dir))


def exact_check_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export missing and unexpected invoice lines to CSV and read them back."""
    return _export_and_read(
        *invoice_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def nested_check_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export missing and unexpected accounts, including the nested address and tags, to CSV and read them back."""
    return _export_and_read(
        *load_accounts(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def _export_and_read(expected: DataFrame, actual: DataFrame, folder: str) -> DataFrame:
    exports = Exports(folder)
    export_exact_diff(expected, actual, exports)
    return read_exact_diff(expected.sparkSession, exports, expected.schema)

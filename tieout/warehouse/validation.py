"""Validation checks that a table, file extract or entire process must pass before cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.functions.conversions import digits_as_int
from tieout.jobs import processes, validation
from tieout.jobs.exports import Exports
from tieout.jobs.extract import ExtractFormat, validate_extract
from tieout.operators import basic
from tieout.plans.scratch import union_all
from tieout.sources import files
from tieout.warehouse.tables import (
    MIGRATED_TABLES,
    invoice_lines,
    create_migration,
    resolve_output_dir,
    table,
)

PAYMENTS_EXTRACT = ExtractFormat(
    "payment_id bigint, account_id bigint, invoice_no string, pay_method string, amount decimal(18,4),"
    " paid_on date, batch_no int, bank_ref string, desk string",
    parsers={"batch_no": digits_as_int},
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoice line row counts between the legacy and migrated tables."""
    return basic.row_counts(*invoice_lines(spark, data_dir))


def basic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and schemas for every migrated table as a quick initial check."""
    migration = create_migration(spark, data_dir)
    return union_all(
        basic.basic_check(*migration.read_pair(table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in MIGRATED_TABLES
    )


def validate_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all four checks on the invoice lines and export the differences as CSV."""
    exports = Exports(resolve_output_dir(spark, output_dir))
    return validation.validate_pair(*invoice_lines(spark, data_dir), exports).drop(
        "detail"
    )


def validate_process(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all four checks on each table in the nightly billing process and return a combined report."""
    table_names = _load_processes(spark, data_dir)["nightly_billing"]
    exports = Exports(resolve_output_dir(spark, output_dir))
    return processes.validate_tables(
        create_migration(spark, data_dir), table_names, exports
    ).drop("detail")


def validate_process_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the month-end close in three resumable runs: two tables, the remaining tables, then a no-op rerun."""
    table_names = _load_processes(spark, data_dir)["month_end_close"]
    base_dir = resolve_output_dir(spark, output_dir)
    report_path = files.child_path(base_dir, "report")
    exports = Exports(files.child_path(base_dir, "tables"))
    for max_tables in (2, None, None):
        report_df = processes.resume_validation(
            create_migration(spark, data_dir),
            table_names,
            report_path,
            exports,
            max_tables,
        )
    return report_df


def check_process_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each configured process, whether all of its tables pass validation."""
    return processes.sign_off(
        create_migration(spark, data_dir), _load_processes(spark, data_dir)
    )


def validate_file_extract(
    spark: SparkSession, data_dir: str, inbox: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the payments CSV extract in `inbox` against the loaded table and quarantine invalid rows."""
    loaded_df = table(spark, data_dir, "payments_vpc")
    quarantine_path = files.child_path(
        resolve_output_dir(spark, output_dir), "quarantine"
    )
    compare_columns = ["account_id", "paid_on", "batch_no"]
    return validate_extract(
        inbox,
        PAYMENTS_EXTRACT,
        loaded_df,
        ["payment_id"],
        compare_columns,
        quarantine_path,
    )


def _load_processes(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return processes.read_processes(table(spark, data_dir, "process_tables"))

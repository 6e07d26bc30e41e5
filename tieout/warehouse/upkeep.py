"""Jobs that repair the migrated invoice lines and track discrepancies across runs."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.repair import repair_copy
from tieout.jobs.tracking import DailyReport, DiscrepancyRegister
from tieout.operators import changes, three_way, verdicts
from tieout.plans.scratch import scratch_scope
from tieout.sources import files
from tieout.sources.stored_table import StoredTable
from tieout.warehouse.tables import (
    LINE_KEY,
    LINE_MEASURES,
    invoice_lines,
    resolve_output_dir,
    table,
)

LINE_FEED = changes.ChangeFeed(LINE_KEY)


def build_repair_changeset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the inserts, replacements and deletes that would bring the migrated table within tolerance."""
    changeset_table = StoredTable(spark, resolve_output_dir(spark, output_dir))
    changeset_table.replace(
        changes.repair_changeset(
            *invoice_lines(spark, data_dir), LINE_KEY, LINE_MEASURES
        )
    )
    return changeset_table.read()


def merge_repair_changeset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the mismatched lines by ID in a working copy of the migrated table, then revalidate the entire copy."""
    return repair_copy(
        *invoice_lines(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        LINE_KEY,
        LINE_MEASURES
    )


def three_way_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which system changed each line since the common base snapshot, including lines changed by both."""
    base_df = table(spark, data_dir, "invoice_lines_base")
    return three_way.three_way_diff(base_df, *invoice_lines(spark, data_dir), LINE_KEY)


def three_way_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both systems' changes since the base snapshot into one stored table, writing conflicts to another."""
    base_df = table(spark, data_dir, "invoice_lines_base")
    merge_dir = resolve_output_dir(spark, output_dir)
    merged_table, conflicts_table = (
        StoredTable(spark, files.child_path(merge_dir, name))
        for name in ("merged", "conflicts")
    )
    with scratch_scope():
        result = three_way.three_way_merge(
            base_df, *invoice_lines(spark, data_dir), LINE_KEY
        )
        conflicts_table.replace(result.conflicts)
        merged_table.replace(result.rows)
    return merged_table.read()


def check_replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each line in the CDC feed, whether its change has been applied to the migrated table."""
    return LINE_FEED.backlog(
        *invoice_lines(spark, data_dir), table(spark, data_dir, "line_changes")
    )


def build_discrepancy_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record discrepancies before and after applying the CDC feed to separate replication lag from persistent errors."""
    expected, actual = invoice_lines(spark, data_dir)
    register = DiscrepancyRegister(
        spark, resolve_output_dir(spark, output_dir), LINE_KEY
    )
    register.record_run(1, expected, actual)
    register.record_run(
        2,
        expected,
        LINE_FEED.apply(actual, table(spark, data_dir, "line_changes")).table,
    )
    return register.read().withColumnRenamed("latest_kind", "second_kind")


def revalidate_changed_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a validation report per booking day, then revalidate only the days affected by the CDC feed."""
    expected, actual = invoice_lines(spark, data_dir)
    report = DailyReport(
        spark, resolve_output_dir(spark, output_dir), "booked_at", day="booked_day"
    )
    report.check_all(expected, actual)
    cdc_result = LINE_FEED.apply(actual, table(spark, data_dir, "line_changes"))
    report.recheck(
        expected,
        cdc_result.table,
        touched=cdc_result.removed.unionByName(cdc_result.added),
    )
    return report.read()


def unwaived_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched lines that still block sign-off because their latest review does not waive them."""
    reviews_df = table(spark, data_dir, "diff_reviews")
    return verdicts.unwaived_differences(
        *invoice_lines(spark, data_dir), reviews_df, LINE_KEY
    )

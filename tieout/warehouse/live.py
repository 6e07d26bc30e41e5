"""Streaming checks on invoice lines while the legacy and new systems run in parallel.

Files land in `<inbox>/<table>.parquet/`. Each job processes all available files, `files_per_batch` per micro-batch,
and returns its result. Rerunning with the same `output_dir` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.exact import flag_matched_rows
from tieout.sources.tables import FolderSource
from tieout.streaming.checks import (
    StreamingExactDiff,
    StreamingToleranceCheck,
    StreamingWindowTotals,
)
from tieout.streaming.dual_write import StreamingDualWriteMatch
from tieout.streaming.replica import StreamingReplica
from tieout.warehouse.tables import LINE_KEY, LINE_MEASURES, table
from tieout.warehouse.upkeep import LINE_FEED

FILES_PER_BATCH = 1000


def stream_exact_diff(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the line IDs with unmatched rows while both tables are still loading."""
    return StreamingExactDiff(
        *_read_invoice_line_streams(spark, inbox, files_per_batch), LINE_KEY, output_dir
    ).catch_up()


def stream_window_totals(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute hourly line counts and amount totals for both systems."""
    streams = _read_invoice_line_streams(spark, inbox, files_per_batch)
    return StreamingWindowTotals(
        *streams, "booked_at", "net_amount", output_dir
    ).catch_up()


def stream_dual_write_match(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the writes with no match in the other system within one minute of their booking time."""
    streams = (
        df.select("line_id", "invoice_no", "booked_at")
        for df in _read_invoice_line_streams(spark, inbox, files_per_batch)
    )
    return StreamingDualWriteMatch(
        *streams, LINE_KEY, "booked_at", output_dir
    ).catch_up()


def stream_tolerance_alerts(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return an alert for each incoming migrated line with no legacy match within tolerance."""
    actual_stream = FolderSource(spark, inbox).read_stream(
        "invoice_lines_vpc", files_per_batch
    )
    expected = table(spark, data_dir, "invoice_lines")
    return StreamingToleranceCheck(
        expected, actual_stream, LINE_KEY, LINE_MEASURES, output_dir
    ).catch_up()


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply the CDC feed to a replica of the migrated table and flag the rows that match the legacy table."""
    change_stream = FolderSource(spark, inbox).read_stream(
        "line_changes", files_per_batch
    )
    replica = StreamingReplica(
        table(spark, data_dir, "invoice_lines_vpc"),
        change_stream,
        LINE_FEED,
        output_dir,
    )
    return flag_matched_rows(
        table(spark, data_dir, "invoice_lines"), replica.catch_up()
    )


def _read_invoice_line_streams(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> list[DataFrame]:
    source = FolderSource(spark, inbox)
    return [
        source.read_stream(name, files_per_batch)
        for name in ("invoice_lines", "invoice_lines_vpc")
    ]

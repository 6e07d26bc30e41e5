"""Streaming tests. Each job is crashed after writing a batch but before Spark commits it, then restarted."""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import NAN, assert_rows_equal, data_dir, metered, get_physical_plan
from tieout.operators.changes import ChangeFeed
from tieout.settings import BROADCAST_BYTES, configured
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import FolderSource
from tieout.streaming.checks import (
    StreamingExactDiff,
    StreamingToleranceCheck,
    StreamingWindowTotals,
)
from tieout.streaming.dual_write import StreamingDualWriteMatch
from tieout.streaming.live_job import StreamingJob
from tieout.streaming.replica import StreamingReplica
from tieout.warehouse import exact, live


class Inbox:
    """Landing directories for file source streams. Each delivery appends one Parquet file per table."""

    def __init__(self, table, spark, path):
        self._table = table
        self._source = FolderSource(spark, str(path / "inbox"))
        self.output = str(path / "output")

    def deliver(self, schema: str, **rows_by_table: list[tuple]) -> None:
        for name, rows in rows_by_table.items():
            self._table(rows, schema).coalesce(1).write.mode("append").parquet(
                self._source.full_name(name)
            )

    def streams(self, *names: str) -> list[DataFrame]:
        return [self._source.read_stream(name, files_per_batch=1) for name in names]


@pytest.fixture
def inbox(table, spark, tmp_path) -> Inbox:
    return Inbox(table, spark, tmp_path)


def crash_and_restart(make_job: Callable[[], StreamingJob]) -> DataFrame:
    job = make_job()
    original_process = job.process

    def process_then_crash(batch_df: DataFrame, version: int) -> None:
        original_process(batch_df, version)
        raise OSError("power cut")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()
    return make_job().catch_up()


def test_exact_diff_matches_late_arriving_rows(inbox, both_plans):
    def make_job() -> StreamingJob:
        return StreamingExactDiff(
            *inbox.streams("expected", "actual"), ["k"], inbox.output
        )

    inbox.deliver(
        "k string, x double",
        expected=[("a", NAN), ("b", 1.0), ("b", 1.0)],
        actual=[(None, -0.0)],
    )
    assert_rows_equal(make_job().catch_up(), [("a", 1, 0), ("b", 2, 0), (None, 0, 1)])
    inbox.deliver(
        "k string, x double", expected=[(None, 0.0)], actual=[("a", NAN), ("b", 1.0)]
    )
    inbox.deliver("k string, x double", actual=[("b", 2.0)])
    assert_rows_equal(crash_and_restart(make_job), [("b", 1, 1)])


def test_tolerance_check_emits_one_alert_per_failing_row(inbox, table):
    def make_job() -> StreamingJob:
        expected = table([("a", 1.0), ("a", 5.0), ("b", None)], "k string, x double")
        return StreamingToleranceCheck(
            expected, *inbox.streams("actual"), ["k"], ["x"], inbox.output
        )

    inbox.deliver(
        "k string, x double", actual=[("a", 1.005), ("a", 3.0), ("a", 3.0), ("b", None)]
    )
    inbox.deliver("k string, x double", actual=[("a", 1.005), ("z", 1.0), ("b", NAN)])
    assert_rows_equal(
        crash_and_restart(make_job),
        [
            *[("a", 3.0, "violation")] * 2,
            ("z", 1.0, "unknown_key"),
            ("b", NAN, "violation"),
        ],
    )


def test_window_totals_assign_late_rows_by_event_time(inbox, both_plans):
    def make_job() -> StreamingJob:
        return StreamingWindowTotals(
            *inbox.streams("expected", "actual"), "at", "amount", inbox.output
        )

    dst_gap_hour = datetime(2025, 3, 9, 2)
    june_hour = datetime(2025, 6, 1)
    schema = "at timestamp_ntz, amount int"
    inbox.deliver(
        schema, expected=[(dst_gap_hour, 5), (None, 9)], actual=[(june_hour, None)]
    )
    make_job().catch_up()
    inbox.deliver(schema, actual=[(dst_gap_hour + timedelta(minutes=59), 5)])
    assert_rows_equal(
        crash_and_restart(make_job),
        [(dst_gap_hour, 1, 1, 5, 5, True), (june_hour, 0, 1, 0, 0, False)],
    )


def test_dual_write_match_depends_only_on_event_time(inbox, both_plans):
    def make_job() -> StreamingJob:
        return StreamingDualWriteMatch(
            *inbox.streams("expected", "actual"), ["id"], "at", inbox.output
        )

    def make_random_write() -> tuple:
        ts = datetime(1970, 1, 1) + timedelta(
            seconds=rng.randrange(-15, 15) * 20, microseconds=rng.randrange(2)
        )
        return rng.randrange(40), None if rng.random() < 0.05 else ts

    def has_match(key: int, ts: datetime | None, candidates: list[tuple]) -> bool:
        return any(
            key == other_key
            and ts
            and other_ts
            and abs(ts - other_ts) <= timedelta(minutes=1)
            for other_key, other_ts in candidates
        )

    rng = random.Random(1)
    expected = [make_random_write() for _ in range(200)]
    actual = [make_random_write() for _ in range(200)]
    for offset in (0, 1):
        inbox.deliver(
            "id int, at timestamp_ntz",
            expected=expected[offset::2],
            actual=actual[offset::2],
        )
    assert_rows_equal(
        crash_and_restart(make_job),
        [("expected", *row) for row in expected if not has_match(*row, actual)]
        + [("actual", *row) for row in actual if not has_match(*row, expected)],
    )


def test_dual_write_match_handles_nulls_duplicates_and_empty_batches(inbox, both_plans):
    def make_job() -> StreamingJob:
        return StreamingDualWriteMatch(
            *inbox.streams("expected", "actual"), ["id"], "at", inbox.output
        )

    noon = datetime(2025, 1, 1, 12)
    schema = "id int, at timestamp_ntz"
    inbox.deliver(
        schema,
        expected=[(None, noon), (1, noon), (1, noon), (2, noon), (3, None), (4, noon)],
        actual=[],
    )
    inbox.deliver(schema, expected=[], actual=[])
    make_job().catch_up()
    inbox.deliver(
        schema,
        expected=[(1, noon), (4, noon)],
        actual=[(None, noon), (1, noon), (1, noon), (3, None)],
    )
    assert_rows_equal(
        crash_and_restart(make_job),
        [
            ("expected", 2, noon),
            ("expected", 3, None),
            ("actual", 3, None),
            *[("expected", 4, noon)] * 2,
        ],
    )


def test_dual_write_match_scans_state_once_per_batch(
    spark, inbox, both_plans, monkeypatch
):
    noon = datetime(2025, 1, 1, 12)
    schema = "id int, at timestamp_ntz"
    writes = [(key, noon) for key in range(100)]
    inbox.deliver(schema, expected=writes, actual=[])
    job = StreamingDualWriteMatch(
        *inbox.streams("expected", "actual"), ["id"], "at", inbox.output
    )
    job.catch_up()

    n_read = spark.sparkContext.accumulator(0)
    original_read = StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda stored_table: metered(original_read(stored_table), n_read),
    )
    inbox.deliver(schema, actual=writes)
    unmatched_df = job.catch_up()
    n_spans, n_pending = 2 * len(writes), len(writes)
    assert n_read.value == n_spans + n_pending
    assert_rows_equal(unmatched_df, [])


def test_replica_ignores_stale_out_of_order_changes(inbox, table, both_plans):
    def make_job() -> StreamingReplica:
        snapshot_df = table(
            [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d")], "id int, label string"
        )
        return StreamingReplica(
            snapshot_df, *inbox.streams("feed"), ChangeFeed(["id"]), inbox.output
        )

    schema = "change_id int, change_type string, id int, label string"
    inbox.deliver(
        schema,
        feed=[
            (9, "delete", 1, None),
            (8, "upsert", 2, "new"),
            (7, "upsert", None, "?"),
        ],
    )
    make_job().catch_up()
    inbox.deliver(
        schema,
        feed=[
            (1, "upsert", 1, "old"),
            (2, "delete", 2, None),
            (8, "upsert", 2, "new"),
            (10, "merge", 3, "?"),
        ],
    )
    assert_rows_equal(crash_and_restart(make_job), [(2, "new"), (3, "d"), (3, "d")])
    assert_rows_equal(
        make_job().quarantined().select("change_id", "fault"),
        [(7, "no_key"), (10, "unknown_operation")],
    )


def test_replica_read_avoids_shuffle_when_changes_exceed_broadcast_threshold(
    spark, inbox, table
):
    snapshot_df = table(
        [(key, "old") for key in (None, *range(2000), 1999)], "id int, label string"
    )
    changes = [
        (key, "upsert" if key % 2 else "delete", key, "new") for key in range(400)
    ]
    inbox.deliver(
        "change_id int, change_type string, id int, label string", feed=changes
    )
    with configured(spark, {BROADCAST_BYTES: 1000}):
        replica_df = StreamingReplica(
            snapshot_df, *inbox.streams("feed"), ChangeFeed(["id"]), inbox.output
        ).catch_up()
    assert "Exchange hashpartitioning" not in get_physical_plan(replica_df)
    unchanged_rows = [(key, "old") for key in (None, *range(400, 2000), 1999)]
    assert_rows_equal(
        replica_df, unchanged_rows + [(key, "new") for key in range(1, 400, 2)]
    )


def test_small_batch_writes_only_its_delta_to_large_state_table(spark, inbox):
    noon = datetime(2025, 1, 1, 12)
    schema = "id int, at timestamp_ntz"
    inbox.deliver(schema, expected=[(key, noon) for key in range(5000)], actual=[])
    inbox.deliver(schema, actual=[(7, noon), (-1, noon)])
    job = StreamingDualWriteMatch(
        *inbox.streams("expected", "actual"), ["id"], "at", inbox.output
    )
    assert job.catch_up().count() == 5000
    latest_version_dir = max(Path(inbox.output, "unconfirmed").iterdir())
    assert_rows_equal(
        spark.read.parquet(str(latest_version_dir)).select("id", "__copies"),
        [(7, -1), (-1, 1)],
    )


def test_warehouse_streaming_checks_are_consistent_with_batch_checks(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    landing_dir = str(tmp_path / "inbox")
    for name in ("invoice_lines", "invoice_lines_vpc", "line_changes"):
        FolderSource(spark, source_dir).read(name).write.parquet(
            f"{landing_dir}/{name}.parquet"
        )
    mismatched_ids = {
        row.line_id for row in exact.exact_diff(spark, source_dir).collect()
    }

    def collect_line_ids(df: DataFrame) -> set[int]:
        return {row.line_id for row in df.collect()}

    assert (
        collect_line_ids(
            live.stream_exact_diff(spark, landing_dir, f"{tmp_path}/exact")
        )
        == mismatched_ids
    )
    assert (
        set()
        < collect_line_ids(
            live.stream_tolerance_alerts(
                spark, source_dir, landing_dir, f"{tmp_path}/tolerance"
            )
        )
        < mismatched_ids
    )
    assert (
        set()
        < collect_line_ids(
            live.stream_dual_write_match(
                spark, landing_dir, f"{tmp_path}/writes"
            ).dropna()
        )
        < mismatched_ids
    )
    assert collect_line_ids(
        live.stream_apply_changes(spark, source_dir, landing_dir, f"{tmp_path}/replica")
    )
    dated_count_df = (
        FolderSource(spark, source_dir).read("invoice_lines").select(count("booked_at"))
    )
    assert_rows_equal(
        live.stream_window_totals(spark, landing_dir, f"{tmp_path}/totals").select(
            F.sum("n_expected")
        ),
        dated_count_df,
    )

from datetime import date, datetime

import pytest

from tests.support import NAN, assert_rows_equal
from tieout import ValidationFailed
from tieout.jobs import repair
from tieout.jobs.tracking import DailyReport, DiscrepancyRegister
from tieout.operators.changes import (
    ChangeFeed,
    apply_changeset,
    repair_changeset,
    find_keys_to_repair,
)
from tieout.sources.stored_table import StoredTable

SCHEMA = "id int, label string, x double"
EXPECTED = [
    (1, "a", 1.0),
    (2, "a", 1.0),
    (3, "a", 1.0),
    (3, "a", 1.0),
    (None, "a", NAN),
    (6, None, NAN),
    (6, "b", 0.0),
]
ACTUAL = [
    (1, "a", 1.005),
    (2, "A", 1.0),
    (3, "a", 1.0),
    (3, "a", 1.005),
    (5, "a", 1.0),
    (5, "a", 1.0),
    (6, "b", -0.0),
    (6, None, NAN),
]
REPAIRED = [(1, "a", 1.005, False), *((*row, row[0] != 6) for row in EXPECTED[1:])]


def test_changeset_repairs_only_mismatched_keys(tables, both_plans):
    expected, actual = tables(EXPECTED, ACTUAL, SCHEMA)
    changeset_df = repair_changeset(expected, actual, ["id"], ["x"])
    assert_rows_equal(
        changeset_df,
        [
            *(("replace", *row) for row in EXPECTED[1:4]),
            ("insert", None, "a", NAN),
            ("delete", 5, None, None),
        ],
    )
    assert_rows_equal(
        find_keys_to_repair(
            expected, apply_changeset(actual, changeset_df, ["id"]), ["id"], ["x"]
        ),
        [],
    )


def test_repair_is_atomic_restartable_and_idempotent(
    spark, tables, tmp_path, monkeypatch
):
    def run_repair():
        return repair.repair_copy(
            *tables(EXPECTED, ACTUAL, SCHEMA), str(tmp_path), ["id"], ["x"]
        )

    def apply_changeset_with_failure(*args):
        return apply_changeset(*args).filter(
            "if(id = 3, raise_error('executor lost'), true)"
        )

    working_copy = StoredTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(repair, "apply_changeset", apply_changeset_with_failure)
        run_repair()
    assert_rows_equal(working_copy.read().drop("repaired"), ACTUAL)

    assert_rows_equal(run_repair(), REPAIRED)
    version = working_copy.version
    assert_rows_equal(run_repair(), REPAIRED)
    assert working_copy.version == version


def test_repair_fails_validation_when_mismatches_remain(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "apply_changeset", lambda df, *_: df)
    with pytest.raises(ValidationFailed, match="4 keys"):
        repair.repair_copy(
            *tables(EXPECTED, ACTUAL, SCHEMA), str(tmp_path), ["id"], ["x"]
        )


def test_change_feed_applies_latest_valid_change_per_key(table, both_plans):
    changes = [
        (9, "delete", 1, None),
        (3, "upsert", 1, "old"),
        (4, "upsert", 2, "new"),
        (4, "upsert", 2, "new"),
    ]
    changes += [
        (5, "Delete", 2, None),
        (6, None, 3, None),
        (7, "upsert", None, "lost"),
        (8, "upsert", 4, None),
    ]
    target_df = table(
        [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d")], "id int, label string"
    )
    result = ChangeFeed(["id"]).apply(
        target_df,
        table(changes, "change_id int, change_type string, id int, label string"),
    )
    assert_rows_equal(result.table, [(2, "new"), (3, "d"), (3, "d"), (4, None)])
    assert_rows_equal(result.removed, [(1, "a"), (2, "b"), (2, "c")])


def test_backlog_reports_which_side_reflects_each_change(table, tables):
    changes = [
        *((key, "upsert", key, "new") for key in (1, 2, 3)),
        (4, "delete", 4, None),
        (5, "delete", 5, None),
    ]
    input_dfs = tables(
        [(1, "new"), (2, "new"), (4, None)],
        [(1, "new"), (2, "new"), (2, "new"), (3, "old")],
        "id int, label string",
    )
    backlog_df = ChangeFeed(["id"]).backlog(
        *input_dfs,
        table(changes, "change_id int, change_type string, id int, label string")
    )
    assert_rows_equal(
        backlog_df.select("id", "state"),
        enumerate(["applied", "pending", "ahead", "early", "applied"], start=1),
    )


def test_discrepancy_register_retains_resolved_entries(spark, tables, tmp_path):
    expected = [("lag", 1.0), ("fault", 1.0), ("fresh", 1.0), ("fine", 1.0)]
    register = DiscrepancyRegister(spark, str(tmp_path), ["k"])
    register.record_run(1, *tables(expected, expected[2:]))
    for _ in range(2):
        register.record_run(
            2,
            *tables(
                expected, [("lag", 1.0), ("fault", 2.0), ("fine", 1.0), (None, 1.0)]
            )
        )
        assert_rows_equal(
            register.read(),
            [
                ("lag", "missing", "fine", "resolved"),
                ("fault", "missing", "changed", "open"),
                ("fresh", "fine", "missing", "new"),
                (None, "fine", "unexpected", "new"),
            ],
        )


def test_daily_report_rechecks_only_affected_days(spark, table, tmp_path):
    def make_days_df(*days: int | None):
        return table(
            [(day and datetime(2025, 1, day, 23, 59),) for day in days],
            "at timestamp_ntz",
        )

    report = DailyReport(spark, str(tmp_path), "at")
    report.check_all(make_days_df(1, 2, None), make_days_df(3))
    report.recheck(make_days_df(), make_days_df(), touched=make_days_df())
    for _ in range(2):
        # Day 2 was also fixed, but it is not in `touched`, so its report entry must not change.
        report.recheck(
            make_days_df(1, 2, None),
            make_days_df(1, 2, 4, None),
            touched=make_days_df(1, 3, 4, None),
        )
        assert_rows_equal(
            report.read(),
            [
                (date(2025, 1, 1), 0, 0, True),
                (date(2025, 1, 2), 1, 0, False),
                (date(2025, 1, 4), 0, 1, True),
                (None, 0, 0, True),
            ],
        )

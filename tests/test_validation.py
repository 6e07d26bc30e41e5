import pytest
from pyspark.sql.datasource import DataSource

from tests.support import assert_rows_equal
from tieout import (
    ConnectorSource,
    Criteria,
    Exports,
    FolderSource,
    Migration,
    ValidationFailed,
    assert_valid,
    resume_validation,
    sign_off,
    validate_pair,
    validate_tables,
)
from tieout.cli import main
from tieout.jobs import exports as export_jobs
from tieout.jobs.validation import passes_required_checks
from tieout.plans.scratch import small_table

ROWS = [("a", 1.0), ("b", 2.0)]
LEGACY = {
    "equal": ROWS,
    "close": [("a", 1.0), ("b", 2.005)],
    "far": [("a", 1.0), ("b", 3.0)],
    "short": ROWS[:1],
}
PROCESSES = {
    "good": ["equal", "close", "equal"],
    "bad": ["short", "absent", "drifted", "equal"],
    "clean": ["equal"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a small migration dataset in which every migrated table contains `ROWS`, and return its path."""
    path = tmp_path_factory.mktemp("tables")
    for name, rows in [
        *LEGACY.items(),
        *((f"{name}_vpc", ROWS) for name in [*LEGACY, "drifted", "damaged"]),
    ]:
        small_table(spark, rows, "k string, x double").write.parquet(
            f"{path}/{name}.parquet"
        )
    small_table(spark, [("a",), ("b",)], "k string").write.parquet(
        f"{path}/drifted.parquet"
    )
    # Simulate a corrupt table with a file that is not valid Parquet.
    (path / "damaged.parquet").write_text("not a table")
    config_rows = [
        (process, position, name)
        for process, names in PROCESSES.items()
        for position, name in enumerate(names)
    ]
    config_df = small_table(
        spark, config_rows, "process_name string, list_position int, table_name string"
    )
    config_df.write.parquet(f"{path}/process_tables.parquet")
    return str(path)


@pytest.fixture
def migration(spark, folder) -> Migration:
    return Migration(FolderSource(spark, folder), FolderSource(spark, folder))


def read_export_lines(folder) -> list[str]:
    """Assert that a CSV export exists and return its sorted lines, excluding headers."""
    part_files = list(folder.glob("*.csv"))
    assert part_files
    return sorted(
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    )


def test_validate_pair_reports_and_exports_diffs_and_clean_rerun_clears_exports(
    tables, tmp_path, capsys, both_plans
):
    expected, actual = tables(
        [("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 3.0)], [("a", 1.001), ("c", 4.0)]
    )
    report = validate_pair(expected, actual, Exports(str(tmp_path)))
    assert_rows_equal(
        report.drop("detail"),
        [
            ("schema", "pass", 2, 2),
            ("row_count", "fail", 4, 2),
            ("exact", "fail", 4, 2),
            ("approx", "fail", 3, 1),
        ],
    )
    assert read_export_lines(tmp_path / "expected") == [
        "a,1.0",
        "b,2.0",
        "b,2.0",
        "c,3.0",
    ]
    assert read_export_lines(tmp_path / "actual") == ["a,1.001", "c,4.0"]
    assert read_export_lines(tmp_path / "approx") == [
        "mismatch,c,3.0,c,4.0,false",
        *[r"only_expected,b,2.0,\N,\N,false"] * 2,
    ]
    assert "1.001" in capsys.readouterr().out
    with pytest.raises(ValidationFailed, match="row_count fail"):
        assert_valid(report)

    assert_valid(validate_pair(expected, expected, Exports(str(tmp_path))))
    assert [
        read_export_lines(tmp_path / kind) for kind in ("expected", "actual", "approx")
    ] == [[], [], []]


def test_exact_matches_are_not_removed_before_pairing(tables):
    assert_valid(
        validate_pair(*tables([("a", 0.0), ("a", 0.008)], [("a", 0.008), ("a", 0.016)]))
    )


def test_validates_numeric_only_tables_and_map_columns(spark, tables, tmp_path):
    assert_valid(
        validate_pair(
            *tables([(1, 1.0), (2, 2.0)], [(2, 2.5), (1, 1.0)], "id int, x double"),
            criteria=Criteria(0.5),
        )
    )
    table_pair = tables(
        [({"a": 1, "b": 2}, 1.0)],
        [({"b": 2, "a": 1}, 1.001)],
        "side map<string, int>, status double",
    )
    assert_valid(validate_pair(*table_pair, Exports(str(tmp_path), format="parquet")))
    assert spark.read.parquet(f"{tmp_path}/actual").first().status == 1.001


def test_failures_and_exports_are_isolated_per_table(migration, tmp_path):
    report = validate_tables(
        migration, ["damaged", *PROCESSES["bad"], "short"], Exports(str(tmp_path))
    )
    statuses = {}
    for row in report.collect():
        statuses.setdefault(row.table_name, []).append(row.status)
        assert (row.n_expected is None) == (row.status in ("error", "skipped"))
    assert statuses == {
        "damaged": ["error"] * 4,
        "short": ["pass", "fail", "fail", "fail"],
        "absent": ["error"] * 4,
        "drifted": ["fail", "pass", "skipped", "skipped"],
        "equal": ["pass"] * 4,
    }
    assert read_export_lines(tmp_path / "short" / "expected") == ["b,2.0"]
    assert read_export_lines(tmp_path / "equal" / "expected") == []


def test_schema_mismatch_clears_stale_exports(table, tables, tmp_path):
    validate_pair(*tables(ROWS, []), Exports(str(tmp_path)))
    validate_pair(table([], "k string"), table([], "k int"), Exports(str(tmp_path)))
    assert (
        read_export_lines(tmp_path / "expected")
        == read_export_lines(tmp_path / "approx")
        == []
    )


def test_two_empty_tables_pass(tables):
    assert passes_required_checks(*tables([], []))


def test_sign_off(migration):
    assert_rows_equal(
        sign_off(migration, PROCESSES | {"off": ["far", "damaged"]}),
        [
            ("good", 2, 0, 0, True),
            ("bad", 1, 2, 1, False),
            ("clean", 1, 0, 0, True),
            ("off", 0, 2, 0, False),
        ],
    )


def test_resume_after_crash_skips_completed_tables(migration, tmp_path, monkeypatch):
    def run_validation():
        table_names = ["drifted", "equal", "far", "absent", "equal"]
        return resume_validation(
            migration, table_names, f"{tmp_path}/report", Exports(str(tmp_path))
        )

    def failing_write_csv(df, path):
        if path.endswith("far/actual"):
            write_csv(df.union(df), path)
            raise OSError("disk full")
        write_csv(df, path)

    write_csv = export_jobs.write_csv
    read_pair = Migration.read_pair
    tables_read = []
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(export_jobs, "write_csv", failing_write_csv)
        run_validation()

    monkeypatch.setattr(
        Migration,
        "read_pair",
        lambda self, name: tables_read.append(name) or read_pair(self, name),
    )
    for _ in range(2):
        assert_rows_equal(
            run_validation(),
            [
                ("drifted", 1, "schema_drift", None, None),
                ("equal", 1, "equal", 0, 0),
                ("far", 2, "different", 1, 1),
                ("absent", 2, "error", None, None),
            ],
        )
    assert tables_read == ["far", "absent"]
    assert read_export_lines(tmp_path / "far" / "actual") == ["b,3.0"]


@pytest.mark.parametrize(
    ("command", "status"),
    [
        ("pair --expected-table close_vpc --actual-table close --output-path {out}", 0),
        ("pair --expected-table close_vpc --actual-table close --threshold 0", 2),
        ("pair --expected-table absent --actual-table close", 2),
        ("pair --expected-table close_vpc", 1),
        ("process --process-name good --output-path {out}", 0),
        ("process --process-name bad", 2),
        ("process --process-name unknown", 1),
        ("process --process-name good --threshold -1", 1),
        ("process --process-name good --option oops", 1),
        ("process --process-name good --export-format bogus", 1),
        ("resume --process-name clean --output-path {out}", 0),
        ("resume --process-name good --output-path {out} --max-tables 1", 2),
        ("signoff", 2),
    ],
)
def test_exit_status(folder, tmp_path, command, status):
    settings_file = tmp_path / "settings"
    settings_file.write_text(
        f"--format=parquet\n--source-prefix={folder}\n--target-prefix={folder}\n"
    )
    with pytest.raises(SystemExit) as exc_info:
        raise SystemExit(
            main([*command.format(out=tmp_path).split(), f"@{settings_file}"])
        )
    assert exc_info.value.code == status


def test_missing_connector_table_is_an_error_distinct_from_connection_failure(
    spark, tmp_path
):
    class Stub(DataSource):
        """Stub data source that simulates database failures with synthetic error messages."""

        def schema(self) -> str:
            is_missing = self.options["dbtable"].startswith("gone")
            raise OSError(
                'ERROR: relation "gone" does not exist'
                if is_missing
                else "Connection refused"
            )

    spark.dataSource.register(Stub)
    migration = Migration(*[ConnectorSource(spark, format="Stub")] * 2)
    assert_rows_equal(
        sign_off(migration, {"nightly": ["gone", "unreachable"]}),
        [("nightly", 0, 1, 1, False)],
    )
    assert_rows_equal(
        resume_validation(migration, ["gone"], str(tmp_path)),
        [("gone", 1, "error", None, None)],
    )


def test_validation_counts_rows_only_once(tables, monkeypatch):
    table_pair = tables(ROWS, LEGACY["far"])
    monkeypatch.setattr(
        type(table_pair[0]),
        "count",
        lambda df: pytest.fail("The rows were counted again"),
    )
    assert_rows_equal(
        validate_pair(*table_pair).select("status"),
        [("pass",), ("pass",), ("fail",), ("fail",)],
    )

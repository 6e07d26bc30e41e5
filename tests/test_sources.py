import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tests.support import INF, NAN, assert_rows_equal
from tieout import CatalogSource, ConnectorSource, FolderSource, TableNotFound
from tieout.plans.scratch import materialize, scratch_scope
from tieout.session import CHECKPOINT_DIR_KEY, run_concurrently, get_checkpoint_dir
from tieout.sources import files
from tieout.sources.csv_export import read_csv, write_csv
from tieout.sources.stored_table import StoredTable, upsert

# Synthetic values that are often corrupted in a CSV round trip.
CSV_EDGE_CASES = [
    None,
    "",
    " ",
    "  padded ",
    "NULL",
    r"\N",
    r"\\N",
    r"\n",
    r"\b",
    "\\",
    '"',
    '""',
    'a,"b"',
    "a\r\nb\rc\nd",
]
CSV_EDGE_CASES += [
    "#comment",
    "\0",
    "\t",
    "\ufeffmark",
    "e\u0301😀\u2028\x85",
    "x" * 30_000,
]


def round_trip(df, output_dir):
    write_csv(df, str(output_dir))
    return read_csv(df.sparkSession, str(output_dir), df.schema)


@pytest.mark.parametrize("width", [1, 2])
def test_csv_round_trip_preserves_arbitrary_strings(table, tmp_path, width):
    rng = random.Random(1)
    values = CSV_EDGE_CASES + [
        "".join(rng.choices('\\Nnrb0",\r\n\0 \t', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    df = table(
        [[value] * width for value in values],
        ", ".join(f"`text.{index}` string" for index in range(width)),
    )
    assert_rows_equal(round_trip(df, tmp_path), df)


def test_csv_round_trip_preserves_all_data_types(table, tmp_path):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    schema = (
        "x double, f float, n bigint, d decimal(38,18), ok boolean, day date, at timestamp_ntz, raw binary,"
        " span interval day to second, tags array<string>, spot struct<name: string, x: double, at: timestamp_ntz>"
    )
    df = table(
        [
            (
                NAN,
                0.1,
                -(2**63),
                Decimal("1e-18"),
                True,
                date(1, 1, 1),
                dst_gap_time,
                bytes(range(256)),
            )
            + (timedelta(-1, 0, 1), CSV_EDGE_CASES, ("", NAN, dst_gap_time)),
            (
                INF,
                -INF,
                0,
                Decimal(0),
                False,
                date(9999, 12, 31),
                datetime(1582, 10, 10),
                b"",
                None,
                [],
                (None,) * 3,
            ),
            (5e-324, *[None] * 9, (" ", -INF, None)),
            [None] * 11,
        ],
        schema,
    )
    assert_rows_equal(round_trip(df, tmp_path), df)


def test_csv_round_trip_preserves_timestamps_in_dst_overlap(spark, tmp_path):
    df = spark.range(2).select(
        timestamp_micros(1762061400_000001 + col("id") * 3600_000000).alias("at")
    )
    assert_rows_equal(
        round_trip(df, tmp_path).select(unix_micros("at")), df.select(unix_micros("at"))
    )


def test_write_csv_produces_standard_csv_and_overwrites_on_rerun(table, tmp_path):
    def read_records() -> list[list[str]]:
        return [
            record
            for path in tmp_path.glob("*.csv")
            for record in csv.reader(path.read_text().splitlines())
        ]

    df = table([('a,"b"\n', None, [1, None])], "memo string, n int, sizes array<int>")
    write_csv(df, str(tmp_path))
    assert read_records() == [["memo", "n", "sizes"], [r'a,"b"\n', r"\N", "[1,null]"]]
    assert_rows_equal(round_trip(df.limit(0), tmp_path), [])
    assert read_records() == [["memo", "n", "sizes"]]


def test_catalog_source_supports_hyphenated_table_names(spark):
    spark.range(2).createOrReplaceGlobalTempView("`daily-sales`")
    source = CatalogSource(spark, "global_temp")
    assert source.read("daily-sales").count() == 2
    with pytest.raises(TableNotFound):
        source.read("weekly-sales")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_folder_source_does_not_treat_table_names_as_globs_or_paths(
    spark, tmp_path, file_format
):
    spark.range(2).write.format(file_format).save(f"{tmp_path}/sales[1].{file_format}")
    source = FolderSource(spark, str(tmp_path), format=file_format)
    assert source.read("sales[1]").count() == 2
    for inexact_name in ("sales*", "./sales[1]"):
        with pytest.raises(TableNotFound):
            source.read(inexact_name)


def test_connector_source_passes_qualified_name_and_options(spark, tmp_path):
    (tmp_path / "shop.sales").write_text("id;n\n1;2\n")
    source = ConnectorSource(
        spark,
        f"{tmp_path}/shop",
        {"header": "true", "sep": ";"},
        "csv",
        table_option="path",
    )
    assert_rows_equal(source.read("sales"), [("1", "2")])


def test_child_path_prevents_path_traversal_and_collisions():
    paths = [
        Path(files.child_path("/out", name))
        for name in ("", ".", "..", "../x", "a/b", "a%2Fb", "a", "%..")
    ]
    assert len(set(paths)) == len(paths)
    assert all(path.resolve().parent == Path("/out") for path in paths)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_has_no_local_fallback_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_spark)


def test_stored_table_upserts_and_ignores_duplicate_versions(
    spark, table, tmp_path, both_plans
):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), upsert(["k"]))

    with pytest.raises(FileNotFoundError):
        open_table().read()
    for version, rows in [
        (1, [("a", 1), (None, 1)]),
        (2, [(None, 2)]),
        (2, [("a", 99)]),
        (5, [("b", 3)]),
    ]:
        open_table().update(table(rows, "k string, n int"), version)
    assert open_table().version == 5
    assert_rows_equal(open_table().read(), [("a", 1), (None, 2), ("b", 3)])


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        stored_table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert stored_table.read().count() == 3
    stored_table.update(spark.range(2))
    assert stored_table.read().count() == 5


def test_small_updates_do_not_rewrite_a_large_table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for n_rows in (10_000, 1, 20_000):
        stored_table.update(spark.range(n_rows))
    assert not stored_table.superseded_folders()
    stored_table.update(spark.range(1))
    assert len(stored_table.superseded_folders()) == 3
    assert stored_table.read().count() == 30_002

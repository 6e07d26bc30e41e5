from tests.support import NAN, assert_rows_equal, data_dir, metered
from tieout import three_way_diff, three_way_merge
from tieout.sources.stored_table import StoredTable
from tieout.warehouse import upkeep

SCHEMA = "id int, `a.b` string, x double"
OLD = ("a", 0.0)
RENAMED = (None, 0.0)
REPRICED = ("a", NAN)
# Maps each key to its (base, expected, actual) rows.
HISTORIES = {
    1: ([OLD], [("a", -0.0)], [OLD]),
    2: ([OLD], [OLD, OLD], [OLD]),
    3: ([OLD], [OLD], []),
    4: ([], [REPRICED], [REPRICED]),
    None: ([OLD], [RENAMED], [REPRICED]),
    6: ([OLD], [RENAMED], [("b", NAN)]),
    7: ([OLD], [], [REPRICED]),
    8: ([], [], [OLD, OLD]),
}


def make_versions(table) -> list:
    return [
        table(
            [(key, *row) for key in HISTORIES for row in HISTORIES[key][index]], SCHEMA
        )
        for index in range(3)
    ]


def test_diff_attributes_each_change_to_correct_side(table):
    assert_rows_equal(
        three_way_diff(*make_versions(table), ["id"]),
        [
            (2, 1, 2, 1, "updated", "unchanged", "expected"),
            (3, 1, 1, 0, "unchanged", "deleted", "actual"),
            (4, 0, 1, 1, "inserted", "inserted", "both_alike"),
            (None, 1, 1, 1, "updated", "updated", "both_differently"),
            (6, 1, 1, 1, "updated", "updated", "both_differently"),
            (7, 1, 0, 1, "deleted", "updated", "both_differently"),
            (8, 0, 0, 2, "unchanged", "inserted", "actual"),
        ],
    )


def test_merge_combines_disjoint_column_changes_and_reports_conflicts(
    table, both_plans
):
    merged_df, conflicts_df = three_way_merge(*make_versions(table), ["id"])
    assert_rows_equal(
        merged_df,
        [
            (1, *OLD, "agreed"),
            *[(2, *OLD, "from_expected")] * 2,
            (4, *REPRICED, "agreed"),
            (None, None, NAN, "combined"),
            (6, *RENAMED, "conflict"),
            *[(8, *OLD, "from_actual")] * 2,
        ],
    )
    expected_conflicts = [
        ("base", 6),
        ("expected", 6),
        ("actual", 6),
        ("base", 7),
        ("actual", 7),
    ]
    assert_rows_equal(conflicts_df.select("origin", "id"), expected_conflicts)


def test_merge_conflicts_include_duplicate_null_and_deleted_rows(table, both_plans):
    null_row = (None, None, None)
    base = [null_row, (1, *OLD), (2, *OLD), (2, *OLD)]
    expected = [null_row, null_row, (1, *RENAMED), (1, *RENAMED)]
    actual = [(1, *REPRICED), (2, *OLD)]
    merged_df, conflicts_df = three_way_merge(
        *(table(rows, SCHEMA) for rows in (base, expected, actual)), ["id"]
    )
    assert_rows_equal(merged_df, [(*row, "conflict") for row in expected])
    rows_by_origin = {"base": base, "expected": expected, "actual": actual}
    assert_rows_equal(
        conflicts_df,
        [(origin, *row) for origin, rows in rows_by_origin.items() for row in rows],
    )


def test_empty_and_equal_tables_merge_without_conflicts(table):
    for rows in ([], [(None, *OLD), (1, *OLD), (1, *OLD)]):
        merged_df, conflicts_df = three_way_merge(*[table(rows, SCHEMA)] * 3, ["id"])
        assert_rows_equal(merged_df, [(*row, "agreed") for row in rows])
        assert_rows_equal(conflicts_df, [])


def test_merge_outputs_share_one_scan_for_changed_rows(spark, table):
    input_dfs = [df.toDF("id", "label", "x") for df in make_versions(table)]
    read_counters = [spark.sparkContext.accumulator(0) for _ in input_dfs]
    for output_df in three_way_merge(*map(metered, input_dfs, read_counters), ["id"]):
        output_df.collect()
    assert [
        counter.value / df.count() for counter, df in zip(read_counters, input_dfs)
    ] == [2, 3, 2]


def test_rerun_overwrites_merged_and_conflict_tables(spark, tmp_path):
    conflicts_table = StoredTable(spark, f"{tmp_path}/conflicts")
    first_counts, second_counts = (
        (
            upkeep.three_way_merge(spark, data_dir("sf0.001"), str(tmp_path)).count(),
            conflicts_table.read().count(),
        )
        for _ in range(2)
    )
    assert first_counts == second_counts and all(first_counts)

import math
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from tests.support import NAN, assert_rows_equal, get_physical_plan
from tieout.operators import keys
from tieout.operators.hierarchy import hierarchy_root_diff
from tieout.operators.regrouping import split_merge_matching
from tieout.operators.relink import relink_records

ID_SCHEMA = "id bigint, x double"


def test_key_status_compares_multisets(tables):
    expected = [
        (1, 0.0),
        (1, NAN),
        (2, 1.0),
        (2, 1.0),
        (2, 2.0),
        (3, 1.0),
        (None, None),
    ]
    actual = [(1, NAN), (1, -0.0), (2, 1.0), (2, 2.0), (2, 2.0), (4, 1.0), (None, None)]
    assert_rows_equal(
        keys.key_status(*tables(expected, actual, ID_SCHEMA), ["id"]),
        [
            (1, 2, 2, "equal"),
            (2, 3, 3, "changed"),
            (3, 1, 0, "missing"),
            (4, 0, 1, "unexpected"),
            (None, 1, 1, "equal"),
        ],
    )


def test_sampling_selects_same_keys_from_both_sides(spark):
    ids_df = spark.range(0, 200_000, 10)
    sampled = keys.sampled_key_status(
        ids_df, ids_df.selectExpr("int(id)").repartition(3), ["id"], 0.1
    ).collect()
    assert {row.status for row in sampled} == {"equal"}
    assert abs(len(sampled) - 2000) < 1.5 * math.sqrt(20_000)


def test_key_count_diff_distinguishes_replays_from_conflicting_versions(tables):
    expected = [(1, 1.0), (2, 1.0), (3, 1.0), (3, 2.0), (4, 1.0), (6, 1.0)]
    actual = [(1, 1.0), (1, 1.0), (2, 1.0), (2, 9.0), (3, 7.0), (5, None), (6, 2.0)]
    assert_rows_equal(
        keys.key_count_diff(*tables(expected, actual, ID_SCHEMA), ["id"]),
        [
            (1, 1, 2, 1, 1, "replayed"),
            (2, 1, 2, 1, 2, "conflicting"),
            (3, 2, 1, 2, 1, "fewer"),
            (4, 1, 0, 1, 0, "missing"),
            (5, 0, 1, 0, 1, "unexpected"),
        ],
    )


def test_missing_id_ranges_split_only_on_shared_ids(tables):
    expected = [-(2**63), 1, 1, 5, 9, 12, 2**63 - 1]
    actual = [3, 9, 9]
    assert_rows_equal(
        keys.missing_id_ranges(*tables(zip(expected), zip(actual), "id bigint"), "id"),
        [(-(2**63), 5, 3, 4), (12, 2**63 - 1, 2, 2)],
    )


def test_rekeyed_rows_are_matched_in_id_order(tables, both_plans):
    expected = [
        (1, NAN),
        (1, NAN),
        *((n, 2.0) for n in range(10, 20)),
        (4, 3.0),
        (5, 4.0),
    ]
    actual = [(101, NAN), *((n, 2.0) for n in range(110, 118)), (4, 9.0), (104, 3.0)]
    assert_rows_equal(
        keys.rekeyed_rows(*tables(expected, actual, ID_SCHEMA), "id", show=["x"]),
        [(1, 101, NAN, False), *((n, n + 100, 2.0, True) for n in range(10, 18))],
    )


def test_only_latest_versions_are_compared(tables):
    expected = [(1, "a", 2), (2, "a", 2), (3, "a", None), (4, "a", 1), (5, "a", 1)]
    actual = [
        (1, "a", 2),
        (1, "a", 2),
        (1, "z", None),
        (2, "a", 2),
        (2, "b", 2),
        (3, "a", None),
        (4, "a", 1),
        (4, "b", 2),
        (6, "a", 1),
    ]
    assert_rows_equal(
        keys.latest_version_diff(
            *tables(expected, actual, "id int, name string, version int"),
            ["id"],
            "version",
        ),
        [
            (1, 3, "equal"),
            (2, 2, "ambiguous"),
            (3, 1, "equal"),
            (4, 2, "changed"),
            (5, 0, "missing"),
            (6, 1, "unexpected"),
        ],
    )


def test_reports_violations_only_for_dependencies_that_hold_in_expected(tables):
    expected = [
        ("nulled", 1.0),
        ("nulled", 1.0),
        ("mixed", 1.0),
        ("mixed", 2.0),
        ("moved", 1.0),
    ]
    actual = [
        ("nulled", 1.0),
        ("nulled", None),
        ("mixed", 1.0),
        ("mixed", 3.0),
        ("moved", 2.0),
        ("new", 1.0),
        ("new", 2.0),
    ]
    assert_rows_equal(
        keys.functional_dependency_violations(*tables(expected, actual), ["k"], ["x"]),
        [("nulled", "x")],
    )


def test_key_candidates_count_null_as_a_value_and_list_all_candidates(tables):
    dfs = tables(
        [(1, None), (1, "x"), (2, None)], [(1, None), (1, None)], "a int, b string"
    )
    assert_rows_equal(
        keys.key_candidates(*dfs, ["a", "b"]),
        [("a", 2, 1, 1, 2, 4), ("b", 2, 1, 1, 2, 4), ("a,b", 3, 1, 1, 2, 2)],
    )
    assert_rows_equal(
        keys.key_candidates(*tables([], [], "a int"), ["a"]), [("a", 0, 0, 0, 0, 0)]
    )


def test_key_candidates_are_aggregated_separately(spark):
    df = spark.range(600).selectExpr("id AS a", "id % 2 AS b", "id % 3 AS c")
    result_df = keys.key_candidates(df, df, ["a", "b", "c"])
    groupings = re.findall(r"Aggregate\(keys=\[(.*?)\]", get_physical_plan(result_df))
    assert max(grouping.count("#") for grouping in groupings) == 2
    n_keys = {"a": 600, "b": 2, "c": 3, "a,b": 600, "a,c": 600, "b,c": 6}
    assert_rows_equal(
        result_df,
        [
            (candidate, n, n, n, 600 // n, 600**2 // n)
            for candidate, n in n_keys.items()
        ],
    )


def test_ancestor_change_propagates_to_all_descendants(tables):
    expected = [(1, None), (2, 1), (3, 2), (4, None), (5, 5), (6, 4)]
    actual = [(1, 4), (1, 9), (1, None), (2, 1), (3, 2), (4, 77), (5, 5), (6, 6)]
    assert_rows_equal(
        hierarchy_root_diff(
            *tables(expected, actual, "id int, owner int"), "id", "owner"
        ),
        [(1, 1, 4, 0, 1), (2, 1, 4, 1, 2), (3, 1, 4, 2, 3), (6, 4, None, 1, None)],
    )


def test_relink_counts_each_new_id_once_and_prefers_closest_match(tables, both_plans):
    expected = [
        (1, "A1", "harbour"),
        (2, "A1", "harbour"),
        (3, None, "mill"),
        (4, "B2", "mill"),
        (5, "A1", "harbour"),
    ]
    actual = [
        (5, "A1", "harbour"),
        (11, "A1", "harbours"),
        (11, "A1", "arbor"),
        (13, "A1", "harbor"),
        (12, "A1", "harbor"),
    ]
    actual += [
        (10, "A1", "harbour co"),
        (14, None, "mill"),
        (15, "B2", "windmill"),
        (16, "C3", "mill"),
    ]
    dfs = tables(expected, actual, "id int, postcode string, name string")
    assert_rows_equal(
        relink_records(*dfs, "id", col("name"), col("postcode")),
        [(1, 11, 1, 4), (2, 11, 1, 4)],
    )


def test_detects_splits_and_merges_alongside_unrelated_mismatches(tables, both_plans):
    def make_line_item(line_id: int, item: str, quantity: int, amount: str) -> tuple:
        return line_id, "IN1", item, quantity, Decimal(amount)

    expected = [
        make_line_item(1, "tea", 3, "10"),
        make_line_item(2, "tea", 7, "1"),
        make_line_item(3, "jam", 1, "2"),
        make_line_item(4, "jam", 1, "3"),
    ]
    expected += [
        make_line_item(5, "oil", -(2**63), "1"),
        make_line_item(5, "oil", -(2**63), "1"),
        make_line_item(6, "rye", 1, "1"),
    ]
    actual = [
        *[make_line_item(11, "tea", 1, "3.33")] * 3,
        make_line_item(12, "tea", 7, "1"),
        make_line_item(13, "jam", 2, "5"),
        make_line_item(6, "rye", 1, "1"),
    ]
    dfs = tables(
        expected,
        actual,
        "id int, invoice string, item string, quantity bigint, amount decimal(9,2)",
    )
    result_df = split_merge_matching(
        *dfs, [("item", "quantity"), ("item",), ("invoice",)], ["quantity", "amount"]
    )
    assert_rows_equal(
        result_df.groupBy("match_id", "kind")
        .agg(sort_array(collect_list("id")), F.sum("n_rows"))
        .drop("match_id"),
        [
            ("split", [1, 11], 4),
            ("one_to_one", [2, 12], 2),
            ("merge", [3, 4, 13], 3),
            ("unexplained", [5], 2),
        ],
    )


def test_detects_splits_alongside_other_mismatches_for_any_group_size(tables):
    cases = {
        "beside a lost line": ([10, 7], [4, 6]),
        "two splits": ([10, 20], [4, 6, 9, 11]),
        "four parts": ([50, 3], [10, 11, 12, 17]),
        "merge and strays": ([5, 5, 100], [10, 1]),
        "no part adds up": ([10, 20], [14, 16]),
        "crowded": ([10] * 700 + list(range(100, 400)), [4, 6] * 600),
    }
    expected, actual = (
        [
            (item, n, sign * (index + 1))
            for item, quantities in cases.items()
            for index, n in enumerate(quantities[side])
        ]
        for side, sign in ((0, 1), (1, -1))
    )
    result_df = split_merge_matching(
        *tables(expected, actual, "item string, n int, id int"), [["item"]], ["n"]
    )
    matches_df = (
        result_df.groupBy("item", "kind", "match_id")
        .agg(sort_array(collect_list("n")))
        .drop("match_id")
    )
    assert_rows_equal(
        matches_df.filter("kind != 'unexplained'"),
        [
            ("beside a lost line", "split", [4, 6, 10]),
            ("two splits", "split", [4, 6, 10]),
            ("two splits", "split", [9, 11, 20]),
            ("four parts", "split", [10, 11, 12, 17, 50]),
            ("merge and strays", "merge", [5, 5, 10]),
            ("no part adds up", "many_to_many", [10, 14, 16, 20]),
            *[("crowded", "split", [4, 6, 10])] * 600,
        ],
    )


def test_detects_two_way_splits_with_changed_price_or_item_alongside_unmatched_row(
    tables,
):
    changed_parts = {1: ("tea", 2.01), 2: ("tea", None), 3: ("TEA", 2.0)}
    expected = [(invoice, "tea", 2.0, 10) for invoice in changed_parts]
    actual = [(invoice, "tea", 2.0, n) for invoice in changed_parts for n in (4, 99)]
    actual += [(invoice, *part, 6) for invoice, part in changed_parts.items()]
    dfs = tables(expected, actual, "invoice int, item string, price double, n int")
    result_df = split_merge_matching(
        *dfs, [["invoice"]], ["n"], halves_share=["item", "price"]
    )
    assert_rows_equal(
        result_df.groupBy("invoice", "kind", "match_id")
        .agg(sort_array(collect_list("n")))
        .drop("match_id"),
        [
            (invoice, *match)
            for invoice in changed_parts
            for match in (("split", [4, 6, 10]), ("unexplained", [99]))
        ],
    )

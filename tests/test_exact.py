from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull

from tests.support import INF, NAN, assert_rows_equal, to_multiset, get_physical_plan
from tieout import (
    exact_diff,
    make_comparable,
    mismatch_sample,
    missing_rows,
    unexpected_rows,
)
from tieout.functions.digest import DIGEST_COLUMNS, with_digest
from tieout.operators.exact import flag_matched_rows, summarize_row_diff
from tieout.operators.fingerprints import (
    compare_fingerprints,
    differing_days,
    differing_partitions,
    differing_ranges,
    fingerprints,
)

edge_case_texts = st.sampled_from([None, "", "a", "A", "a "])
edge_case_numbers = st.sampled_from([None, NAN, INF, 0.0, -0.0, 1.0])
edge_case_rows = st.lists(st.tuples(edge_case_texts, edge_case_numbers), max_size=30)


def test_subset_has_missing_rows_but_no_unexpected_rows(tables):
    dfs = tables(
        [(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (3, "c")], "id int, value string"
    )
    assert_rows_equal(missing_rows(*dfs), [(2, "b")])
    assert_rows_equal(unexpected_rows(*dfs), [])
    assert_rows_equal(unexpected_rows(*dfs, distinct=True), [])


@given(expected=edge_case_rows, actual=edge_case_rows)
def test_diff_uses_multiset_semantics(tables, both_plans, expected, actual):
    dfs = tables(expected, actual)
    missing = to_multiset(expected) - to_multiset(actual)
    unexpected = to_multiset(actual) - to_multiset(expected)
    assert_rows_equal(
        exact_diff(*dfs),
        [(*row, "expected", n) for row, n in missing.items()]
        + [(*row, "actual", n) for row, n in unexpected.items()],
    )
    assert_rows_equal(missing_rows(*dfs), missing.elements())
    assert_rows_equal(
        unexpected_rows(*dfs, distinct=True),
        to_multiset(actual).keys() - to_multiset(expected).keys(),
    )
    assert_rows_equal(
        flag_matched_rows(*dfs),
        [
            (*row, row in to_multiset(expected))
            for row in to_multiset(actual).elements()
        ],
    )


def test_columns_are_resolved_by_position_with_type_widening(table):
    assert_rows_equal(
        exact_diff(
            table([(1, "a")], "x int, y string"),
            table([(1, "a")], "p bigint, q string"),
        ),
        [],
    )


def test_bidirectional_diff_uses_single_shuffle(tables):
    assert (
        get_physical_plan(exact_diff(*tables([("a", 1.0)], [("b", 1.0)]))).count(
            "Exchange"
        )
        == 1
    )


def test_output_columns_can_be_renamed_to_avoid_collisions(tables):
    dfs = tables([("buy",)], [], "side string")
    with pytest.raises(ValueError, match="side"):
        exact_diff(*dfs)
    assert_rows_equal(
        exact_diff(*dfs, side_column="found_in"), [("buy", "expected", 1)]
    )


def test_map_and_variant_columns_require_make_comparable(spark):
    expected_df = spark.sql(
        """SELECT array(struct(map('a', 1, 'b', 2))) AS sizes, parse_json('{"x": 1, "y": 2}') AS raw"""
    )
    actual_df = spark.sql(
        """SELECT array(struct(map('b', 2, 'a', 1))) AS sizes, parse_json('{"y":2,"x":1}') AS raw"""
    )
    with pytest.raises(TypeError, match="sizes, raw"):
        exact_diff(expected_df, actual_df)
    assert_rows_equal(
        exact_diff(make_comparable(expected_df), make_comparable(actual_df)), []
    )


def test_mismatch_sample_ranks_duplicates_separately_and_sorts_nan_before_null(tables):
    dfs = tables(
        [("a", None), ("a", NAN), ("a", 1.0), ("a", 1.0), (None, 0.0)], [("z", 1.0)] * 9
    )
    assert_rows_equal(
        mismatch_sample(*dfs, n=3),
        [
            ("expected", 1, "a", 1.0),
            ("expected", 2, "a", 1.0),
            ("expected", 3, "a", NAN),
        ]
        + [("actual", rank, "z", 1.0) for rank in (1, 2, 3)],
    )
    assert "WindowGroupLimit" in get_physical_plan(mismatch_sample(*dfs))


def test_row_diff_summary_counts_unmatched_rows_per_group(tables):
    dfs = tables(
        [("a", 1.0), ("a", 1.0), (None, 2.0)], [("a", 1.0), ("a", 3.0), (None, 2.0)]
    )
    assert_rows_equal(
        summarize_row_diff(*dfs, [col("k")]), [("a", 2, 2, 1, 1), (None, 1, 1, 0, 0)]
    )


def test_digests_distinguish_rows_that_collide_under_plain_hashing(table):
    rows = [
        ("a", None, None, None),
        (None, "a", None, None),
        ("", "a", None, None),
        *(
            (None, None, items, None)
            for items in (
                None,
                [],
                [None],
                [[]],
                [[1, None]],
                [[None, 1]],
                [[1], []],
                [[], [1]],
            )
        ),
        *(
            (None, None, None, point)
            for point in ((None, None), (1.0, None), (None, 1.0))
        ),
    ]
    df = table(
        rows,
        "a string, b string, items array<array<int>>, point struct<x: double, y: double>",
    )
    assert with_digest(df, df.columns).select(
        *DIGEST_COLUMNS
    ).distinct().count() == len(rows)


def test_fingerprints_depend_only_on_row_multiset(tables):
    common = [("twice more", 1.0), (None, 5.0)]
    expected = [
        *common,
        ("reordered", 0.0),
        ("reordered", NAN),
        ("lost", 1.0),
        ("swapped", 1.0),
        ("swapped", 1.0),
    ]
    actual = [
        *common,
        ("reordered", NAN),
        ("reordered", -0.0),
        ("swapped", 2.0),
        ("swapped", 2.0),
        *[common[0]] * 2,
    ]
    comparison_df = compare_fingerprints(
        *(fingerprints(df, [col("k")]) for df in tables(expected, actual))
    )
    assert_rows_equal(
        comparison_df.select(
            "k", "n_expected", "n_actual", isnull("fingerprint_actual"), "is_equal"
        ),
        [
            (None, 1, 1, False, True),
            ("reordered", 2, 2, False, True),
            ("twice more", 1, 3, False, False),
            ("swapped", 2, 2, False, False),
            ("lost", 1, 0, True, False),
        ],
    )


def test_matching_partitions_are_filtered_out(tables, both_plans):
    dfs = tables(
        [("same", NAN), (None, 1.0), (None, 2.0)],
        [("same", NAN), (None, 1.0), ("new", 1.0)],
    )
    expected_df, actual_df = differing_partitions(*dfs, col("k"))
    assert_rows_equal(expected_df, [(None, 1.0), (None, 2.0)])
    assert_rows_equal(actual_df, [(None, 1.0), ("new", 1.0)])


def test_differing_days_are_pushed_down_as_range_filters(spark, tables, tmp_path):
    start = datetime(2025, 1, 1)
    timestamps = [
        None,
        *(
            start + timedelta(days=day, microseconds=offset)
            for day in range(300)
            for offset in (0, -1)
        ),
    ]
    is_changed = [ts is None or ts.toordinal() % 3 == 0 for ts in timestamps]
    dfs = tables(
        [(ts, False) for ts in timestamps],
        zip(timestamps, is_changed),
        "at timestamp_ntz, changed boolean",
    )
    for name, df in zip("ea", dfs):
        df.write.parquet(f"{tmp_path}/{name}")
    _, actual_df = differing_days(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in "ea"), "at"
    )
    assert_rows_equal(
        actual_df,
        [(ts, True) for ts, changed in zip(timestamps, is_changed) if changed],
    )
    assert "PushedFilters: [Or(" in get_physical_plan(actual_df)


def test_ranges_round_negative_ids_down(tables):
    dfs = tables(
        [(-1, "a"), (-7, "b"), (5, "c"), (-(2**63), "d")],
        [(-1, "x"), (-7, "b"), (5, "c")],
        "id long, v string",
    )
    assert_rows_equal(
        differing_ranges(*dfs, "id", [16, 4]),
        [(16, -16, 2, 2), (4, -4, 1, 1), (16, -(2**63), 1, 0), (4, -(2**63), 1, 0)],
    )
    with pytest.raises(ValueError, match="multiples"):
        differing_ranges(*dfs, "id", [10, 4])

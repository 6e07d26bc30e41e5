import random
from decimal import Decimal
from itertools import zip_longest

import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    canonicalize,
    is_close,
    max_matching_size,
    get_physical_plan,
    sort_key,
)
from tieout import SchemaMismatch, approx_diff, best_pairing, keyed_diff
from tieout.operators.pairing import pairing_counts, smallest_passing_tolerance
from tieout.settings import SLICE_ROWS, TILE_ROWS, configured

SPECIAL_VALUE_ROWS = [("a", NAN), ("b", INF), ("c", None), (None, 1.0)]


@pytest.mark.parametrize(
    ("expected", "actual", "statuses"),
    [
        ([("a", 1.0)], [("b", 1.0)], ["only_expected", "only_actual"]),
        ([("a", 1.0)], [("a", None)], ["mismatch"]),
        ([("a", 1.0), ("a", 2.0)], [("a", 2.0), ("a", 1.0)], ["equal", "equal"]),
        ([("a", 1.0), ("a", 1.0)], [("a", 1.0)], ["equal", "only_expected"]),
        (
            [("k24482", 1.0), ("k135566", 2.0)],
            [("k135566", 2.0), ("k24482", 1.0)],
            ["equal", "equal"],
        ),
        (SPECIAL_VALUE_ROWS, SPECIAL_VALUE_ROWS, ["equal"] * 4),
        (
            [("a", 0.0), ("a", 0.008)],
            [("a", 0.008), ("a", 0.016)],
            ["within_tolerance"] * 2,
        ),
        ([("a", 1.0)], [("a", 1.01)], ["mismatch"]),
        ([(None, None)], [], ["only_expected"]),
        ([], [], []),
    ],
)
def test_approx_diff_assigns_statuses(tables, expected, actual, statuses):
    assert_rows_equal(
        approx_diff(*tables(expected, actual)).select("status"), zip(statuses)
    )


def test_approx_diff_infers_keys_and_validates_schemas(tables, table):
    assert_rows_equal(
        approx_diff(*tables([("a",)], [("a",)], "k string")), [("equal", "a", "a")]
    )
    numeric_dfs = tables([(1,), (2,)], [(2,), (1,)], "x int")
    with pytest.raises(ValueError, match="pass keys"):
        approx_diff(*numeric_dfs)
    assert_rows_equal(
        approx_diff(*numeric_dfs, keys=[]),
        [("equal", 1, 1, True), ("equal", 2, 2, True)],
    )
    with pytest.raises(SchemaMismatch):
        approx_diff(table([], "k string, x int"), table([], "k string, x bigint"))


def test_approx_diff_handles_special_column_names(table, both_plans):
    df = table(
        [("a", "open", 1, 2.0)] * 5,
        "`a.b` string, status string, `tick``s` int, `x y` double",
    )
    assert_rows_equal(approx_diff(df, df).select("status"), [("equal",)] * 5)


def test_non_skewed_keys_are_ranked_and_paired_in_one_shuffle(tables):
    assert (
        get_physical_plan(
            approx_diff(*tables(SPECIAL_VALUE_ROWS, SPECIAL_VALUE_ROWS))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("seed", range(2))
def test_keyed_diff_matches_sorted_zip_reference(tables, both_plans, seed):
    choice = random.Random(seed).choice

    def make_rows(n: int) -> list[tuple]:
        values = [None, NAN, -INF, 0.0, -0.0, 0.004, 0.02, 5.0, 5.0, 5.0]
        return [
            (
                choice([None, 1, 1, 1, 2, n + i]),
                choice([None, "é", "z", "z"]),
                choice(values),
            )
            for i in range(n)
        ]

    def get_status(e: tuple | None, a: tuple | None) -> str:
        if e is None or a is None:
            return "only_actual" if e is None else "only_expected"
        return (
            "within_tolerance" if e[0] == a[0] and is_close(e[1], a[1]) else "mismatch"
        )

    expected, actual = make_rows(150), make_rows(140)
    expected_result = []
    for key in {row[0] for row in expected + actual}:
        ranked = (
            sorted((row[1:] for row in side if row[0] == key), key=sort_key)
            for side in (expected, actual)
        )
        expected_result += [
            (key, rank, get_status(e, a), *(e or [None] * 2), *(a or [None] * 2))
            for rank, (e, a) in enumerate(zip_longest(*ranked), start=1)
            if canonicalize(e) != canonicalize(a)
        ]
    assert_rows_equal(
        keyed_diff(*tables(expected, actual, "k int, label string, x double"), ["k"]),
        expected_result,
    )


def test_pairing_counts_per_key(tables, both_plans):
    dfs = tables(
        [(None, x) for x in (1.0, 2.0, 3.0, None)],
        [(None, 1.0), (None, 2.005), (None, None), ("b", 1.0)],
    )
    assert_rows_equal(
        pairing_counts(*dfs, ["k"], ["x"]),
        [(None, 1, 1, 1, 1, 0), ("b", 0, 0, 0, 0, 1)],
    )


def test_smallest_passing_tolerance(tables, both_plans):
    expected = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", NAN),
        (None, 2.0),
        ("short", 1.0),
        ("void", None),
    ]
    actual = [("a", 3.5), ("a", 0.75), (None, 2.0), ("short", INF)]
    assert_rows_equal(
        smallest_passing_tolerance(*tables(expected, actual), ["k"], "x"),
        [
            ("a", 2, 2, 0.5, False),
            (None, 1, 1, 0.0, True),
            ("short", 1, 0, None, False),
        ],
    )


def test_best_pairing_passes_where_sorted_order_fails(tables):
    dfs = tables(
        [("a", 1.0, 10), ("a", 1.004, 20)],
        [("a", 1.005, 10), ("a", 1.001, 20)],
        "k string, x double, y int",
    )
    assert_rows_equal(approx_diff(*dfs).select("status"), [("mismatch",)] * 2)
    assert_rows_equal(best_pairing(*dfs, ["k"], ["x", "y"]), [("a", 2, 2, 2, True)])


@pytest.mark.parametrize(("seed", "slice_rows"), [(0, 50_000), (1, 60), (2, 25)])
def test_best_pairing_matches_reference_across_block_boundaries(
    spark, tables, seed, slice_rows
):
    rng = random.Random(seed)

    def make_row(key: int | None, n_values: int) -> tuple:
        x = (
            rng.choice([None, NAN, INF, -0.0])
            if rng.random() < 0.1
            else rng.randrange(n_values) * 0.004
        )
        return (
            key,
            x,
            None if rng.random() < 0.05 else rng.randrange(4) * Decimal("0.005"),
        )

    expected, actual = (
        [make_row(None, 90) for _ in range(200)]
        + [make_row(rng.randrange(80), 6) for _ in range(200)]
        for _ in range(2)
    )
    expected_result = []
    for key in {row[0] for row in expected + actual}:
        e, a = (
            [row[1:] for row in side if row[0] == key] for side in (expected, actual)
        )
        expected_result.append(
            (
                key,
                len(e),
                len(a),
                max_matching_size(e, a),
                len(e) == len(a) == max_matching_size(e, a),
            )
        )
    with configured(spark, {SLICE_ROWS: slice_rows}):
        assert_rows_equal(
            best_pairing(
                *tables(expected, actual, "k int, x double, y decimal(9,3)"),
                ["k"],
                ["x", "y"],
            ),
            expected_result,
        )


def test_best_pairing_resolves_dense_group_without_row_level_search(spark):
    def make_df(step: int, n_outliers: int):
        x_expr = f"if(id < {n_outliers}, 1, id * {step} % 300007 / 6e6)"
        return spark.range(300_000).selectExpr(
            "'hot' AS k", f"{x_expr} AS x", "id % 2 AS n", "id % 997 / 5e4 AS y"
        )

    result = best_pairing(make_df(7919, 0), make_df(6007, 40), ["k"], ["x", "n", "y"])
    assert_rows_equal(result, [("hot", 300_000, 300_000, 299_960, False)])


def test_best_pairing_uses_sweep_for_hot_key_with_one_wide_range_measure(spark):
    def make_df(offset: float):
        return spark.range(300_000).selectExpr(
            "'hot' AS k", f"(id + {offset}D) / 1e7 AS x", "id % 7 / 1e3 AS y"
        )

    result = best_pairing(make_df(0), make_df(150_000.5), ["k"], ["x", "y"])
    assert_rows_equal(result, [("hot", 300_000, 300_000, 249_999, False)])


def test_best_pairing_matches_reference_for_each_large_group_strategy(spark, tables):
    rng = random.Random(4)

    def make_rows(offset: float) -> list[tuple]:
        def sample_discrete() -> float | None:
            return rng.choice([None, NAN, *[rng.randrange(90) * 0.005] * 20])

        sweep_rows = [
            (key, sample_discrete(), None if key else rng.choice([0.0, 0.001, INF]))
            for key in range(4)
            for _ in range(90)
        ]
        dense_rows = [
            (4, rng.uniform(0, 0.012), rng.uniform(0, 0.012)) for _ in range(300)
        ]
        return (
            sweep_rows
            + dense_rows
            + [
                (5, offset + rng.uniform(0, 0.004), rng.uniform(0, 0.012))
                for _ in range(300)
            ]
        )

    expected, actual = make_rows(0), make_rows(0.011)
    groups = (
        [[row[1:] for row in side if row[0] == key] for side in (expected, actual)]
        for key in range(6)
    )
    with configured(spark, {TILE_ROWS: 10, SLICE_ROWS: 100}):
        result = best_pairing(
            *tables(expected, actual, "k int, x double, y double"), ["k"], ["x", "y"]
        )
        assert_rows_equal(
            result.select("k", "n_paired"),
            enumerate(max_matching_size(*group) for group in groups),
        )

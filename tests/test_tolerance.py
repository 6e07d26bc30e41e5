import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, upper

from tests.support import INF, NAN, assert_rows_equal, is_close, is_within_tolerance
from tieout import matches, tolerance_flags, violation_counts, violations
from tieout.functions.neighbours import tolerance_interval
from tieout.functions.tolerance import within_tolerance
from tieout.operators.tolerance import find_tolerance_violations
from tieout.settings import configured

SCHEMA = "k string, x double, y decimal(10,3)"
CENT = Decimal("0.01")


def make_dense_rows(seed: int, keys: str) -> list[tuple]:
    """Generate rows with duplicates, few distinct keys, and values at or near tolerance and grid cell boundaries."""
    choice = random.Random(seed).choice
    doubles = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -0.004,
        0.01,
        0.07,
        0.075,
        0.08,
        0.085,
        1.0,
        1.01,
        1e300,
    ]
    decimals = [None, *map(Decimal, ["0.07", "0.08", "0.081", "0.09", "0.091"])]
    return [
        (choice([None, *keys]), choice(doubles), choice(decimals)) for _ in range(70)
    ] + [("a", 1.0, CENT)] * 5


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "one", "other", "tolerance", "flag"),
    [
        ("double", "1", "1.25", 0.25, True),
        ("double", "1.00", "1.01", 0.01, False),
        ("decimal(5,2)", "1.00", "1.01", 0.01, True),
        ("double", "NaN", "NaN", 0.01, False),
        ("double", "Infinity", "Infinity", 0.01, False),
        ("bigint", str(2**63 - 1), "-1", 0.01, False),
        ("bigint", str(2**63 - 1), str(-(2**63)), 5, False),
        ("bigint", str(2**60), str(2**60 + 2), 1, False),
        ("tinyint", "127", "-128", 255, True),
        ("decimal(38,0)", "9" * 38, "-" + "9" * 38, 1, False),
        ("decimal(38,9)", "9" * 29, "-" + "9" * 29, 1, False),
        ("decimal(38,9)", "-0.005", "0.005000001", 0.01, False),
        ("decimal(38,9)", "-0.005", "0.005", 0.01, True),
        ("decimal(38,9)", "1", None, 0.01, None),
    ],
)
def test_arithmetic_is_exact_and_never_overflows(
    spark, table, ansi, data_type, one, other, tolerance, flag
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = table([(one, other)], "a string, b string").select(
            *(col(name).cast(data_type) for name in "ab")
        )
        assert_rows_equal(
            df.select(within_tolerance(df.a, df.b, df.schema["a"].dataType, tolerance)),
            [(flag,)],
        )


@pytest.mark.parametrize("tolerance", [-0.01, NAN, INF])
def test_rejects_negative_or_non_finite_tolerance(tables, tolerance):
    with pytest.raises(ValueError, match="tolerance"):
        tolerance_flags(*tables([], []), tolerance)


def test_flags_violations_and_matches_agree_with_brute_force(tables, both_plans):
    expected = make_dense_rows(1, "aaabe")
    actual = make_dense_rows(2, "aaabz")
    pairs = [
        (*e, *a, is_within_tolerance(e[1], a[1]), is_within_tolerance(e[2], a[2], CENT))
        for e in expected
        for a in actual
        if e[0] == a[0]
    ]
    unmatched_rows = [(*e, *[None] * 5) for e in expected if e[0] == "e"]
    unmatched_rows += [
        (None, None, None, *a, None, None) for a in actual if a[0] == "z"
    ]
    input_dfs = tables(expected, actual, SCHEMA)
    assert_rows_equal(
        tolerance_flags(*input_dfs, both_sides=True), pairs + unmatched_rows
    )
    assert_rows_equal(
        tolerance_flags(*input_dfs),
        [row[:3] + row[6:] for row in pairs + unmatched_rows],
    )
    assert_rows_equal(
        violations(*input_dfs, both_sides=True),
        [row for row in pairs if False in row[6:]],
    )
    assert_rows_equal(
        matches(*input_dfs, both_sides=True), [row for row in pairs if all(row[6:])]
    )


def test_find_tolerance_violations_agrees_with_brute_force(tables, both_plans):
    expected = make_dense_rows(3, "aab")
    actual = make_dense_rows(4, "aabz")
    expected_violations = [
        (*a, "unknown_key" if a[0] == "z" else "violation")
        for a in actual
        if not any(
            e[0] == a[0] and is_close(e[1], a[1]) and is_close(e[2], a[2], CENT)
            for e in expected
        )
    ]
    assert_rows_equal(
        find_tolerance_violations(*tables(expected, actual, SCHEMA), ["k"], ["x", "y"]),
        expected_violations,
    )


def test_many_to_many_join_produces_all_pairs_per_key(spark):
    def make_scores(step: int):
        return spark.range(1000).selectExpr(
            "id",
            f"id * {step} % 9973 / 100 AS value",
            "if(id % 2 = 0, 'A', 'B') AS category",
        )

    input_dfs = make_scores(7919), make_scores(6007)
    flag_counts = dict(
        tolerance_flags(*input_dfs, keys=["category"], measures=["value"])
        .groupBy("value_equal")
        .count()
        .collect()
    )
    assert sum(flag_counts.values()) == 500_000
    counts_df = violation_counts(*input_dfs, ["category"], "value")
    assert_rows_equal(
        counts_df.select(F.sum("n_within"), F.sum("n_violations")),
        [(flag_counts[True], flag_counts[False])],
    )


def test_skewed_key_cost_scales_with_output_size_not_pair_count(spark):
    def make_df(amount_expr: str):
        return spark.range(200_000).selectExpr(
            "'hot' AS k", "id", f"double({amount_expr}) AS x"
        )

    outlier_dfs = make_df("if(id = 0, 7, id % 4 / 1000)"), make_df(
        "if(id = 1, 9, id % 3 / 1000)"
    )
    assert (
        violations(*outlier_dfs, keys=["k"], measures=["x"]).count() == 2 * 200_000 - 1
    )
    assert (
        matches(
            make_df("id"), make_df("id + 0.005"), keys=["k"], measures=["x"]
        ).count()
        == 200_000
    )

    shifted_dfs = make_df("id / 1e9"), make_df("id / 1e9 + 0.007")
    assert violations(*shifted_dfs, keys=["k"], measures=["x"]).count() == 0
    boundary_dfs = make_df("id / 1e9"), make_df("(id - 199989.5) / 1e9 + 0.01")
    assert violations(*boundary_dfs, keys=["k"], measures=["x"]).count() == sum(
        range(11)
    )


def test_dense_grid_cell_matches_rows_without_pairwise_comparison(spark):
    def make_df(x_expr: str, y_expr: str):
        return spark.range(200_000).selectExpr(
            "'hot' AS k", f"double({x_expr}) AS x", f"double({y_expr}) AS y"
        )

    expected = make_df("id / 1e7", "id % 1000 / 1e5")
    actual = make_df("id / 1e7 + if(id % 2 = 0, 0.035, 0)", "id % 999 / 1e5")
    assert (
        find_tolerance_violations(expected, actual, ["k"], ["x", "y"]).count()
        == 100_000
    )


def test_expected_table_is_scanned_once_per_batch(spark, table):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    expected = (
        spark.range(1000)
        .selectExpr("id", "1D AS x")
        .mapInArrow(count_rows, "id long, x double")
    )
    violations_df = find_tolerance_violations(
        expected,
        table([(1, 1.0), (2, 5.0), (-1, 1.0)], "id long, x double"),
        ["id"],
        ["x"],
    )
    assert_rows_equal(violations_df, [(2, 5.0, "violation"), (-1, 1.0, "unknown_key")])
    assert n_read.value == 1000


def test_bounding_box_corner_overlaps_agree_with_brute_force(tables, both_plans):
    rng = random.Random(8)

    def make_random_row() -> tuple:
        return (
            "a",
            *(rng.uniform(0, 0.2) for _ in range(2)),
            0.0,
            rng.choice([None, NAN, 0.0, 0.0, 0.0, 0.015]),
        )

    expected = [make_random_row() for _ in range(500)]
    actual = [make_random_row() for _ in range(1500)]
    expected_violations = [
        (*a, "violation")
        for a in actual
        if not any(all(map(is_close, e[1:], a[1:])) for e in expected)
    ]
    input_dfs = tables(
        expected, actual, "k string, w double, x double, y double, z double"
    )
    assert_rows_equal(
        find_tolerance_violations(*input_dfs, ["k"], list("wxyz")), expected_violations
    )


def test_keys_with_colliding_hashes_are_not_joined(tables, both_plans):
    rows = [("a", None, 1.0), (None, "a", 2.0)] * 2
    assert_rows_equal(
        violations(*tables(rows, rows, "p string, q string, x double")), []
    )


def test_join_keys_support_expressions_and_different_types(table, both_plans):
    expected = table([(1, " ab", 1.0)] * 2, "id int, `a.b` string, x double")
    actual = table([(1, "AB", 1.004)], "id bigint, `a.b` string, x double")
    flags_df = tolerance_flags(expected, actual, keys=["id", upper(trim("`a.b`"))])
    assert flags_df.columns == ["id", "a.b", "x", "x_equal"]
    assert_rows_equal(flags_df, [(1, " ab", 1.0, True)] * 2)


def test_rejects_missing_keys_and_column_name_collisions(tables):
    with pytest.raises(ValueError, match="pass keys"):
        tolerance_flags(*tables([], [], "x double"))
    with pytest.raises(ValueError, match="x_equal"):
        tolerance_flags(*tables([], [], "x double, x_equal boolean"))


@pytest.mark.parametrize(("position", "tolerance"), [(1, 0.01), (1, 0), (2, CENT)])
def test_violation_counts_agree_with_brute_force(
    tables, both_plans, position, tolerance
):
    expected = make_dense_rows(5, "aaabe")
    actual = make_dense_rows(6, "aaabz")
    expected_counts = []
    for key in {row[0] for row in expected + actual}:
        flag_counts = Counter(
            is_within_tolerance(e[position], a[position], tolerance)
            for e in expected
            for a in actual
            if e[0] == a[0] == key
        )
        expected_counts.append(
            (
                key,
                flag_counts.total(),
                flag_counts[None],
                flag_counts[True],
                flag_counts[False],
            )
        )
    assert_rows_equal(
        violation_counts(
            *tables(expected, actual, SCHEMA), ["k"], "kxy"[position], tolerance
        ),
        expected_counts,
    )


@pytest.mark.parametrize("tolerance", [0.01, 0.25, 1e-9, 3.0])
def test_interval_bounds_are_outermost_doubles_within_tolerance(table, tolerance):
    rng = random.Random(7)
    values = [
        rng.uniform(-4, 4) * tolerance * 10 ** rng.choice([-20, -3, 0, 0, 0, 2, 9, 17])
        for _ in range(3000)
    ]
    values += [
        0.0,
        tolerance,
        -tolerance,
        math.nextafter(-tolerance, 0),
        1.7976931348623157e308,
    ]
    df = table([(value,) for value in values], "x double")
    intervals_df = df.select(
        *tolerance_interval(df.x, df.schema["x"].dataType, tolerance)
    )
    for low, value, high in intervals_df.collect():
        assert high - value <= tolerance < math.nextafter(high, INF) - value
        assert value - low <= tolerance < value - math.nextafter(low, -INF)

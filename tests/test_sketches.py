from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import NAN, assert_rows_equal
from tieout.jobs.summaries import store_summaries
from tieout.operators import sketches
from tieout.operators.key_filters import key_filter, find_absent_keys


def test_approx_distinct_counts(spark, tables):
    (estimate,) = sketches.approx_distinct_diff(
        spark.range(300_000), spark.range(250_000)
    ).collect()
    assert tuple(estimate) == (
        "id",
        pytest.approx(300_000, rel=0.03),
        pytest.approx(250_000, rel=0.03),
        True,
    )
    edge_case_dfs = tables(
        [("", 0.0), (" ", -0.0), (None, NAN), (None, NAN)], [(None, 0.0), (None, 1.0)]
    )
    assert_rows_equal(
        sketches.approx_distinct_diff(*edge_case_dfs),
        [("k", 2, 0, True), ("x", 2, 2, False)],
    )


def test_approx_quantiles_are_within_rank_error_bound(spark):
    amounts = spark.range(1, 200_001).selectExpr(
        "'EUR' AS currency", "CAST(id / 10000 AS decimal(18,4)) AS amount"
    )
    result = sketches.approx_quantile_diff(
        amounts, amounts.limit(0), ["currency"], "amount", [1, 50, 99]
    ).collect()
    assert sorted(row.percentile for row in result) == [1, 50, 99]
    for row in result:
        assert abs(row.amount_expected * 10_000 - 2000 * row.percentile) <= 200
        assert row.amount_actual is None and row.gap is None


def test_approx_quantiles_preserve_decimal_precision(tables):
    max_amount = Decimal("99999999999999.9999")
    step = Decimal("0.0001")
    expected = [("huge", max_amount - n * step) for n in range(100)] + [(None, step)]
    dfs = tables(
        expected,
        [("huge", -max_amount), (None, step)],
        "currency string, amount decimal(18,4)",
    )
    median = max_amount - 50 * step
    assert_rows_equal(
        sketches.approx_quantile_diff(*dfs, ["currency"], "amount", [50]),
        [
            ("huge", 50, median, -max_amount, -max_amount - median),
            (None, 50, step, step, 0),
        ],
    )


def test_overlap_is_estimated_from_stored_sketches(spark, tmp_path):
    def make_df(group: str | None, start: int, end: int):
        return spark.range(start, end).withColumn("g", lit(group).cast("string"))

    expected = (
        make_df("equal", 0, 90_000)
        .union(make_df("third", 0, 100_000))
        .union(make_df(None, 0, 5))
    )
    actual = (
        make_df("equal", 0, 90_000)
        .union(make_df("equal", 0, 500))
        .union(make_df("third", 50_000, 150_000))
        .repartition(3)
    )
    stored_sketches = store_summaries(
        expected,
        actual,
        lambda df: sketches.row_sketches(df, [col("g")]),
        str(tmp_path),
    )
    overlaps = dict(sketches.sketch_overlap(*stored_sketches).collect())
    assert overlaps == {
        "equal": 1.0,
        "third": pytest.approx(1 / 3, abs=0.02),
        None: 0.0,
    }


def test_key_filter_reports_only_absent_keys_with_high_recall(spark, both_plans):
    filter_df = key_filter(spark.range(0, 40_000, 2).selectExpr("int(id)"), ["id"])
    absent_counts = dict(
        find_absent_keys(
            spark.range(40_000).union(spark.range(40_000)), ["id"], filter_df
        ).collect()
    )
    assert all(key % 2 for key in absent_counts) and set(absent_counts.values()) == {2}
    assert len(absent_counts) > 0.98 * 20_000
    assert filter_df.count() < 6000


def test_empty_key_filter_reports_all_keys_absent(spark):
    assert_rows_equal(
        find_absent_keys(spark.range(2), ["id"], key_filter(spark.range(0), ["id"])),
        [(0, 1), (1, 1)],
    )


def test_frequent_values_applies_exact_frequency_threshold(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS account",
        "if(id >= 97000, NULL, string(id)) AS sku",
    )
    assert_rows_equal(
        sketches.frequent_values(df, ["account", "sku"]),
        [("account", "-1", 1000), ("sku", None, 3000)],
    )

from datetime import date, datetime
from decimal import Decimal

from tests.support import INF, NAN, assert_rows_equal, get_physical_plan
from tieout.operators import profiles, totals
from tieout.warehouse.totals import compare_receivables

JAN_1, JAN_2, JAN_3 = (date(2025, 1, day) for day in (1, 2, 3))
ENTRIES_SCHEMA = "k string, booked date, amount decimal(9,2)"


def test_control_totals_include_rows_with_null_date_or_amount(tables):
    input_dfs = tables(
        [(None, JAN_2, Decimal(1)), (None, None, None)],
        [(None, JAN_3, Decimal("1.01"))],
        ENTRIES_SCHEMA,
    )
    assert_rows_equal(
        totals.control_totals(*input_dfs, ["k"], "booked", "amount").drop(
            "k", "amount_actual"
        ),
        [
            ("day", JAN_2, 1, 0, 1, False),
            ("day", JAN_3, 0, 1, 0, False),
            ("day", None, 1, 0, 0, False),
            ("month", JAN_1, 1, 1, 1, True),
            ("month", None, 1, 0, 0, False),
            ("all", None, 2, 1, 1, False),
        ],
    )


def test_document_totals_do_not_overflow(tables):
    min_long = -(2**63)
    expected = [
        ("split", 1, 4, 8),
        ("huge", 1, min_long, 0),
        ("huge", 2, min_long, 0),
        ("same", 1, None, None),
    ]
    actual = [
        ("split", 1, 1, 2),
        ("split", 9, 3, 6),
        ("huge", 1, 0, 0),
        ("same", 1, None, None),
        ("new", 1, 0, 0),
    ]
    input_dfs = tables(
        expected, actual, "invoice string, id int, quantity bigint, amount int"
    )
    assert_rows_equal(
        totals.document_total_diff(*input_dfs, ["invoice"], "id", "quantity", "amount"),
        [
            ("split", 1, 2, 8, 8, "totals_agree"),
            ("huge", 2, 1, 0, 0, "totals_differ"),
            ("new", 0, 1, 0, 0, "unexpected"),
        ],
    )


def test_variance_bridge_accounts_for_total_variance(tables):
    expected = [
        (1, 100),
        (2, 10),
        (3, 10),
        (3, 10),
        (4, 10),
        (5, 10),
        (6, None),
        (7, 7),
    ]
    actual = [(2, 10), (2, 10), (3, 10), (4, 11), (5, 11), (6, 50), (7, 7), (8, 3)]
    assert_rows_equal(
        totals.variance_bridge(
            *tables(expected, actual, "id int, amount int"),
            [],
            ["id"],
            "amount",
            tolerance=1,
        ),
        [
            ("missing", 1, -100),
            ("more_rows", 1, 10),
            ("fewer_rows", 1, -10),
            ("within_tolerance", 2, 2),
            ("changed", 1, 50),
            ("unexpected", 1, 3),
        ],
    )


def test_variance_bridge_classifies_currency_change_as_move(tables):
    expected = [(1, "EUR", 10), (2, "EUR", 5), (3, "EUR", 2), (3, "USD", 3)]
    input_dfs = tables(
        expected, [(1, None, 11), (3, "EUR", 2)], "id int, currency string, amount int"
    )
    assert_rows_equal(
        totals.variance_bridge(*input_dfs, ["currency"], ["id"], "amount").drop(
            "n_keys"
        ),
        [
            ("EUR", "moved_out", -10),
            (None, "moved_in", 11),
            ("EUR", "missing", -5),
            ("USD", "fewer_rows", -3),
        ],
    )


def test_compare_receivables_ignores_payments_without_invoice_number(
    spark, table, tmp_path
):
    for name in ("invoice_lines", "invoice_lines_vpc"):
        table([("A", 9)], "invoice_no string, net_amount int").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    table(
        [("A", 9), (None, 5), ("", 1)], "invoice_no string, amount int"
    ).write.parquet(f"{tmp_path}/payments.parquet")
    table([(None, 9)], "invoice_ref string, amount int").write.parquet(
        f"{tmp_path}/payments_vpc.parquet"
    )
    assert_rows_equal(
        compare_receivables(spark, str(tmp_path)), [("A", 0, 9, "reopened")]
    )


def test_top_gaps_rank_by_absolute_difference_then_id(tables):
    input_dfs = tables(
        [("a", 3, 5), ("a", 1, 1), ("b", 1, 7)],
        [("a", 2, 5), ("b", 1, 7)],
        "k string, id int, amount int",
    )
    top_gaps_df = totals.top_gaps(*input_dfs, ["k"], "id", "amount", n=2)
    assert_rows_equal(top_gaps_df, [("a", 1, 2, 0, 5, 5), ("a", 2, 3, 5, 0, -5)])
    assert "WindowGroupLimit" in get_physical_plan(top_gaps_df)


def test_missing_payment_reopens_balance_and_missing_charge_closes_balance(tables):
    expected = [
        ("paid", 5.0),
        ("paid", -4.995),
        ("owed", 3.0),
        (None, -1.0),
        ("same", 2.0),
        ("same", None),
    ]
    assert_rows_equal(
        totals.open_balance_diff(
            *tables(expected, [("paid", 5.0), (None, -2.0), ("same", 2.0)]), ["k"], "x"
        ),
        [
            ("paid", 5.0 - 4.995, 5.0, "reopened"),
            ("owed", 3.0, 0.0, "closed"),
            (None, -1.0, -2.0, "shifted"),
        ],
    )


def test_running_balance_reconverges_for_late_but_not_missing_entries(tables):
    amount = Decimal(5)
    expected = [
        ("late", JAN_1, amount),
        ("lost", JAN_1, amount),
        ("lost", JAN_3, amount),
        ("undated", None, amount),
    ]
    input_dfs = tables(
        expected, [("late", JAN_3, amount), ("lost", JAN_3, amount)], ENTRIES_SCHEMA
    )
    assert_rows_equal(
        totals.running_balance_divergence(*input_dfs, ["k"], "booked", "amount"),
        [("late", JAN_1, 1, 5, 0, True), ("lost", JAN_1, 2, 5, -5, False)],
    )


def test_duplicate_dimension_rows_cause_fanout_and_missing_rows_cause_orphans(tables):
    sales = [(1, 10), (2, 20), (2, 1), (3, 30), (4, 40), (None, 50)]
    fact_dfs = tables(sales, sales, "id int, amount int")
    dimension_dfs = tables(
        [(1, "x"), (2, "y"), (None, "z")],
        [(1, "x"), (1, "x"), (3, "y")],
        "id int, sector string",
    )
    assert_rows_equal(
        totals.report_parity(fact_dfs, dimension_dfs, "id", ["sector"], [], "amount"),
        [
            ("x", 1, 2, 10, 20, False),
            ("y", 2, 1, 21, 30, False),
            (None, 3, 4, 120, 111, False),
        ],
    )
    assert_rows_equal(
        totals.orphan_diff(fact_dfs, dimension_dfs, ["id"]),
        [(2, 0, 2, "introduced"), (3, 1, 0, "gone"), (4, 1, 1, "inherited")],
    )


def test_column_profiles(tables):
    input_dfs = tables(
        [("", NAN), ("", NAN), ("😀é", -0.0), (None, 0.0), (None, -INF), ("a", None)],
        [],
    )
    expected_metrics = {
        "k": {"nulls": 2, "distinct": 3, "empty": 2, "max_length": 2},
        "x": {"nulls": 1, "distinct": 3, "zeros": 2, "negatives": 1, "non_finite": 3},
    }
    assert_rows_equal(
        profiles.column_profile_diff(*input_dfs),
        [
            (column, metric, value, 0, False)
            for column, metrics in expected_metrics.items()
            for metric, value in metrics.items()
        ],
    )


def test_value_frequencies(tables):
    input_dfs = tables(
        zip(["a", "a", None, "same"]), zip(["a", "A", "same"]), "k string"
    )
    assert_rows_equal(
        profiles.value_frequency_diff(*input_dfs, ["k"]),
        [
            ("k", "a", 2, 1, "shifted"),
            ("k", None, 1, 0, "vanished"),
            ("k", "A", 0, 1, "appeared"),
        ],
    )


def test_distribution_distance_compares_values_in_native_type(tables, both_plans):
    expected = [
        ("a", 0.0, 2**60),
        ("a", 1.0, 2**60),
        ("a", NAN, None),
        (None, 1.0, None),
    ]
    actual = [("a", -0.0, 2**60 + 1), ("a", 1.0, 2**60), ("a", INF, None)]
    assert_rows_equal(
        profiles.distribution_distance(
            *tables(expected, actual, "k string, x double, n bigint"), ["x", "n"], ["k"]
        ),
        [("x", "a", 2, 2, 0.0), ("n", "a", 2, 2, 0.5), ("x", None, 1, 0, None)],
    )


def test_hotspot_lift_threshold_is_inclusive(tables):
    common_rows = [("north", datetime(2025, 1, 5, 23))] * 10 + [("south", None)] * 15
    input_dfs = tables(
        common_rows + common_rows[:5], common_rows, "depot string, at timestamp_ntz"
    )
    assert_rows_equal(
        profiles.mismatch_hotspots(*input_dfs, ["depot"], "at"),
        [("depot", "north", date(2024, 12, 30), 15, 5, 2.0)],
    )
    assert_rows_equal(
        profiles.mismatch_hotspots(input_dfs[1], input_dfs[1], ["depot"], "at"), []
    )

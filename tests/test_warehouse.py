"""Test the warehouse checks on sample data against equivalent SQL, reference implementations or error bounds."""

import math
from collections import defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    edit_distance,
    max_matching_size,
    get_physical_plan,
)
from tieout import warehouse
from tieout.warehouse import diagnosis, keys, screening, tolerance, totals
from tieout.warehouse.__main__ import CHECKS

SQL = warehouse.load_equivalent_sql()
INVOICE_LINES_SQL = "(SELECT true AS is_legacy, * FROM invoice_lines UNION ALL SELECT false, * FROM invoice_lines_vpc)"


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def ask(folder):
    """Return a function that runs a SQL query in DuckDB and fetches all rows."""
    connection = connect_duckdb(folder)
    return lambda sql: connection.execute(sql).fetchall()


@pytest.mark.parametrize("name", SQL)
def test_check_matches_equivalent_sql(spark, folder, name):
    result = CHECKS[name](spark, folder)
    assert_matches_sql(result, SQL[name], folder)
    assert not any(
        slow_operator in get_physical_plan(result)
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "check",
    [
        diagnosis.numeric_diff_causes,
        totals.control_totals,
        tolerance.violations_one_measure,
    ],
)
def test_unused_columns_are_pruned(spark, folder, check):
    assert "memo" not in get_physical_plan(check(spark, folder))


def test_best_pairing(spark, folder, ask):
    groups = defaultdict(lambda: ([], []))
    for is_legacy, invoice, sku, *measures in ask(
        f"SELECT is_legacy, invoice_no, sku, quantity, unit_price, net_amount FROM {INVOICE_LINES_SQL}"
    ):
        groups[invoice, sku][not is_legacy].append(measures)
    group_counts = [
        (*key, len(expected), len(actual), max_matching_size(expected, actual))
        for key, (expected, actual) in groups.items()
    ]
    assert_rows_equal(
        tolerance.best_pairing(spark, folder),
        [(*row, row[2] == row[3] == row[4]) for row in group_counts],
    )


def test_relink_accounts(spark, folder, ask):
    unmatched_sql = "SELECT account_id, address.postcode, lower(account_name) FROM {} ANTI JOIN {} USING (account_id)"
    old_accounts, new_accounts = (
        [row for row in ask(unmatched_sql.format(*table_names)) if None not in row]
        for table_names in (("accounts", "accounts_vpc"), ("accounts_vpc", "accounts"))
    )
    expected_rows = []
    for old_id, old_postcode, old_name in old_accounts:
        distances = (
            (edit_distance(old_name, new_name), new_id)
            for new_id, new_postcode, new_name in new_accounts
            if new_postcode == old_postcode
        )
        if candidates := sorted(pair for pair in distances if pair[0] <= 3):
            expected_rows.append(
                (
                    old_id,
                    candidates[0][1],
                    candidates[0][0],
                    len({new_id for _, new_id in candidates}),
                )
            )
    assert expected_rows
    assert_rows_equal(keys.relink_accounts(spark, folder), expected_rows)


def test_json_content_diff_covers_all_changed_strings(spark, folder, ask):
    changed_ids = ask(
        "SELECT account_id FROM accounts e JOIN accounts_vpc a USING (account_id) GROUP BY account_id"
        " HAVING count(*) = 1 AND bool_or(e.prefs IS DISTINCT FROM a.prefs)"
    )
    assert_rows_equal(
        diagnosis.json_content_diff(spark, folder).select("account_id"), changed_ids
    )


def test_approx_distinct_counts_are_within_error_bound(spark, folder, ask):
    for name, *estimates, _ in screening.compare_approx_distinct_counts(
        spark, folder
    ).collect():
        exact_counts = ask(
            f"SELECT count(DISTINCT {name}) FROM {INVOICE_LINES_SQL} GROUP BY is_legacy ORDER BY is_legacy DESC"
        )
        assert estimates == pytest.approx([n for (n,) in exact_counts], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder, ask):
    amounts = dict(
        ask(
            "SELECT currency, list(net_amount ORDER BY net_amount)"
            " FROM invoice_lines WHERE net_amount IS NOT NULL GROUP BY currency"
        )
    )
    for row in (
        screening.compare_approx_quantiles(spark, folder)
        .filter("amount_expected IS NOT NULL")
        .collect()
    ):
        n = len(amounts[row.currency])
        ranks = [
            rank
            for rank, amount in enumerate(amounts[row.currency], 1)
            if amount == row.amount_expected
        ]
        assert any(
            abs(rank - n * row.percentile / 100) <= 1 + n / 1000 for rank in ranks
        )


def test_row_overlap_estimate_is_within_error_bound(spark, folder, ask):
    overlap_sql = f"(SELECT * EXCLUDE (is_legacy), count(DISTINCT is_legacy) - 1 AS is_shared FROM {INVOICE_LINES_SQL} GROUP BY ALL)"
    exact_overlap = dict(
        ask(
            f"SELECT date_trunc('month', booked_at)::DATE, avg(is_shared) FROM {overlap_sql} GROUP BY 1"
        )
    )
    assert dict(
        screening.estimate_row_overlap(spark, folder).collect()
    ) == pytest.approx(exact_overlap, abs=0.02)


def test_detect_missing_keys_has_high_recall_and_no_false_positives(spark, folder, ask):
    unmatched_keys = ask(
        f"SELECT line_id, if(bool_or(is_legacy), 'expected', 'actual'), count(*) FROM {INVOICE_LINES_SQL}"
        " GROUP BY line_id HAVING count(DISTINCT is_legacy) = 1"
    )
    detected_keys = screening.detect_missing_keys(spark, folder).collect()
    assert set(detected_keys) <= set(unmatched_keys) and len(
        detected_keys
    ) >= 0.97 * len(unmatched_keys)

import math
import re
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

from tests.support import INF, NAN, assert_rows_equal
from tieout.jobs.rule_checks import RuleCheck


def reference_violations(baseline: tuple, actual: tuple) -> dict[str, int]:
    """Infer rules from a column's baseline values and return each rule's violation count in `actual`."""

    def to_pattern(text: str) -> str:
        return re.sub("[0-9]+", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", text)))

    def filter_finite(counts: Counter) -> list:
        return [
            value
            for value in counts.elements()
            if not isinstance(value, float) or math.isfinite(value)
        ]

    first_non_null = next((value for value in baseline if value is not None), None)
    violations = {} if None in baseline else {"not_null": actual.count(None)}
    if type(first_non_null) not in (int, float, Decimal, date, datetime, str):
        return violations
    baseline_counts, actual_counts = (
        Counter(value for value in side if value is not None)
        for side in (baseline, actual)
    )
    if (
        type(first_non_null) in (int, str)
        and len(baseline_counts) == baseline_counts.total()
    ):
        violations["unique"] = sum(n for n in actual_counts.values() if n > 1)
    if type(first_non_null) is str:
        patterns = set(map(to_pattern, baseline_counts))
        violations["known_shape"] = sum(
            n for value, n in actual_counts.items() if to_pattern(value) not in patterns
        )
        if (
            100 * sum(n == 1 for n in baseline_counts.values())
            <= baseline_counts.total()
        ):
            violations["known_value"] = sum(
                n for value, n in actual_counts.items() if value not in baseline_counts
            )
    elif finite_values := filter_finite(baseline_counts):
        low, high = min(finite_values), max(finite_values)
        violations["range"] = sum(
            not low <= value <= high for value in filter_finite(actual_counts)
        )
    return violations


def test_stored_rules_quarantine_invalid_rows_and_clean_run_clears_quarantine(
    spark, table, tmp_path
):
    schema = "id int, `the.code` string, x double, at timestamp, void string"
    # This hour occurs twice in the session time zone because of the DST transition.
    ambiguous_ts = datetime(2025, 11, 2, 6, 30, tzinfo=UTC)
    baseline_df = table(
        [
            (n, "Ab-1", [0.1, 0.3, INF, None][n % 4], ambiguous_ts, None)
            for n in range(8)
        ],
        schema,
    )
    RuleCheck(spark, str(tmp_path)).learn(baseline_df)

    job = RuleCheck(spark, str(tmp_path))
    rows = [
        *[(1, "Ab-1", NAN)] * 2,
        (2, "XYz-77", -INF),
        (3, "é", 0.1 + 0.2),
        (9, None, None),
        (4, "Ab-1", 0.3),
    ]
    counts = job.check(table([(*row, ambiguous_ts, "new") for row in rows], schema))
    assert_rows_equal(
        counts.filter("n_violations = 0"),
        [("id", "not_null", 0), ("at", "not_null", 0), ("at", "range", 0)],
    )
    assert_rows_equal(
        job.quarantine.read().select("id", "broken_rules.rule"),
        [(1, ["unique"])] * 2
        + [
            (2, ["known_value"]),
            (3, ["known_shape", "known_value", "range"]),
            (9, ["range", "not_null"]),
        ],
    )
    assert (
        job.check(baseline_df).filter("n_violations > 0").isEmpty()
        and job.quarantine.read().isEmpty()
    )


def test_learns_no_rules_from_empty_table(spark, table, tmp_path):
    job = RuleCheck(spark, str(tmp_path))
    job.learn(table([], "x double"))
    assert job.check(table([(None,)], "x double")).isEmpty()

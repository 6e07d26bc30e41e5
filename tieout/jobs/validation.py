"""Validate a pair of tables by schema, row count, exact match, and match within tolerance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.columns import numeric_columns, other_columns
from tieout.functions.comparable import make_comparable
from tieout.functions.digest import digests_match, with_digest
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, parse_tolerance
from tieout.jobs.exports import APPROX, Exports, Findings, export_pairing
from tieout.operators.basic import row_counts
from tieout.operators.pairing import PASSING_STATUSES, approx_diff
from tieout.operators.schema import (
    STRICT,
    SchemaMismatch,
    SchemaRules,
    require_same_schema,
    schemas_equal,
)
from tieout.plans.scratch import scratch_scope, small_table
from tieout.plans.sides import side_sign, union_sides

CHECKS = ("schema", "row_count", "exact", "approx")
# The exact check is informational: a table can be signed off if its differences are within tolerance.
REQUIRED_CHECKS = ("schema", "row_count", "approx")
REPORT_SCHEMA = "check_name string, status string, n_expected bigint, n_actual bigint, detail string"


class ValidationFailed(AssertionError):
    """Raised when a required check does not pass."""


class CheckResult(NamedTuple):
    """One report row. Counts refer to columns for `schema`, rows for `row_count`, and mismatched rows otherwise."""

    check_name: str
    status: str
    n_expected: int | None = None
    n_actual: int | None = None
    detail: str | None = None


@dataclass(frozen=True)
class Criteria:
    """Pass criteria for validation. Rows are matched on `keys`, which defaults to all non-numeric columns."""

    tolerance: Tolerance = DEFAULT_TOLERANCE
    keys: Sequence[str] | None = None
    schema_rules: SchemaRules = STRICT

    def __post_init__(self) -> None:
        parse_tolerance(self.tolerance)

    def keys_of(self, df: DataFrame) -> Sequence[str]:
        """Return the join keys used to match the rows of `df`."""
        return (
            other_columns(df, numeric_columns(df)) if self.keys is None else self.keys
        )

    def pair_rows(
        self, expected: DataFrame, actual: DataFrame, n_rows: int
    ) -> DataFrame:
        """Run `approx_diff` with these criteria. `n_rows` is the combined row count of both tables."""
        return approx_diff(
            expected,
            actual,
            self.tolerance,
            self.keys_of(expected),
            self.schema_rules,
            n_rows,
        )


DEFAULT_CRITERIA = Criteria()
NO_EXPORTS = Exports()


def validate_pair(
    expected: DataFrame,
    actual: DataFrame,
    exports: Exports = NO_EXPORTS,
    criteria: Criteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Run all `CHECKS`, export the differences, and return a report with one `CheckResult` per check."""
    return small_table(
        expected.sparkSession,
        run_checks(expected, actual, exports, criteria),
        REPORT_SCHEMA,
    )


@scratch_scope()
def run_checks(
    expected: DataFrame, actual: DataFrame, exports: Exports, criteria: Criteria
) -> list[CheckResult]:
    """Run the checks for `validate_pair`. A schema mismatch skips the data checks; a row count mismatch does not."""
    column_counts = len(expected.columns), len(actual.columns)
    n_expected, n_actual, counts_equal = row_counts(expected, actual).first()
    row_count_result = CheckResult(
        "row_count", "pass" if counts_equal else "fail", n_expected, n_actual
    )
    try:
        require_same_schema(expected, actual, criteria.schema_rules)
    except SchemaMismatch as mismatch:
        clear_exports(expected.sparkSession, exports)
        skipped = (
            CheckResult(name, "skipped", detail="The schemas differ")
            for name in ("exact", "approx")
        )
        return [
            CheckResult("schema", "fail", *column_counts, str(mismatch)),
            row_count_result,
            *skipped,
        ]

    expected = make_comparable(expected)
    actual = make_comparable(actual)
    n_rows = n_expected + n_actual
    if counts_equal and _multisets_equal(expected, actual, expected.columns):
        # Fast path: equal tables need one scan and no shuffle. Continue with empty inputs just to clear the exports.
        expected = expected.limit(0)
        actual = actual.limit(0)
        n_rows = 0
    exact, approx = export_pairing(
        criteria.pair_rows(expected, actual, n_rows), expected.columns, exports
    )
    return [
        CheckResult("schema", "pass", *column_counts),
        row_count_result,
        _build_check_result("exact", exact),
        _build_check_result("approx", approx),
    ]


def passes_required_checks(
    expected: DataFrame, actual: DataFrame, criteria: Criteria = DEFAULT_CRITERIA
) -> bool:
    """Return whether all `REQUIRED_CHECKS` pass. Rows are paired only if the cheaper checks are inconclusive."""
    if not schemas_equal(expected, actual, criteria.schema_rules):
        return False
    n_expected, n_actual, counts_equal = row_counts(expected, actual).first()
    if not counts_equal:
        return False
    expected = make_comparable(expected)
    actual = make_comparable(actual)
    if _multisets_equal(expected, actual, expected.columns):
        return True
    if not _multisets_equal(expected, actual, criteria.keys_of(expected)):
        return False
    return (
        criteria.pair_rows(expected, actual, n_expected + n_actual)
        .filter(~col("status").isin(*PASSING_STATUSES))
        .isEmpty()
    )


def assert_valid(report: DataFrame) -> None:
    """Raise `ValidationFailed` unless all `REQUIRED_CHECKS` in the report pass. Errors count as failures."""
    failures = report.filter(
        col("check_name").isin(*REQUIRED_CHECKS) & (col("status") != "pass")
    ).collect()
    if failures:
        lines = (
            " ".join(str(value) for value in row if value is not None)
            for row in failures
        )
        raise ValidationFailed("\n".join(["Validation failed:", *lines]))


def clear_exports(spark: SparkSession, exports: Exports) -> None:
    """Clear stale exports from a previous run when a table pair cannot be compared."""
    for kind in ("expected", "actual", APPROX):
        exports.blank(spark, kind)


def _multisets_equal(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str]
) -> bool:
    hashed_df = with_digest(union_sides(expected, actual, columns), columns)
    return hashed_df.agg(digests_match(side_sign())).first()[0]


def _build_check_result(check_name: str, findings: Findings) -> CheckResult:
    counts = findings.n_expected, findings.n_actual
    return CheckResult(check_name, "fail" if any(counts) else "pass", *counts)

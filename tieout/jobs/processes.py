"""Validate all tables affected by a named process, such as a nightly pipeline.

In these jobs, the migrated table is the expected side and the legacy table is the actual side.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tieout.functions.comparable import make_comparable
from tieout.jobs.exports import Exports, export_exact_diff
from tieout.jobs.validation import (
    CHECKS,
    DEFAULT_CRITERIA,
    NO_EXPORTS,
    REPORT_SCHEMA,
    CheckResult,
    Criteria,
    clear_exports,
    passes_required_checks,
    run_checks,
)
from tieout.operators.schema import STRICT, SchemaRules, schemas_equal
from tieout.plans.scratch import scratch_scope, small_table
from tieout.session import run_concurrently
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Migration, TableNotFound

PROGRESS_SCHEMA = "table_name string, attempt int, verdict string, n_missing bigint, n_unexpected bigint"
SIGNOFF_SCHEMA = "process_name string, n_passed bigint, n_failed bigint, n_error bigint, ready boolean"

log = logging.getLogger(__name__)


def read_processes(config_df: DataFrame) -> dict[str, list[str]]:
    """Map each `process_name` to its deduplicated `table_name` values, ordered by `list_position`."""
    processes: dict[str, dict[str, None]] = {}
    for process, _, table in sorted(
        config_df.select("process_name", "list_position", "table_name").collect()
    ):
        processes.setdefault(process, {})[table] = None
    return {process: list(tables) for process, tables in processes.items()}


def validate_tables(
    migration: Migration,
    tables: Sequence[str],
    exports: Exports = NO_EXPORTS,
    criteria: Criteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Run the `validate_pair` checks on each distinct table and return one report with a `table_name` column.

    Each table has its own exports. A missing or unreadable table gets status `error` and does not stop the others.
    """

    def validate_table(table: str) -> list[CheckResult]:
        table_exports = exports.for_table(table)
        try:
            legacy_df, migrated_df = migration.read_pair(table)
            return run_checks(migrated_df, legacy_df, table_exports, criteria)
        except Exception as error:
            detail = _report_error(table, error)
            clear_exports(migration.spark, table_exports)
            return [CheckResult(name, "error", detail=detail) for name in CHECKS]

    tables = list(dict.fromkeys(tables))
    reports = run_concurrently(
        migration.spark, [partial(validate_table, table) for table in tables]
    )
    rows = [
        (table, *result)
        for table, results in zip(tables, reports)
        for result in results
    ]
    return small_table(migration.spark, rows, f"table_name string, {REPORT_SCHEMA}")


def sign_off(
    migration: Migration,
    processes: Mapping[str, Sequence[str]],
    criteria: Criteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Count the tables that pass, fail or are missing a side per process, and report if it is `ready` for cutover.

    Tables shared by multiple processes are validated only once.
    """

    def validate_table(table: str) -> str:
        try:
            legacy_df, migrated_df = migration.read_pair(table)
            return (
                "passed"
                if passes_required_checks(migrated_df, legacy_df, criteria)
                else "failed"
            )
        except Exception as error:
            _report_error(table, error)
            return "absent" if isinstance(error, TableNotFound) else "failed"

    tables = sorted(
        {table for process_tables in processes.values() for table in process_tables}
    )
    statuses = dict(
        zip(
            tables,
            run_concurrently(
                migration.spark, [partial(validate_table, table) for table in tables]
            ),
        )
    )
    status_counts = {
        process: Counter(statuses[table] for table in set(process_tables))
        for process, process_tables in processes.items()
    }
    rows = [
        (
            name,
            counts["passed"],
            counts["failed"],
            counts["absent"],
            counts["passed"] == counts.total(),
        )
        for name, counts in status_counts.items()
    ]
    return small_table(migration.spark, rows, SIGNOFF_SCHEMA)


def resume_validation(
    migration: Migration,
    tables: Sequence[str],
    report_path: str,
    exports: Exports = NO_EXPORTS,
    max_tables: int | None = None,
    rules: SchemaRules = STRICT,
) -> DataFrame:
    """Run the exact check, in order, on tables not yet in the stored report, and return the report.

    Each table is checkpointed once its exports are complete, with the `attempt` number and a `verdict`: `error` (a
    side is missing), `schema_drift`, `different` or `equal`. An attempt ends after `max_tables` tables or on a
    crash; the next attempt needs only the report to resume.
    """
    spark = migration.spark
    report = StoredTable(
        spark, report_path, schema=small_table(spark, [], PROGRESS_SCHEMA).schema
    )
    attempt_by_table = dict(report.read().select("table_name", "attempt").collect())
    attempt = max(attempt_by_table.values(), default=0) + 1
    pending = [
        table for table in dict.fromkeys(tables) if table not in attempt_by_table
    ]
    for table in pending[:max_tables]:
        result = _run_exact_check(migration, table, exports.for_table(table), rules)
        report.update(small_table(spark, [(table, attempt, *result)], PROGRESS_SCHEMA))
    return report.read()


@scratch_scope()
def _run_exact_check(
    migration: Migration, table: str, exports: Exports, rules: SchemaRules
) -> tuple[str, int | None, int | None]:
    try:
        legacy_df, migrated_df = migration.read_pair(table)
    except TableNotFound as error:
        _report_error(table, error)
        clear_exports(migration.spark, exports)
        return "error", None, None
    if not schemas_equal(migrated_df, legacy_df, rules):
        clear_exports(migration.spark, exports)
        return "schema_drift", None, None
    _, n_missing, n_unexpected = export_exact_diff(
        make_comparable(migrated_df), make_comparable(legacy_df), exports
    )
    return (
        "different" if n_missing or n_unexpected else "equal",
        n_missing,
        n_unexpected,
    )


def _report_error(table: str, error: Exception) -> str:
    """Log why a table could not be validated and return the first line of the error message."""
    message = str(error).partition("\n")[0]
    log.error(
        "Could not check %s: %s",
        table,
        message,
        exc_info=not isinstance(error, TableNotFound),
    )
    return message

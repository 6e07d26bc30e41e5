"""Validate migrated tables against their legacy originals.

Exit status: 0 if everything passes, 1 for bad options or an unknown process, 2 if a validation fails.
Options can be kept in a file, one per line, and passed as @FILE.
"""

import argparse
import sys
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.tolerance import DEFAULT_TOLERANCE, parse_tolerance
from tieout.jobs.exports import Exports
from tieout.jobs.processes import (
    read_processes,
    resume_validation,
    sign_off,
    validate_tables,
)
from tieout.jobs.validation import (
    Criteria,
    ValidationFailed,
    assert_valid,
    validate_pair,
)
from tieout.operators.schema import SchemaRules
from tieout.session import session_builder
from tieout.sources import files
from tieout.sources.tables import (
    DEFAULT_SUFFIX,
    CatalogSource,
    ConnectorSource,
    FolderSource,
    Migration,
    TableNotFound,
    TableSource,
)

PASSED, BAD_OPTIONS, FAILED = 0, 1, 2
EXPORT_FORMATS = ("csv", "json", "orc", "parquet")


class Parser(argparse.ArgumentParser):
    """Argument parser that exits with `BAD_OPTIONS` on usage errors, since argparse's default collides with `FAILED`."""

    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(BAD_OPTIONS, f"{self.prog}: {message}\n")


class _InvalidOptionError(ValueError):
    """Raised for an invalid option that can only be detected by reading the configuration."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    sources = (
        _source(spark, prefix, options)
        for prefix in (options.source_prefix, options.target_prefix)
    )
    try:
        options.run(Migration(*sources, options.suffix), options)
    except _InvalidOptionError as error:
        parser.error(str(error))
    except (ValidationFailed, TableNotFound) as error:
        print(error, file=sys.stderr)
        return FAILED
    return PASSED


def _run_pair(migration: Migration, options: argparse.Namespace) -> None:
    expected = migration.target.read(options.expected_table)
    actual = migration.source.read(options.actual_table)
    assert_valid(
        _shown(
            validate_pair(
                expected,
                actual,
                _build_exports(options),
                _build_criteria(options, options.keys),
            )
        )
    )


def _run_process(migration: Migration, options: argparse.Namespace) -> None:
    assert_valid(
        _shown(
            validate_tables(
                migration,
                _get_process_tables(migration, options),
                _build_exports(options),
                _build_criteria(options),
            )
        )
    )


def _run_resume(migration: Migration, options: argparse.Namespace) -> None:
    tables = _get_process_tables(migration, options)
    schema_rules = _build_criteria(options).schema_rules
    exports = Exports(
        files.child_path(options.output_path, "tables"), options.export_format
    )
    report_path = files.child_path(options.output_path, "report")
    report = _shown(
        resume_validation(
            migration, tables, report_path, exports, options.max_tables, schema_rules
        )
    )
    equal_tables = {
        row.table_name for row in report.filter("verdict = 'equal'").collect()
    }
    if unresolved_tables := [table for table in tables if table not in equal_tables]:
        raise ValidationFailed(
            f"Not found equal so far: {', '.join(unresolved_tables)}"
        )


def _run_signoff(migration: Migration, options: argparse.Namespace) -> None:
    report = _shown(
        sign_off(
            migration, _load_processes(migration, options), _build_criteria(options)
        )
    )
    if blocked_processes := [
        row.process_name for row in report.filter("NOT ready").collect()
    ]:
        raise ValidationFailed(f"Not ready: {', '.join(blocked_processes)}")


def _source(
    spark: SparkSession, prefix: str, options: argparse.Namespace
) -> TableSource:
    reader_options = dict(options.option)
    if not options.format:
        return CatalogSource(spark, prefix, reader_options)
    if options.table_option:
        return ConnectorSource(
            spark, prefix, reader_options, options.format, options.table_option
        )
    return FolderSource(spark, prefix or ".", reader_options, options.format)


def _load_processes(
    migration: Migration, options: argparse.Namespace
) -> dict[str, list[str]]:
    try:
        return read_processes(migration.source.read(options.process_table))
    except TableNotFound as error:
        raise _InvalidOptionError(error) from error


def _get_process_tables(migration: Migration, options: argparse.Namespace) -> list[str]:
    processes = _load_processes(migration, options)
    if options.process_name not in processes:
        raise _InvalidOptionError(
            f"Unknown process {options.process_name}; there are {', '.join(processes)}"
        )
    return processes[options.process_name]


def _build_exports(options: argparse.Namespace) -> Exports:
    return Exports(options.output_path, options.export_format)


def _build_criteria(
    options: argparse.Namespace, keys: Sequence[str] | None = None
) -> Criteria:
    return Criteria(
        options.threshold,
        keys,
        SchemaRules(options.ignore_nullable, options.ignore_metadata),
    )


def _shown(report: DataFrame) -> DataFrame:
    report.show(report.count(), truncate=False)
    return report


def threshold(text: str) -> float:
    """Parse and validate a tolerance passed on the command line."""
    return float(parse_tolerance(float(text)))


def reader_option(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE reader option passed on the command line."""
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_argument = common_parser.add_argument_group("settings").add_argument
    add_argument(
        "--source-prefix",
        default="",
        help="catalog namespace or folder of the legacy tables",
    )
    add_argument(
        "--target-prefix",
        default="",
        help="catalog namespace or folder of the migrated tables",
    )
    add_argument(
        "--suffix",
        default=DEFAULT_SUFFIX,
        help="ending of a migrated table's name (default: %(default)s)",
    )
    add_argument(
        "--format", help="read <prefix>/<name>.<format> instead of catalog tables"
    )
    add_argument(
        "--table-option",
        help="take --format for a connector that is given <prefix>.<name> in this option",
    )
    add_argument(
        "--option",
        type=reader_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's reader",
    )
    add_argument(
        "--process-table",
        default="process_tables",
        help="legacy table that lists each process's tables",
    )
    add_argument(
        "--export-format",
        choices=EXPORT_FORMATS,
        default="csv",
        help="for the differences (default: %(default)s)",
    )
    add_argument(
        "--ignore-nullable",
        action="store_true",
        help="let schemas differ in nullability",
    )
    add_argument(
        "--ignore-metadata",
        action="store_true",
        help="let schemas differ in comments and other metadata",
    )

    parser = Parser("tieout", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True)
    pair = subparsers.add_parser(
        "pair", parents=[common_parser], help="validate one pair of tables"
    )
    process = subparsers.add_parser(
        "process", parents=[common_parser], help="validate all tables of a process"
    )
    resume = subparsers.add_parser(
        "resume",
        parents=[common_parser],
        help="check a process exactly, across restarts",
    )
    signoff = subparsers.add_parser(
        "signoff",
        parents=[common_parser],
        help="say which processes can be switched over",
    )

    pair.add_argument(
        "--expected-table", required=True, help="its name under the target prefix"
    )
    pair.add_argument(
        "--actual-table", required=True, help="its name under the source prefix"
    )
    pair.add_argument(
        "--keys",
        nargs="+",
        help="columns that line rows up (default: the non-numeric ones)",
    )
    for command in (process, resume):
        command.add_argument("--process-name", required=True)
    resume.add_argument("--max-tables", type=int, help="stop after this many tables")
    for command in (pair, process, resume):
        command.add_argument(
            "--output-path",
            required=command is resume,
            help="folder for the differences",
        )
    for command in (pair, process, signoff):
        command.add_argument(
            "--threshold",
            type=threshold,
            help="absolute tolerance (default: %(default)s)",
        )
    for command, handler in (
        (pair, _run_pair),
        (process, _run_process),
        (resume, _run_resume),
        (signoff, _run_signoff),
    ):
        command.set_defaults(run=handler, threshold=DEFAULT_TOLERANCE)
    return parser

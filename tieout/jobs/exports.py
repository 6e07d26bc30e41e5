"""Checks that count mismatches, preview a sample, and export all mismatched rows to files."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, zeroifnull
from pyspark.sql.types import StructType

from tieout.functions.columns import quote_all
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tieout.operators.exact import COUNT_DIFF, diff_row_counts
from tieout.operators.pairing import PASSING_STATUSES
from tieout.operators.schema import STRICT, SchemaRules, require_same_schema
from tieout.operators.tolerance import violations
from tieout.plans.repeat import repeat_rows
from tieout.plans.scratch import materialize_and_measure, union_all
from tieout.plans.sides import ACTUAL, EXPECTED, SIDES, suffixed
from tieout.session import run_concurrently
from tieout.sources import files
from tieout.sources.csv_export import read_csv, write_csv

APPROX = "approx"

_console_lock = threading.Lock()


@dataclass(frozen=True)
class Exports:
    """Export settings. Each kind of diff is written to its own subfolder of `folder`; None disables file output.

    `format` is `csv` (see `tieout.sources.csv_export`) or any other format Spark can write, such as `parquet`.
    """

    folder: str | None = None
    format: str = "csv"
    preview_rows: int = 10
    title: str = "differences"

    def for_table(self, name: str) -> "Exports":
        """Return a copy of these settings with a subfolder unique to the table."""
        return replace(
            self, folder=self.folder and files.child_path(self.folder, name), title=name
        )

    def publish(self, kind: str, df: DataFrame, n_rows: int) -> None:
        """Overwrite the `kind` export with `df`, even if it is empty, and print a preview."""
        if self.folder:
            self._write(kind, df)
        if self.preview_rows:
            with _console_lock:
                print(f"{self.title}/{kind}: {n_rows or 'no'} mismatching rows")
                if n_rows:
                    df.show(self.preview_rows)

    def blank(self, spark: SparkSession, kind: str) -> None:
        """Clear any stale `kind` export so it is not mistaken for the result of a check that could not run."""
        if self.folder and files.exists(spark, files.child_path(self.folder, kind)):
            self._write(kind, spark.range(0).toDF("not_compared"))

    def read(self, spark: SparkSession, kind: str, schema: StructType) -> DataFrame:
        """Read the `kind` export with the given schema."""
        path = files.child_path(self.folder, kind)
        if self.format == "csv":
            return read_csv(spark, path, schema)
        return (
            spark.read.format(self.format).schema(schema).load(files.escape_glob(path))
        )

    def _write(self, kind: str, df: DataFrame) -> None:
        path = files.child_path(self.folder, kind)
        if self.format == "csv":
            write_csv(df, path)
        else:
            df.write.format(self.format).mode("overwrite").save(path)


class Findings(NamedTuple):
    """The materialized mismatched `rows` from a check, and the number of affected rows on each side."""

    rows: DataFrame
    n_expected: int
    n_actual: int


def export_exact_diff(
    expected: DataFrame, actual: DataFrame, exports: Exports
) -> Findings:
    """Export unmatched rows, including duplicates, as `expected` and `actual`. Return `diff_row_counts` findings."""
    excess_counts = {EXPECTED: col(COUNT_DIFF), ACTUAL: -col(COUNT_DIFF)}
    totals = {
        side: zeroifnull(F.sum(greatest(count, lit(0))))
        for side, count in excess_counts.items()
    }
    diff_df, metrics = materialize_and_measure(
        diff_row_counts(expected, actual), largest=F.max(F.abs(COUNT_DIFF)), **totals
    )

    def export_side(side: str) -> None:
        side_df = diff_df.withColumn(COUNT_DIFF, excess_counts[side]).filter(
            col(COUNT_DIFF) > 0
        )
        exports.publish(
            side,
            repeat_rows(side_df, COUNT_DIFF, metrics["largest"] or 0),
            metrics[side],
        )

    run_concurrently(
        expected.sparkSession, [partial(export_side, side) for side in SIDES]
    )
    return Findings(diff_df, metrics[EXPECTED], metrics[ACTUAL])


def read_exact_diff(
    spark: SparkSession, exports: Exports, schema: StructType, side_column: str = "side"
) -> DataFrame:
    """Read the output of `export_exact_diff` with the given schema, labeling each row with its source side."""
    return union_all(
        exports.read(spark, side, schema).select(lit(side).alias(side_column), "*")
        for side in SIDES
    )


def export_pairing(
    pairs: DataFrame, columns: Sequence[str], exports: Exports
) -> tuple[Findings, Findings]:
    """Derive the exact and approximate findings from one `approx_diff` of two tables with the given `columns`.

    Unmatched rows and failing pairs are exported as `approx`. Equal pairs cancel out, so the exact diff is computed
    from the remaining pairs, which avoids a second shuffle of the full tables.
    """
    status = col("status")
    is_failure = ~status.isin(*PASSING_STATUSES)
    has_side = {EXPECTED: status != "only_actual", ACTUAL: status != "only_expected"}
    failure_counts = {side: count_if(is_failure & has_side[side]) for side in SIDES}
    unequal_df, metrics = materialize_and_measure(
        pairs.filter(status != "equal"), n=count_if(is_failure), **failure_counts
    )

    side_dfs = (
        unequal_df.filter(has_side[side])
        .select(*quote_all(suffixed(columns, side)))
        .toDF(*columns)
        for side in SIDES
    )
    approx = Findings(unequal_df.filter(is_failure), metrics[EXPECTED], metrics[ACTUAL])
    tasks = partial(export_exact_diff, *side_dfs, exports), partial(
        exports.publish, APPROX, approx.rows, metrics["n"]
    )
    exact, _ = run_concurrently(pairs.sparkSession, tasks)
    return exact, approx


def export_violations(
    expected: DataFrame,
    actual: DataFrame,
    exports: Exports,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    rules: SchemaRules = STRICT,
) -> Findings:
    """Export the `violations` among all pairs with matching keys as `approx`, inferring column roles from types."""
    require_same_schema(expected, actual, rules)
    violations_df, metrics = materialize_and_measure(
        violations(expected, actual, tolerance), n_pairs=F.count("*")
    )
    exports.publish(APPROX, violations_df, metrics["n_pairs"])
    return Findings(violations_df, metrics["n_pairs"], metrics["n_pairs"])

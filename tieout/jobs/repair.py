"""Repair a working copy of a table, modifying only the keys that fail validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tieout.functions.columns import require_distinct_names
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tieout.jobs.validation import ValidationFailed
from tieout.operators.changes import (
    apply_changeset,
    repair_changeset,
    find_keys_to_repair,
)
from tieout.plans.scratch import materialize_and_measure
from tieout.sources.stored_table import StoredTable

REPAIRED_COL = "repaired"


def repair_copy(
    expected: DataFrame,
    actual: DataFrame,
    path: str,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Merge the `repair_changeset` into the working table at `path`, then revalidate and return the table.

    The table is initialized from `actual` if it does not exist. Rows from `expected` are flagged in `REPAIRED_COL`.
    The repair is atomic: a crash leaves the table either unchanged or fully repaired, and a rerun completes the job.
    """
    require_distinct_names([*actual.columns, REPAIRED_COL])
    working_table = StoredTable(expected.sparkSession, path)
    if not working_table.exists():
        working_table.replace(actual.withColumn(REPAIRED_COL, lit(False)))

    current_df = working_table.read()
    changes_df = repair_changeset(
        expected, current_df.drop(REPAIRED_COL), keys, measures, tolerance
    )
    changes_df, metrics = materialize_and_measure(changes_df, n_changes=count("*"))
    if not metrics["n_changes"]:
        return current_df
    working_table.replace(
        apply_changeset(
            current_df, changes_df.withColumn(REPAIRED_COL, lit(True)), keys
        )
    )

    repaired_df = working_table.read()
    if n_invalid_keys := find_keys_to_repair(
        expected, repaired_df.drop(REPAIRED_COL), keys, measures, tolerance
    ).count():
        raise ValidationFailed(
            f"{n_invalid_keys} keys are still unsound after repairing {path}"
        )
    return repaired_df

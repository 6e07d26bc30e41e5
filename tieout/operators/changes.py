"""Apply a change data capture (CDC) feed to a replica, and compute the changeset needed to repair a replica."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, max_by, struct, when

from tieout.functions.columns import (
    all_of,
    col,
    first_matching_label,
    other_columns,
    quote_all,
    require_distinct_names,
    get_column_type,
)
from tieout.functions.digest import DIGEST_COLUMNS, digests_match, with_digest
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance, values_match
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.sides import (
    SIDES,
    pair_columns,
    on_side,
    side_counts,
    side_sign,
    union_sides,
    pivot_sides,
)

UPSERT, DELETE = "upsert", "delete"
SEQUENCE, DELETED = "__sequence", "__deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed whose rows contain a table's columns, an `operation` and a `sequence` number.

    An upsert replaces all rows for its key, and a delete removes them. The highest sequence number per key takes
    precedence, so duplicate and out-of-order changes are safe.
    """

    keys: Sequence[str]
    sequence: str = "change_id"
    operation: str = "change_type"

    def fault(self) -> Column:
        """Return the reason a change is invalid, or null if it is valid."""
        return first_matching_label(
            {
                "no_key": ~all_of(col(key).isNotNull() for key in self.keys),
                "no_sequence": col(self.sequence).isNull(),
                "unknown_operation": col(self.operation).isNull()
                | ~col(self.operation).isin(UPSERT, DELETE),
            }
        )

    def valid_changes(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Filter out invalid changes and select the table's `columns` plus `SEQUENCE` and `DELETED`."""
        cdc_columns = col(self.sequence).alias(SEQUENCE), (
            col(self.operation) == DELETE
        ).alias(DELETED)
        return changes.filter(self.fault().isNull()).select(
            *quote_all(columns), *cdc_columns
        )

    def deciding_changes(self, valid_changes: DataFrame) -> Lookup:
        """Return a lookup of the latest change for each key, by sequence number."""
        latest = max_by(struct(*quote_all(valid_changes.columns)), SEQUENCE).alias(
            "__latest"
        )
        return Lookup(
            valid_changes.groupBy(*quote_all(self.keys))
            .agg(latest)
            .select("__latest.*"),
            self.keys,
        )

    def apply(self, table: DataFrame, changes: DataFrame) -> "AppliedChanges":
        """Apply `changes` to `table` and return the result along with the removed and added rows."""
        latest_changes = self.deciding_changes(
            self.valid_changes(changes, table.columns)
        )
        upserts = latest_changes.table.filter(f"NOT {DELETED}").drop(SEQUENCE, DELETED)
        return AppliedChanges(
            latest_changes.join(table, "anti").unionByName(upserts),
            latest_changes.join(table, "semi"),
            upserts,
        )

    def backlog(
        self, expected: DataFrame, actual: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return the sequence number, operation and replication state of the latest change for each changed key.

        The `state` is `applied` if both tables reflect the change, `pending` if only expected does, `early` if only
        actual does, and `ahead` if neither does.
        """
        latest_changes = self.deciding_changes(
            self.valid_changes(changes, expected.columns)
        )
        rows = latest_changes.join(
            union_sides(expected, actual, expected.columns), "semi"
        )
        rows = with_digest(
            rows.unionByName(latest_changes.table, allowMissingColumns=True),
            expected.columns,
        )
        # A side reflects the change if its digest matches the upserted row's, or if it has no rows after a delete.
        in_expected, in_actual = (
            digests_match(when(on_side(side), 1).when(~F.col(DELETED), -1).otherwise(0))
            for side in SIDES
        )
        state = first_matching_label(
            {
                "applied": in_expected & in_actual,
                "pending": in_expected,
                "early": in_actual,
            },
            "ahead",
        )
        return rows.groupBy(*quote_all(self.keys)).agg(
            F.max(SEQUENCE).alias(self.sequence),
            when(bool_or(DELETED), DELETE).otherwise(UPSERT).alias(self.operation),
            state.alias("state"),
        )


@dataclass(frozen=True)
class AppliedChanges:
    """The result of applying changes: the updated `table` and the rows that were `removed` and `added`."""

    table: DataFrame
    removed: DataFrame
    added: DataFrame


def find_keys_to_repair(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the keys that need repair, with the `action` to take: `insert`, `delete` or `replace`.

    A key needs no repair if both sides have the same multiset of rows, or if it has one row on each side and these
    differ only in `measures`, within the tolerance.
    """
    non_measure_digests = ["__rest_0", "__rest_1"]
    rows = with_digest(
        union_sides(expected, actual, expected.columns),
        other_columns(expected, measures),
    )
    rows = with_digest(
        rows.withColumnsRenamed(dict(zip(DIGEST_COLUMNS, non_measure_digests))),
        [*non_measure_digests, *measures],
    )
    groups = pivot_sides(
        rows,
        keys,
        [*non_measure_digests, *measures],
        *side_counts("__n"),
        digests_match(side_sign()).alias("__equal"),
    )
    is_within_tolerance = all_of(
        [
            expr("__n_expected = 1 AND __n_actual = 1"),
            *(expr(f"{name}_expected = {name}_actual") for name in non_measure_digests),
            *(
                values_match(
                    *pair_columns(name), get_column_type(rows, name), tolerance
                )
                for name in measures
            ),
        ]
    )
    action = first_matching_label(
        {"insert": expr("__n_actual = 0"), DELETE: expr("__n_expected = 0")},
        otherwise="replace",
    )
    return groups.filter(~F.col("__equal") & ~is_within_tolerance).select(
        *quote_all(keys), action.alias("action")
    )


def repair_changeset(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the `action` and rows needed to reconcile actual with expected; see `find_keys_to_repair`.

    An insert or replace includes all expected rows for its key. A delete is one row with only the key populated.
    """
    require_distinct_names(["action", *expected.columns])
    keys_to_repair = Lookup(
        find_keys_to_repair(expected, actual, keys, measures, tolerance), keys
    )
    deletes = keys_to_repair.table.filter(F.col("action") == DELETE)
    changes = keys_to_repair.join(expected, "inner").unionByName(
        deletes, allowMissingColumns=True
    )
    return changes.select("action", *quote_all(expected.columns))


def apply_changeset(
    table: DataFrame, changeset: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `changeset` to `table`, inserting, replacing or deleting all rows for each of its keys. Idempotent."""
    unchanged_rows = lookup_join(
        table, changeset.select(*quote_all(keys)).distinct(), keys, "anti"
    )
    return unchanged_rows.unionByName(
        changeset.filter(F.col("action") != DELETE).drop("action")
    )

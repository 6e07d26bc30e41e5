"""Streaming exact diff, tolerance check and control totals for tables that are still being loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.columns import col, quote_all
from tieout.functions.digest import DIGEST_COLUMNS
from tieout.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tieout.operators.tolerance import find_tolerance_violations
from tieout.operators.totals import TOTAL_COLUMNS, side_sums, with_agreement
from tieout.plans.sides import (
    side_counts,
    side_sign,
    union_sides,
    union_sides_with_digest,
)
from tieout.settings import configured
from tieout.sources.stored_table import upsert
from tieout.streaming.live_job import StreamingJob

STATE_PARTITIONS = 8


class StreamingExactDiff(StreamingJob):
    """Tracks, per key, the rows of two streams that have not yet been matched by an identical row on the other side.

    The table of open differences is the only state, so state grows with the backlog, not with the rows processed.
    """

    def __init__(
        self, expected: DataFrame, actual: DataFrame, keys: Sequence[str], folder: str
    ):
        self._keys = quote_all(keys)
        super().__init__(
            union_sides_with_digest(expected, actual).select(
                *self._keys, *DIGEST_COLUMNS, side_sign().alias("surplus")
            ),
            folder,
        )
        self._open = self.stored(
            "open_differences", self._cancel(self.stream).schema, self._cancel
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self._open.update(self._cancel(batch), version)

    def result(self) -> DataFrame:
        """Return the keys with unmatched expected rows (`n_missing`) or unmatched actual rows (`n_unexpected`)."""
        n_missing = expr("sum(greatest(surplus, 0)) AS n_missing")
        n_unexpected = expr("sum(greatest(-surplus, 0)) AS n_unexpected")
        return self._open.read().groupBy(*self._keys).agg(n_missing, n_unexpected)

    def _cancel(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys, *DIGEST_COLUMNS)
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
        )


class StreamingToleranceCheck(StreamingJob):
    """Records an alert for each incoming row with no match in a static table; see `find_tolerance_violations`."""

    def __init__(
        self,
        expected: DataFrame,
        actual_stream: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
        folder: str,
        tolerance: Tolerance = DEFAULT_TOLERANCE,
    ):
        super().__init__(actual_stream.select(*quote_all([*keys, *measures])), folder)
        self._check = lambda batch: find_tolerance_violations(
            expected, batch, keys, measures, tolerance
        )
        self._alerts = self.stored(
            "alerts", self.stream.withColumn("reason", lit("")).schema
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self._alerts.update(self._check(batch), version)

    def result(self) -> DataFrame:
        """Return all alerts so far, each with the row's keys, measures and `reason`."""
        return self._alerts.read()


class StreamingWindowTotals(StreamingJob):
    """Compares row counts and amount totals of two streams per event-time window. State is one row per window."""

    output_mode = "update"

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        time: str,
        amount: str,
        folder: str,
        width: str = "1 hour",
        tolerance: Tolerance = DEFAULT_TOLERANCE,
    ):
        unioned = union_sides(expected, actual, [time, amount])
        totals = unioned.groupBy(window(col(time), width)).agg(
            *side_counts(), *side_sums(unioned, amount)
        )
        super().__init__(
            with_agreement(
                totals.selectExpr("window.start AS window_start", *TOTAL_COLUMNS),
                tolerance,
            ),
            folder,
        )
        self._totals = self.stored(
            "totals", self.stream.schema, upsert(["window_start"])
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        # Each partition writes a state file per micro-batch, and the session's partition count is sized for full tables.
        with configured(
            self.stream.sparkSession, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
        ):
            return super().start(**trigger)

    def process(self, batch: DataFrame, version: int) -> None:
        # Rewrite replayed batches: upserting full totals is idempotent, and Spark needs them consumed to restore state.
        self._totals.update(batch)

    def result(self) -> DataFrame:
        """Return the `TOTAL_COLUMNS` per `window_start` and whether the two sides agree."""
        return self._totals.read()

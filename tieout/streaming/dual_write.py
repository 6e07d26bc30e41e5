"""Streaming reconciliation of dual writes to two systems."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from tieout.functions.columns import col, quote_all, get_column_type
from tieout.functions.times import epoch_micros
from tieout.plans.lookup import Lookup, join_on_keys
from tieout.plans.repeat import repeat_rows
from tieout.plans.sides import IS_EXPECTED, side_name, union_sides
from tieout.streaming.live_job import StreamingJob

# Width of the event-time buckets used in the range join, as a multiple of the allowance.
ALLOWANCES_PER_TIME_BUCKET = 16


class StreamingDualWriteMatch(StreamingJob):
    """Find rows in either stream whose key has no match in the other within `allowance` of their event time.

    A matching write can arrive at any time and match many rows, so every write is kept in state as the event-time
    interval it covers. Writes in the same allowance-wide time slot are merged into one interval, so even a hot key
    has few intervals per time bucket.

    State is sorted by key. Each micro-batch reads only its own key range and writes only deltas: new unmatched rows,
    and negative counts for the pending rows it matches.
    """

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        keys: Sequence[str],
        time: str,
        folder: str,
        allowance: timedelta = timedelta(minutes=1),
    ):
        self._keys = list(keys)
        self._columns = quote_all(expected.columns)
        self._reach = allowance // timedelta(microseconds=1)
        self._stretch = ALLOWANCES_PER_TIME_BUCKET * max(self._reach, 1)
        event_micros = epoch_micros(col(time), get_column_type(expected, time))
        events_df = union_sides(expected, actual, expected.columns).withColumn(
            "__at", event_micros
        )
        super().__init__(
            events_df.selectExpr(
                "*", f"__at div {self._stretch} AS __stretch", "1L AS __copies"
            ),
            folder,
        )
        self._seen = self.stored(
            "seen", self._spans(self.stream).schema, ordered_by=keys
        )
        self._waiting = self.stored(
            "unconfirmed", self.stream.schema, self._net, ordered_by=keys
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._seen.update(self._spans(batch_df), version)
        intervals_df = self._seen.read()
        pending_df = self._waiting.read()
        # Skip pruning on the first micro-batch, when the state contains only that batch's keys.
        if self._waiting.exists():
            batch_keys = Lookup(
                batch_df.select(*quote_all(self._keys)).distinct(), self._keys
            )
            # Pruning need not be exact: keys outside the batch have no new matches, so their state is unaffected.
            intervals_df = batch_keys.narrow(intervals_df)
            pending_df = batch_keys.narrow(pending_df)
        buckets = expr(
            f"sequence(__from div {self._stretch}, __until div {self._stretch})"
        )
        candidates_df = intervals_df.withColumn(
            IS_EXPECTED, ~F.col(IS_EXPECTED)
        ).withColumn("__stretch", explode(buckets))

        join_keys = [*self._keys, IS_EXPECTED, "__stretch"]
        in_interval = expr("__at >= __from AND __at <= __until")
        unmatched_df = join_on_keys(
            self._net(batch_df), candidates_df, join_keys, "anti", in_interval
        )
        matched_df = join_on_keys(
            pending_df, candidates_df, join_keys, "semi", in_interval
        )
        self._waiting.update(
            unmatched_df.unionByName(
                matched_df.withColumn("__copies", -F.col("__copies"))
            ),
            version,
        )

    def result(self) -> DataFrame:
        """Return the rows that are still unmatched, each with its `side`."""
        pending_df = self._waiting.read().select(
            side_name().alias("side"), *self._columns, "__copies"
        )
        return repeat_rows(pending_df, "__copies")

    def _net(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*self._columns, IS_EXPECTED, "__at", "__stretch")
        return grouped.agg(F.sum("__copies").alias("__copies")).filter("__copies != 0")

    def _spans(self, df: DataFrame) -> DataFrame:
        time_slot = expr(f"__at div {max(self._reach, 1)} AS __slot")
        grouped = df.filter("__at IS NOT NULL").groupBy(
            *quote_all(self._keys), IS_EXPECTED, time_slot
        )
        bounds = expr(f"min(__at) - {self._reach} AS __from"), expr(
            f"max(__at) + {self._reach} AS __until"
        )
        return grouped.agg(*bounds).drop("__slot")

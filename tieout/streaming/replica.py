"""Table replication from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieout.functions.columns import get_column_type
from tieout.operators.changes import DELETED, SEQUENCE, ChangeFeed
from tieout.operators.key_filters import exclude_keys
from tieout.sources.stored_table import VERSION
from tieout.streaming.live_job import StreamingJob


class StreamingReplica(StreamingJob):
    """Apply a CDC stream to a stored table initialized from `snapshot_df`, handling late and duplicate events.

    Each changed key retains its latest sequence number, with a tombstone for deletes, so an out-of-order event
    never overwrites a newer one. Invalid change events are written to a quarantine table.
    """

    def __init__(
        self,
        snapshot_df: DataFrame,
        changes_df: DataFrame,
        feed: ChangeFeed,
        folder: str,
    ):
        super().__init__(changes_df.withColumn("fault", feed.fault()), folder)
        self._feed = feed
        self._columns = snapshot_df.columns
        cdc_defaults = {
            SEQUENCE: lit(None).cast(get_column_type(changes_df, feed.sequence)),
            DELETED: lit(False),
        }
        initial_df = snapshot_df.withColumns(cdc_defaults)
        self._quarantine = self.stored("quarantine", self.stream.schema)
        self._table = self.stored("table", initial_df.schema, self._merge)
        self._table.replace(initial_df, version=0)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._quarantine.update(batch_df.filter("fault IS NOT NULL"), version)
        self._table.update(self._feed.valid_changes(batch_df, self._columns), version)

    def result(self) -> DataFrame:
        """Return the replica's current rows, excluding tombstones."""
        return self._table.read().filter(f"NOT {DELETED}").drop(SEQUENCE, DELETED)

    def quarantined(self) -> DataFrame:
        """Return the invalid change events, with the rejection reason in `fault`."""
        return self._quarantine.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        df = df.drop(VERSION)
        latest_changes = self._feed.deciding_changes(
            df.filter(f"{SEQUENCE} IS NOT NULL")
        )
        return exclude_keys(
            df.filter(f"{SEQUENCE} IS NULL"), latest_changes
        ).unionByName(latest_changes.table)

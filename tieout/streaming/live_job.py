"""Base class for streaming jobs, with exactly-once updates and one directory for checkpoints and results."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tieout.plans.scratch import scratch_scope
from tieout.sources import files
from tieout.sources.stored_table import MergeFunction, StoredTable, append


class StreamingJob(ABC):
    """Merge each micro-batch into stored tables under `folder`, resuming from the checkpoint on restart.

    Spark may replay a micro-batch after a failure. Updates are idempotent: each batch has a version number, and a
    stored table skips versions it has already committed, so no row is lost or double-counted. Jobs do not set a
    watermark, so late-arriving rows are processed like any others.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode(self.output_mode)
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", files.child_path(self.folder, "progress"))
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the `result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def stored(
        self,
        name: str,
        schema: StructType,
        merge_fn: MergeFunction = append,
        ordered_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return the stored table `name` under the job's directory."""
        return StoredTable(
            self.stream.sparkSession,
            files.child_path(self.folder, name),
            merge_fn,
            schema,
            ordered_by,
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Version 0 is reserved for a table's initial snapshot.
            self.process(batch_df, batch_id + 1)

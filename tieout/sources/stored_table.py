"""A versioned result table in plain Parquet with atomic, crash-safe updates."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tieout.functions.columns import other_columns, quote_all
from tieout.plans.scratch import union_all
from tieout.sources import files

VERSION = "__version"
SNAPSHOT, INCREMENT = "snapshot", "increment"
MAX_INCREMENTS = 100

MergeFunction = Callable[[DataFrame], DataFrame]
"""Merges rows from multiple writes, each tagged with its `VERSION`, into the table's rows and drops that column."""


def append(rows: DataFrame) -> DataFrame:
    """Merge writes by keeping every row."""
    return rows.drop(VERSION)


def upsert(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row written for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*quote_all(other_columns(rows, [VERSION]))), VERSION)
        return (
            rows.groupBy(*quote_all(keys))
            .agg(latest_row.alias("__latest"))
            .select("__latest.*")
        )

    return merge


class StoredTable:
    """A merge-on-read table where each write goes to a new versioned folder and is visible only once committed.

    Reads merge the latest snapshot with all later increments. An update writes only an increment, until the
    increments reach the snapshot's size or `MAX_INCREMENTS` and are compacted into a new snapshot. Files are never
    overwritten or deleted, so concurrent reads are safe. Only one writer at a time is supported.
    Snapshots are sorted by the `ordered_by` columns to enable data skipping for range filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction = append,
        schema: StructType | None = None,
        ordered_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._merge = merge
        self._schema = schema
        self._order = quote_all(ordered_by)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        folders = self._current_folders()
        return _parse_version(folders[-1]) if folders else -1

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version >= 0

    def read(self) -> DataFrame:
        """Read the latest committed version. Before the first commit the table is empty, if its schema is known."""
        folders = self._current_folders()
        if not folders and self._schema:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self._schema)
            )
        if not folders:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        df = self._read_folders(folders)
        return self._merge(df) if len(folders) > 1 else df.drop(VERSION)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with `rows`. This is a no-op if `version` is already committed."""
        latest_version = self.version
        if version is None or version > latest_version:
            self._write(
                rows, latest_version + 1 if version is None else version, SNAPSHOT
            )

    def update(self, rows: DataFrame, version: int | None = None) -> None:
        """Merge `rows` into the table. This is a no-op if `version` is already committed."""
        folders = self._current_folders()
        latest_version = _parse_version(folders[-1]) if folders else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if folders and not self._is_due_for_snapshot(folders):
            self._write(rows, version, INCREMENT)
            return
        existing = [self._read_folders(folders)] if folders else []
        self._write(
            self._merge(union_all([*existing, rows.withColumn(VERSION, lit(version))])),
            version,
            SNAPSHOT,
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of writes older than the latest snapshot, for a retention policy to delete."""
        folders = files.list_committed_folders(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in folders[: _latest_snapshot_index(folders)]
        ]

    def _current_folders(self) -> list[str]:
        folders = files.list_committed_folders(self.spark, self.path)
        return folders[_latest_snapshot_index(folders) :]

    def _is_due_for_snapshot(self, folders: Sequence[str]) -> bool:
        snapshot_size, *increment_sizes = (
            files.size_in_bytes(self.spark, f"{self.path}/{name}") for name in folders
        )
        return len(increment_sizes) >= MAX_INCREMENTS or snapshot_size <= sum(
            increment_sizes
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        paths = {
            _parse_version(name): files.escape_glob(f"{self.path}/{name}")
            for name in folders
        }
        self._schema = self._schema or self.spark.read.parquet(paths[min(paths)]).schema
        reader = self.spark.read.schema(self._schema)
        return union_all(
            reader.parquet(path).withColumn(VERSION, lit(version))
            for version, path in paths.items()
        )

    def _write(self, rows: DataFrame, version: int, write_type: str) -> None:
        folder = f"{self.path}/{version:010d}-{write_type}-{uuid.uuid4().hex[:8]}"
        if self._order and write_type == SNAPSHOT:
            rows = rows.orderBy(*self._order)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._schema = rows.schema


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _latest_snapshot_index(folders: Sequence[str]) -> int:
    return max(
        (index for index, name in enumerate(folders) if SNAPSHOT in name), default=0
    )

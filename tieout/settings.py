"""Session settings for tuning the library's query plans. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS = "spark.tieout.sliceRows"
TILE_ROWS = "spark.tieout.tileRows"
BROADCAST_BYTES = "spark.tieout.broadcastBytes"

DEFAULTS = {
    # Groups with fewer rows than this are never split across tasks.
    SLICE_ROWS: 50_000,
    # Target number of rows per key and side in one tile of a many-to-many join.
    TILE_ROWS: 1_000,
    # Maximum measured size of a table to broadcast.
    BROADCAST_BYTES: 64 * 1024**2,
}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a tieout setting, or its default if unset."""
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

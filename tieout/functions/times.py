"""Date and time helpers that handle TIMESTAMP_NTZ values independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, unix_micros
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(timestamp: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp to microseconds since the Unix epoch."""
    if isinstance(data_type, TimestampType):
        return unix_micros(timestamp)
    seconds = (
        timestamp.cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def truncate_to_day(timestamp: Column) -> Column:
    """Return the calendar date."""
    return timestamp.cast("date")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(timestamp), "month")

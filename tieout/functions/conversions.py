"""Strict conversions between legacy and migrated types. Invalid values become null, and input is never trimmed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import DataType, DecimalType, FractionalType

from tieout.functions.tolerance import MAX_PRECISION

Conversion = Callable[[Column], Column]


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, from year 1 onward."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def digits_as_int(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as an integer."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def rounded_decimal(precision: int, scale: int) -> Conversion:
    """Return a cast to `decimal(precision, scale)` that rounds half away from zero and yields null on overflow."""
    return lambda number: number.try_cast(DecimalType(precision, scale))


def plain_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a type-independent string, such as 12.5 or 300 rather than 12.5000 or 3.0E2."""
    text = value.cast("string")
    if not isinstance(data_type, FractionalType):
        return text
    decimal_value = (
        value if isinstance(data_type, DecimalType) else text.try_cast("decimal(38,18)")
    )
    formatted = call_function(
        "format_number", decimal_value, lit("0." + "#" * MAX_PRECISION)
    )
    return when(decimal_value.cast(data_type) == value, formatted).otherwise(text)

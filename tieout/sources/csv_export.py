r"""Lossless CSV export and import.

Spark's default CSV trims whitespace, truncates microseconds, rewrites line breaks and conflates nulls with strings,
any of which could hide the difference being reported. These files are comma-separated, with a header and standard
quoting, and follow these conventions:

- Null is written as `\N`.
- In strings, backslash, line feed, carriage return and NUL are escaped as `\\`, `\n`, `\r` and `\0`. Each record is
  therefore a single line, which keeps large files splittable.
- Structs, arrays and maps are each serialized to one JSON field, and binary values are Base64-encoded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    from_json,
    lit,
    replace,
    to_json,
    translate,
    unbase64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tieout.functions.columns import col
from tieout.sources import files

# Escape sequences for characters that would otherwise terminate a record or be dropped.
ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIME_FORMATS,
}
JSON_OPTIONS = {"ignoreNullFields": "false", **TIME_FORMATS}
NESTED_TYPES = (StructType, ArrayType, MapType)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV, overwriting `path`. An empty DataFrame produces a header-only file."""
    encoded = (_encode(col(field.name), field.dataType) for field in rows.schema)
    # Quote single-column output, or a whitespace-only value would be skipped as a blank line.
    writer = (
        rows.select(*encoded)
        .toDF(*rows.columns)
        .write.options(**CSV_OPTIONS, quoteAll=len(rows.columns) == 1)
    )
    writer.format("csv").mode("overwrite").save(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export from `path` and decode it to `schema`. A malformed record fails the read."""
    csv_schema = StructType(
        [StructField(field.name, _stored_type(field.dataType)) for field in schema]
    )
    df = (
        spark.read.format("csv")
        .schema(csv_schema)
        .options(**CSV_OPTIONS, mode="FAILFAST")
        .load(files.escape_glob(path))
    )
    return df.select(
        *(_decode(col(field.name), field.dataType) for field in schema)
    ).toDF(*schema.names)


def _stored_type(data_type: DataType) -> DataType:
    return (
        StringType()
        if isinstance(data_type, (*NESTED_TYPES, BinaryType))
        else data_type
    )


def _encode(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NESTED_TYPES):
        return to_json(value, JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return translate(base64(value), "\r\n", "")
    if isinstance(data_type, StringType):
        for character, escape in {"\\": "\\\\", **ESCAPES}.items():
            value = replace(value, lit(character), lit(escape))
    return value


def _decode(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NESTED_TYPES):
        return from_json(value, data_type, {**JSON_OPTIONS, "mode": "FAILFAST"})
    if isinstance(data_type, BinaryType):
        return unbase64(value)
    if isinstance(data_type, StringType):
        # Use \b as a placeholder for an escaped backslash, so its second character cannot start another escape.
        value = replace(value, lit("\\\\"), lit(r"\b"))
        for character, escape in {**ESCAPES, "\\": r"\b"}.items():
            value = replace(value, lit(escape), lit(character))
    return value

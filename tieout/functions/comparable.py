"""Detect maps and variants, which Spark cannot compare for equality, and convert them to comparable types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tieout.functions.columns import col


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can group and sort values of this type."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def require_comparable(df: DataFrame) -> None:
    """Raise `TypeError` listing the affected columns if `df` contains maps or variants."""
    unsupported_columns = [
        field.name for field in df.schema if not is_comparable(field.dataType)
    ]
    if unsupported_columns:
        raise TypeError(
            f"Cannot compare maps or variants in {', '.join(unsupported_columns)}; apply make_comparable first"
        )


def make_comparable(df: DataFrame) -> DataFrame:
    """Recursively convert maps to arrays of entries sorted by key, and variants to JSON strings."""
    if is_comparable(df.schema):
        return df
    return df.select(
        *(
            _rewrite(col(field.name), field.dataType).alias(field.name)
            for field in df.schema
        )
    )


def _rewrite(value: Column, data_type: DataType) -> Column:
    if is_comparable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _rewrite(item, data_type.elementType))
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: _rewrite(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    fields = (
        _rewrite(value.getField(field.name), field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))

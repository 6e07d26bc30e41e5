"""Fixed-size hash digests for rows and multisets of rows.

Checks that return only keys or counts shuffle digests instead of full rows. Equal rows always have equal digests
(null equals null, NaN equals NaN, 0.0 equals -0.0); unequal rows collide with a probability of about 2^-128.
The hash is not cryptographic: it detects accidental differences but does not protect against tampering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tieout.functions.columns import col, get_column_type

DIGEST_COLUMNS = ("__digest_0", "__digest_1")

# A multiset's fingerprint is the sum of its row digests. Splitting each 64-bit half into three 21-bit lanes lets
# plain BIGINT sums handle four trillion duplicates of a row without overflow.
LANE_BITS = 21
LANES_PER_HALF = 3


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the two `DIGEST_COLUMNS` to `df` by hashing `columns`."""
    inputs = [
        expr
        for name in columns
        for expr in _hash_inputs(col(name), get_column_type(df, name))
    ]
    return df.withColumns(
        {
            digest_column: xxhash64(lit(seed), *inputs)
            for seed, digest_column in enumerate(DIGEST_COLUMNS)
        }
    )


def value_hash(value: Column, data_type: DataType) -> Column:
    """Compute a 64-bit hash of a value of any comparable type."""
    return xxhash64(*_hash_inputs(value, data_type))


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs with null flags and array lengths, since Spark's hashes skip nulls and flatten arrays."""
    if isinstance(data_type, StructType):
        inputs = [
            expr
            for field in data_type
            for expr in _hash_inputs(value.getField(field.name), field.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        inputs = [
            array_size(value),
            transform(
                value, lambda item: struct(*_hash_inputs(item, data_type.elementType))
            ),
        ]
    else:
        inputs = [value]
    return [isnull(value), *inputs]


def lane_sums(weight: Column | None = None) -> Column:
    """Aggregate a group's digests into an array of per-lane sums, optionally weighted by `weight`."""
    lanes = [
        F.expr(
            f"shiftright(shiftleft({digest_column}, {lane * LANE_BITS}), {64 - LANE_BITS})"
        )
        for digest_column in DIGEST_COLUMNS
        for lane in range(LANES_PER_HALF)
    ]
    return array(*(F.sum(lane if weight is None else lane * weight) for lane in lanes))


def digests_match(sign: Column) -> Column:
    """Return an aggregate that checks whether rows with `sign` 1 and rows with `sign` -1 are equal multisets."""
    zeros = array_repeat(lit(0).cast("bigint"), len(DIGEST_COLUMNS) * LANES_PER_HALF)
    return (lane_sums(sign) == zeros) | (count("*") == 0)


def fingerprint() -> Column:
    """Aggregate a group into a 32-character hex fingerprint that depends only on its multiset of rows."""
    return md5(concat_ws(":", count("*"), lane_sums().cast("array<string>")))

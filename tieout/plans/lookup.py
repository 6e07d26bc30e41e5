"""Skew-tolerant joins against lookup tables that have one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import IntegralType, StructType

from tieout.functions.columns import VARIABLE_WIDTH_TYPES, all_of, col, get_column_type
from tieout.plans.hot_groups import find_hot_groups
from tieout.plans.scratch import materialize_and_measure
from tieout.plans.sides import with_common_types
from tieout.settings import BROADCAST_BYTES, get_setting

BYTES_PER_ROW = 32
BYTES_PER_FIELD = 8
# This many loop iterations share the broadcast size limit of a single table.
PASSES_PER_BROADCAST = 64


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    A small table is broadcast, which avoids shuffling the input. Otherwise only the entries for the input's hot keys
    are broadcast, and the remaining, evenly distributed rows use a shuffle join.
    Additional named `aggregates` are computed along with the table size and stored in `measured`.

    Every broadcast is first collected on the driver, so a small table rebuilt on each iteration (`per_pass`) has a
    much lower broadcast threshold. Above it, the table is shuffled and adaptive execution splits skewed partitions.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        per_pass: bool = False,
        **aggregates: Column,
    ):
        self.keys = list(keys)
        self._n_passes = PASSES_PER_BROADCAST if per_pass else 1
        self._has_range = bool(keys) and isinstance(
            get_column_type(table, keys[0]), IntegralType
        )
        leading_key = col(keys[0]) if self._has_range else lit(0)
        self.table, self.measured = materialize_and_measure(
            table,
            size=F.sum(_estimate_row_bytes(table.schema)),
            low=F.min(leading_key),
            high=F.max(leading_key),
            **aggregates,
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.measured["size"]

    @property
    def is_small(self) -> bool:
        """Whether the whole table can be broadcast."""
        return self._fits(1)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the lookup table with null-safe key equality. `how` is inner, left, semi or anti."""
        df, lookup_df = with_common_types(df, self.table, self.keys)
        if how in ("inner", "semi"):
            df = self._in_range(df)
        if self._fits(self._n_passes):
            return join_on_keys(df, broadcast(lookup_df), self.keys, how)
        if self.is_small:
            return join_on_keys(df, lookup_df.hint("merge"), self.keys, how)
        return skew_join(df, lookup_df, self.keys, how)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter `df` to the table's keys. May keep unmatched rows that would take a shuffle to exclude."""
        return self.join(df, "semi") if self.is_small else self._in_range(df)

    def _fits(self, n_broadcasts: int) -> bool:
        return n_broadcasts * (self.measured["size"] or 0) <= get_setting(
            self.table.sparkSession, BROADCAST_BYTES
        )

    def _in_range(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the range of the table's leading integer key, keeping nulls, so the scan can skip files."""
        if not self._has_range:
            return df
        leading_key = col(self.keys[0])
        return df.filter(
            leading_key.between(self.measured["low"], self.measured["high"])
            | leading_key.isNull()
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key. See `Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a large `lookup_df` with unique keys, using broadcast for hot keys and sort-merge for the rest."""
    hot = find_hot_groups(df, keys)
    if not hot:
        return join_on_keys(df, lookup_df.hint("merge"), keys, how)
    shuffle_joined = join_on_keys(
        df.filter(~hot.is_hot), lookup_df.hint("merge"), keys, how
    )
    broadcast_joined = join_on_keys(
        df.filter(hot.is_hot), broadcast(lookup_df.filter(hot.is_hot)), keys, how
    )
    return shuffle_joined.unionByName(broadcast_joined)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe equality of `keys` and any extra `conditions`, keeping the left side's key columns."""
    right_keys = {key: f"__right_{index}" for index, key in enumerate(keys)}
    key_conditions = [
        col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys),
        all_of([*key_conditions, *conditions]),
        how,
    ).drop(*right_keys.values())


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a broadcast hash table."""
    size = lit(BYTES_PER_ROW + BYTES_PER_FIELD * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size

"""Bloom filters for finding keys that are absent from a table. A present key is never reported as absent.

Each is a blocked Bloom filter stored as a table of 64-bit words, so it is built, stored and probed in parallel at any
size. It uses two bytes per key, and about one absent key in 200 is missed as a false positive.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tieout.functions.columns import col, quote_all
from tieout.plans.hot_groups import group_hash
from tieout.plans.lookup import Lookup
from tieout.plans.scratch import materialize
from tieout.plans.sides import with_common_types
from tieout.settings import BROADCAST_BYTES, get_setting

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
BROADCAST_BYTES_PER_WORD = 48


def key_filter(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over `keys`, with the `bits` of each non-empty `word` and the filter length `n_words`."""
    key_hashes = table.select(_key_hash(keys).alias("hash"))
    n_keys = key_hashes.agg(approx_count_distinct("hash")).first()[0]
    n_words = max(1, math.ceil(n_keys / KEYS_PER_WORD))
    word_groups = key_hashes.groupBy(pmod("hash", lit(n_words)).alias("word"))
    return word_groups.agg(
        bit_or(_bit_mask(F.col("hash"))).alias("bits"),
        lit(n_words).cast("bigint").alias("n_words"),
    )


def find_absent_keys(
    table: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the keys of `table` that are definitely not in another table's `bloom_filter`, with their `n_rows`."""
    first_row = bloom_filter.first()
    n_words = first_row.n_words if first_row else 1
    filter_words = bloom_filter.selectExpr("word AS __word", "bits AS __bits")
    rows = table.select(*quote_all(keys), lit(1).alias("n_rows"))

    def sum_counts_by_key(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*quote_all(keys)).agg(F.sum("n_rows").alias("n_rows"))

    if n_words * BROADCAST_BYTES_PER_WORD <= get_setting(
        table.sparkSession, BROADCAST_BYTES
    ):
        filter_words = broadcast(filter_words)
    else:
        rows = sum_counts_by_key(rows)

    key_hash = _key_hash(keys)
    probed = rows.join(
        filter_words, pmod(key_hash, lit(n_words)) == F.col("__word"), "left"
    )
    return sum_counts_by_key(
        probed.filter(
            zeroifnull("__bits").bitwiseAND(_bit_mask(key_hash)) != _bit_mask(key_hash)
        )
    )


def exclude_keys(rows: DataFrame, exclusions: Lookup) -> DataFrame:
    """Anti-join `rows` against `exclusions`. The result is exact and can be re-read without a shuffle.

    If the lookup is too large to broadcast, a Bloom filter is broadcast instead and only possible matches are joined.
    """
    if exclusions.is_small:
        return exclusions.join(rows, "anti")
    rows, excluded_keys = with_common_types(rows, exclusions.table, exclusions.keys)
    max_words = (
        get_setting(rows.sparkSession, BROADCAST_BYTES) // BROADCAST_BYTES_PER_WORD
    )
    key_hash = group_hash(exclusions.keys)
    n_words = max(1, min(excluded_keys.count() // KEYS_PER_WORD, max_words))
    word_index = pmod(key_hash, lit(n_words))
    filter_words = materialize(
        excluded_keys.groupBy(word_index.alias("__word")).agg(
            bit_or(_bit_mask(key_hash)).alias("__bits")
        )
    )

    probed = rows.join(broadcast(filter_words), word_index == F.col("__word"), "left")
    is_absent = zeroifnull("__bits").bitwiseAND(_bit_mask(key_hash)) != _bit_mask(
        key_hash
    )
    unmatched_rows, candidate_rows = (
        probed.filter(condition).drop("__word", "__bits")
        for condition in (is_absent, ~is_absent)
    )
    return unmatched_rows.unionByName(
        materialize(exclusions.join(materialize(candidate_rows), "anti"))
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that hashes match across systems even if one stores the keys in a wider type."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _bit_mask(key_hash: Column) -> Column:
    """Return the bitmask that a key sets in its word. `shiftleft` uses only the low six bits of the shift amount."""
    positions = (F.hash(key_hash, lit(index)) for index in range(BITS_PER_KEY))
    one = lit(1).cast("bigint")
    return reduce(
        lambda mask, position: mask.bitwiseOR(
            call_function("shiftleft", one, position)
        ),
        positions,
        lit(0),
    )

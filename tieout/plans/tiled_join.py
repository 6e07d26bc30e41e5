"""A skew-aware many-to-many equi-join that distributes hot keys across tasks.

Spark's built-in skew handling skips full outer joins and sizes a key by its input rows, not by its output pairs.
Here the rows of a hot key are deduplicated with a count, and the key's Cartesian product is split into
tiles that are joined separately. All other keys go through one regular join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from tieout.functions.columns import all_of, col, quote_all
from tieout.plans.hot_groups import SAMPLE_SEED, group_hash, in_groups, max_slices
from tieout.plans.repeat import repeat_rows
from tieout.plans.scratch import small_table
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    SIDES,
    differs,
    on_side,
    side_counts,
    union_sides,
    suffixed,
    with_common_types,
    with_suffix,
)
from tieout.settings import TILE_ROWS, get_setting, get_shuffle_partitions

SAMPLES_PER_TILE = 20
MAX_HOT_KEYS = 50_000
LAYOUT_SCHEMA = "__heavy bigint, __bands_expected int, __bands_actual int, __in_expected boolean, __in_actual boolean"

TablePair = tuple[DataFrame, DataFrame]


def tiled_join(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keep: Column | None = None,
) -> DataFrame:
    """Return the null-safe inner or full join on `keys`, with columns suffixed by side and rows filtered by `keep`.

    Both inputs are sampled first, so they should be cheap to rescan.
    """
    keep = lit(True) if keep is None else keep
    regular, hot = split_by_hot_keys(*with_common_types(expected, actual, keys), keys)
    pairs = join_sides(*regular, keys, how).filter(keep)
    return (
        pairs.unionByName(
            repeat_rows(_join_in_tiles(*hot, keys, how, keep), "__copies")
        )
        if hot
        else pairs
    )


def split_by_hot_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> tuple[TablePair, TablePair | None]:
    """Split both inputs into regular-key rows and hot-key rows (None if sampling finds none). Key types must match."""
    hot_keys = _find_hot_keys(expected, actual, keys)
    if not hot_keys:
        return (expected, actual), None
    is_hot = in_groups(keys, hot_keys)
    return (expected.filter(~is_hot), actual.filter(~is_hot)), (
        expected.filter(is_hot),
        actual.filter(is_hot),
    )


def join_sides(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return a regular null-safe join on `keys`, with all columns suffixed by side."""
    # Putting the hash first lets the join sort on a number instead of on strings with long common prefixes.
    same_hash = group_hash(suffixed(keys, EXPECTED)) == group_hash(
        suffixed(keys, ACTUAL)
    )
    same_key = all_of(~differs(key) for key in keys)
    # Use a sort-merge join: the sides are similar in size, so broadcasting one because its files are small never helps.
    return with_suffix(expected, EXPECTED).join(
        with_suffix(actual, ACTUAL).hint("merge"), same_hash & same_key, how
    )


def _sample_hashes(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return sampled `key` and `row` hashes of both inputs, and the sample count that represents one side of a tile."""
    tile_rows = get_setting(expected.sparkSession, TILE_ROWS)
    samples_per_tile = min(SAMPLES_PER_TILE, tile_rows)
    samples = (
        df.sample(samples_per_tile / tile_rows, SAMPLE_SEED)
        for df in (expected, actual)
    )
    hashed = (
        df.select(group_hash(keys), group_hash(df.columns)).toDF("key", "row")
        for df in samples
    )
    return union_sides(*hashed), samples_per_tile


def _find_hot_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Return hashes of the costliest join keys. Any beyond `MAX_HOT_KEYS` are too small a share to cause stragglers."""
    sample, samples_per_tile = _sample_hashes(expected, actual, keys)
    hot_keys = (
        sample.groupBy("key")
        .agg(*side_counts())
        .filter(f"greatest(n_expected, n_actual) > {samples_per_tile}")
    )
    keys_by_cost = hot_keys.orderBy(expr("(n_expected + 1D) * (n_actual + 1D)").desc())
    return [row.key for row in keys_by_cost.take(MAX_HOT_KEYS)]


def _layout(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one `LAYOUT_SCHEMA` row per sampled hot key: its band count per side and the sides known to contain it."""
    spark = expected.sparkSession
    sample, samples_per_tile = _sample_hashes(expected, actual, keys)
    max_tiles = max_slices(spark)

    def count_bands(size: int, other_size: int) -> int:
        """Return a band count that gives near-square tiles without making them too small or too numerous."""
        return max(
            1,
            min(
                math.ceil(size / samples_per_tile),
                math.ceil(math.sqrt(max_tiles * size / max(other_size, 1))),
                max_tiles,
            ),
        )

    distinct_counts = (
        approx_count_distinct(when(on_side(side), F.col("row")), 0.1) for side in SIDES
    )
    sizes = sample.groupBy("key").agg(*distinct_counts).collect()
    return small_table(
        spark,
        [
            (key, count_bands(m, n), count_bands(n, m), m > 0, n > 0)
            for key, m, n in sizes
        ],
        LAYOUT_SCHEMA,
    )


def _join_in_tiles(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], how: str, keep: Column
) -> DataFrame:
    """Join two DataFrames that contain only hot keys, returning distinct rows with their count in `__copies`."""
    layout = broadcast(_layout(expected, actual, keys))
    joined = _replicate_to_tiles(expected, keys, layout, EXPECTED, ACTUAL).join(
        _replicate_to_tiles(actual, keys, layout, ACTUAL, EXPECTED),
        expr("__tile_expected = __tile_actual"),
        how,
    )
    # A row with no match in its tile only counts as unmatched if its key is absent from the entire other side.
    is_valid = expr(
        "CASE WHEN __tile_expected IS NULL THEN NOT __in_expected"
        " WHEN __tile_actual IS NULL THEN NOT __in_actual ELSE true END"
    )
    columns = [*suffixed(expected.columns, EXPECTED), *suffixed(actual.columns, ACTUAL)]
    copies = expr("nvl(__copies_expected, 1) * nvl(__copies_actual, 1) AS __copies")
    return joined.filter(is_valid & keep).select(*quote_all(columns), copies)


def _replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], layout: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each distinct row into one band of its own side and replicate it across all bands of the other side."""
    columns = quote_all(df.columns)
    salted = (
        df.groupBy(*columns)
        .agg(count("*").alias("__copies"))
        .join(layout, group_hash(keys) == F.col("__heavy"), "left")
        .withColumn(
            f"__band_{side}", pmod(F.hash(*columns), expr(f"nvl(__bands_{side}, 1)"))
        )
        .withColumn(
            f"__band_{other_side}",
            expr(f"explode(sequence(0, nvl(__bands_{other_side}, 1) - 1))"),
        )
    )
    tile_key = struct("__band_expected", "__band_actual", *map(col, keys))
    tiled = salted.select(
        *columns, "__copies", tile_key, expr(f"__in_{other_side} IS true")
    )
    tiled = tiled.toDF(
        *suffixed([*df.columns, "__copies", "__tile"], side), f"__in_{other_side}"
    )
    return tiled.repartition(
        get_shuffle_partitions(df.sparkSession), f"__tile_{side}"
    ).hint("merge")

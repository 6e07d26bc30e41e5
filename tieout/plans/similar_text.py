"""An exact similarity join on equal keys and bounded edit distance that avoids comparing all pairs of a hot key.

If a string is split into k + 1 segments, k edits leave one intact and near its position (Li et al., Pass-Join, 2011).
An oversized block is therefore split by the segment that two strings share. Without that segment the strings are
still within k edits, so a block that remains oversized, e.g. due to a common suffix, is split again the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, levenshtein

from tieout.functions.columns import col, quote_all
from tieout.plans.hot_groups import group_hash
from tieout.plans.lookup import Lookup
from tieout.plans.scratch import materialize, union_all
from tieout.plans.sides import (
    ACTUAL,
    EXPECTED,
    pair_columns,
    side_counts,
    union_sides,
    suffixed,
    with_common_types,
)
from tieout.plans.tiled_join import tiled_join
from tieout.settings import TILE_ROWS, get_setting


def join_similar_text(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    text_column: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal `keys` and `text_column` within `max_edits`, plus their edit `distance`.

    Columns are suffixed by side. Both inputs are scanned more than once.
    """
    columns = [*suffixed(expected.columns, EXPECTED), *suffixed(actual.columns, ACTUAL)]
    blocking_columns = {"__block": group_hash(keys), "__rest": col(text_column)}
    pending_blocks = [
        df.withColumns(blocking_columns)
        for df in with_common_types(expected, actual, keys)
    ]
    final_blocks = []
    while pending_blocks:
        unsplit_blocks, pending_blocks = _split_oversized_blocks(
            pending_blocks, max_edits
        )
        final_blocks.append(unsplit_blocks)

    distance = levenshtein(*pair_columns(text_column), max_edits)
    sides = (union_all(dfs).drop("__rest") for dfs in zip(*final_blocks))
    pairs = tiled_join(*sides, [*keys, "__block"], keep=distance >= 0)
    return pairs.select(*quote_all(columns), distance.alias("distance")).distinct()


def _split_oversized_blocks(
    sides: Sequence[DataFrame], max_edits: int
) -> tuple[Sequence[DataFrame], Sequence[DataFrame]]:
    """Run one splitting pass and return each side's rows in unsplit blocks and in new sub-blocks, if any."""
    tile_rows = get_setting(sides[0].sparkSession, TILE_ROWS)
    block_sizes = (
        union_sides(*sides, ["__block"]).groupBy("__block").agg(*side_counts())
    )
    oversized = Lookup(
        block_sizes.filter(least("n_expected", "n_actual") > tile_rows), ["__block"]
    )
    if oversized.is_empty:
        return sides, []

    exploded = [
        materialize(
            _explode_segments(oversized.join(df, "semi"), max_edits, placements)
        )
        for df, placements in zip(
            sides, (_index_placements(max_edits), _probe_placements(max_edits))
        )
    ]
    sub_block_sizes = (
        union_sides(*exploded, ["__block", "__part"])
        .groupBy("__block", "__part")
        .agg(*side_counts())
    )
    pair_counts = sub_block_sizes.groupBy("__block").agg(
        expr("sum(double(n_expected) * n_actual) AS n_left")
    )
    # Split a block only if that at least halves its candidate pairs, which bounds the work and the number of passes.
    halved_blocks = oversized.table.join(pair_counts, "__block").filter(
        "2 * n_left < double(n_expected) * n_actual"
    )
    blocks_to_split = Lookup(halved_blocks.select("__block"), ["__block"])
    return (
        [blocks_to_split.join(df, "anti") for df in sides],
        [
            blocks_to_split.join(df, "semi")
            .withColumn("__block", F.col("__part"))
            .drop("__part")
            for df in exploded
        ],
    )


def _index_placements(max_edits: int) -> list[tuple[int, int, int]]:
    return [(0, segment, 0) for segment in range(max_edits + 1)]


def _probe_placements(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length difference, segment index, shift) to probe. Some intact segment i has i edits before it."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segments(
    df: DataFrame, max_edits: int, placements: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode to one row per valid placement, hashing its segment into `__part` and removing it from `__rest`."""
    placements_sql = ", ".join(f"struct{placement}" for placement in placements)
    return (
        df.selectExpr(
            "*", f"inline(array({placements_sql})) AS (__growth, __piece, __shift)"
        )
        .selectExpr("*", "length(__rest) - __growth AS __length")
        .selectExpr(
            "*",
            f"int(__piece * __length div {max_edits + 1}) + __shift AS __start",
            f"int((__piece + 1) * __length div {max_edits + 1}) + __shift AS __end",
        )
        .filter("__length >= 0 AND __start >= 0 AND __end <= length(__rest)")
        .withColumn(
            "__part",
            expr(
                "xxhash64(__block, __length, __piece, substr(__rest, __start + 1, __end - __start))"
            ),
        )
        .withColumn(
            "__rest", expr("left(__rest, __start) || substr(__rest, __end + 1)")
        )
        .select(*quote_all(df.columns), "__part")
    )

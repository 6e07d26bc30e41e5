"""Meet-in-the-middle Hamming distance self-join on 64-bit fingerprints.

Each fingerprint is expanded into its variants within half the radius. Any two fingerprints within the radius share a
variant at their midpoint, so grouping by variant finds the pair.

For an odd radius 2m + 1, one of the two fingerprints has at least m + 1 of the 2m + 1 differing bits set. It is
therefore enough to emit all variants with up to m flips, plus those with m + 1 flips that only clear bits. At radius 3
this gives about 560 variants instead of 2,081, with no loss of recall.

Equal variants have the same bit suffix, and most flips leave the suffix unchanged. Each fingerprint is therefore
shuffled once per distinct suffix of its variants, a few dozen in total, and expanded after the shuffle.

A large cluster of similar fingerprints can create a hot suffix, whose variants are instead expanded first and then
shuffled by hash. Fingerprints are deduplicated, so the number sharing a variant is bounded by the size of the Hamming
ball, and neither shuffle has a hot key.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tieout.llm.text import find_run_boundaries
from tieout.plans.hot_groups import max_slices
from tieout.plans.lookup import Lookup
from tieout.plans.scratch import small_table

BITS = 64
LINKS_SCHEMA = "one long, other long"
VARIANTS_PER_BUCKET = 250_000
VARIANTS_PER_BATCH = 4_000_000
BUCKETS_PER_TASK = 16
# Fibonacci hashing: multiplying by 2**64 divided by the golden ratio spreads similar variants across all buckets.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hamming_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`one`, `other`) between `fingerprint` values within Hamming distance `radius`.

    Any two fingerprints within the radius are linked directly or through a third. This preserves the connected
    components without enumerating every pair in a dense cluster. `fingerprints` is scanned several times.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"The radius must be from 0 to {BITS} bits, not {radius}")
    ball = HalfRadiusBall(radius)
    # Size tasks by the expected variant count. Spark would size them by the input, which is far smaller.
    n_buckets = _count_buckets(ball, fingerprints.count())
    n_tasks = min(
        math.ceil(n_buckets / BUCKETS_PER_TASK), max_slices(fingerprints.sparkSession)
    )
    suffixes = SuffixPartitioner(ball, n_bits=math.ceil(math.log2(n_buckets)))
    distinct = fingerprints.select("fingerprint").distinct()
    replicas = suffixes.visits(distinct.repartition(n_tasks))

    hot_loads = suffixes.loads(distinct).filter(col("load") > VARIANTS_PER_BATCH)
    hot_suffixes = Lookup(hot_loads, ["suffix"], load=F.sum("load"))
    if hot_suffixes.is_empty:
        return _join_by_suffix(suffixes, replicas, n_tasks).distinct()
    n_hot_buckets = _count_buckets(
        ball, hot_suffixes.measured["load"] / len(ball.masks)
    )
    hot_links = _join_by_hash(
        suffixes, hot_suffixes.join(replicas, "semi"), n_hot_buckets, n_tasks
    )
    return (
        _join_by_suffix(suffixes, hot_suffixes.join(replicas, "anti"), n_tasks)
        .union(hot_links)
        .distinct()
    )


class HalfRadiusBall:
    """XOR masks that flip up to half of `radius` bits. Variants carry their mask index so the flips can be reversed."""

    def __init__(self, radius: int):
        self.radius = radius
        bit_sets = (
            bits
            for n_flips in range(math.ceil(radius / 2) + 1)
            for bits in combinations(range(BITS), n_flips)
        )
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        self.must_be_set = np.where(
            np.bitwise_count(self.masks) > radius // 2, self.masks, 0
        )
        self.expected_size = float(np.sum(0.5 ** np.bitwise_count(self.must_be_set)))
        self.flip_type = np.min_scalar_type(len(self.masks))

    def variants(
        self, fingerprints: np.ndarray, mask_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variants of `fingerprints` and the mask index of each, using `mask_ids` (default: all masks)."""
        mask_ids = np.arange(len(self.masks)) if mask_ids is None else mask_ids
        row_idx, mask_pos = np.nonzero(
            (~fingerprints[:, None] & self.must_be_set[mask_ids]) == 0
        )
        return (
            fingerprints[row_idx] ^ self.masks[mask_ids][mask_pos],
            mask_ids.astype(self.flip_type)[mask_pos],
        )


class SuffixPartitioner:
    """Partitions variants by their lowest `n_bits` bits. Masks are grouped by their own suffix, called a route."""

    def __init__(self, ball: HalfRadiusBall, n_bits: int):
        self.ball = ball
        self._mask = 2**n_bits - 1
        self._routes = _indices_by_value(ball.masks & self._mask)

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each row once per `suffix` of its variants, with the number of candidate masks in `n_ways`."""
        # A route's first mask flips no bits outside the suffix.
        rows = [
            (route, int(self.ball.must_be_set[mask_ids[0]]), len(mask_ids))
            for route, mask_ids in self._routes.items()
        ]
        routes = small_table(
            fingerprints.sparkSession, rows, "route long, must_be_set long, n_ways long"
        )
        replicas = fingerprints.join(
            broadcast(routes), expr("(fingerprint & must_be_set) = must_be_set")
        )
        return replicas.withColumn(
            "suffix", expr(f"(fingerprint & {self._mask}) ^ route")
        )

    def loads(self, fingerprints: DataFrame) -> DataFrame:
        """Return the `load` per `suffix`: its total candidate mask count, an upper bound on its variant count."""
        suffix_counts = fingerprints.groupBy(
            expr(f"fingerprint & {self._mask} AS fingerprint")
        ).count()
        return (
            self.visits(suffix_counts)
            .groupBy("suffix")
            .agg(expr("sum(count * n_ways) AS load"))
        )

    def variants(
        self, replicas: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variants of each row's `fingerprint` that end in its `suffix`, and the mask index of each."""
        fingerprints, suffixes = (
            replicas[name].to_numpy().view(np.uint64)
            for name in ("fingerprint", "suffix")
        )
        by_route = _indices_by_value((fingerprints & self._mask) ^ suffixes)
        expanded = (
            self.ball.variants(fingerprints[rows], self._routes[route])
            for route, rows in by_route.items()
        )
        variants, flips = zip(*expanded)
        return np.concatenate(variants), np.concatenate(flips)


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    return {
        int(values[order[start]]): order[start:end]
        for start, end in zip(*find_run_boundaries(values[order]))
    }


def _count_buckets(ball: HalfRadiusBall, n_fingerprints: float) -> int:
    return 1 + int(n_fingerprints * ball.expected_size / VARIANTS_PER_BUCKET)


def _join_by_suffix(
    suffixes: SuffixPartitioner, replicas: DataFrame, n_tasks: int
) -> DataFrame:
    groups = (
        replicas.select("suffix", "fingerprint")
        .repartition(n_tasks, "suffix")
        .groupBy("suffix")
    )
    return groups.applyInArrow(
        lambda group: _link_collisions(suffixes.ball, *suffixes.variants(group)),
        LINKS_SCHEMA,
    )


def _join_by_hash(
    suffixes: SuffixPartitioner, replicas: DataFrame, n_buckets: int, n_tasks: int
) -> DataFrame:
    def link_bucket(bucket: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(bucket["variants"].to_pylist()), np.uint64)
        flips = np.frombuffer(
            b"".join(bucket["flips"].to_pylist()), suffixes.ball.flip_type
        )
        return _link_collisions(suffixes.ball, variants, flips)

    packed = replicas.mapInArrow(
        partial(_pack_variants, suffixes, n_buckets),
        "bucket long, variants binary, flips binary",
    )
    return (
        packed.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(link_bucket, LINKS_SCHEMA)
    )


def _pack_variants(
    suffixes: SuffixPartitioner, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's variants into one row per bucket, a third of the shuffle size of one row per variant."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_ways"].to_numpy()) // VARIANTS_PER_BATCH
        for start, end in zip(*find_run_boundaries(chunk_ids)):
            variants, flips = suffixes.variants(batch[start:end])
            buckets = ((variants * HASH_MULTIPLIER >> 32) * n_buckets >> 32).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts, _ = find_run_boundaries(buckets[order])
            packed = {
                "variants": _to_binary_array(variants[order], starts),
                "flips": _to_binary_array(flips[order], starts),
            }
            yield pa.record_batch(
                {"bucket": buckets[order[starts]].astype(np.int64), **packed}
            )


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _link_collisions(
    ball: HalfRadiusBall, variants: np.ndarray, flips: np.ndarray
) -> pa.Table:
    """Link the fingerprints that share a variant to the one closest to that variant.

    If the variant is the midpoint of a matching pair, one of the two is at most `radius // 2` bits from it. The same
    then holds for the closest fingerprint, which puts it within the radius of all the others.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    collisions = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    collisions = collisions[np.lexsort((flips[collisions], variants[collisions]))]

    fingerprints = variants[collisions] ^ ball.masks[flips[collisions]]
    starts, ends = find_run_boundaries(variants[collisions])
    pairs = np.unique(
        np.sort(
            np.stack([np.repeat(fingerprints[starts], ends - starts), fingerprints]),
            axis=0,
        ),
        axis=1,
    )
    distances = np.bitwise_count(pairs[0] ^ pairs[1])
    left, right = pairs[:, (distances > 0) & (distances <= ball.radius)].astype(
        np.int64
    )
    return pa.table({"one": left, "other": right})

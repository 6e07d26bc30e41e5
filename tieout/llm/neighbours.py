"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are sorted along several Hilbert curves by range partitioning on their keys. On each curve, a
query is scored block by block against the vectors in a window around its key. Vectors are shuffled as quantized codes,
usually one byte per component. The top matches from all windows form a shortlist, reranked on the original vectors.

Code precision and window width are calibrated against brute-force results for a sample of queries: both are set to
the minimum that meets the target recall. Clustered vectors get narrow windows and unstructured ones get wide windows;
vectors that differ only in their least significant digits get higher-precision codes.

Settings that suit the average query can fail for an individual one, so each result is also validated. If the curves
disagree on a query's top matches, all of them have likely missed others, so its windows are widened. If they still
disagree, or the codes are too coarse to decide the last rank, an exact search finds every vector that beats the result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    collect_list,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import col
from tieout.functions.digest import DIGEST_COLUMNS
from tieout.llm.hilbert import Curve
from tieout.llm.sampling import sample_by_hash
from tieout.llm.vectors import (
    MATCH_SCHEMA,
    VectorCodec,
    find_top_k_matches,
    to_matrix,
    project_to_unit_sphere,
)
from tieout.plans.hot_groups import find_hot_groups
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import (
    materialize,
    materialize_and_measure,
    small_table,
    union_all,
)
from tieout.settings import get_shuffle_partitions

MIN_BLOCK_ROWS = 64
VALUES_PER_BLOCK = 1_000_000
SHORTLIST_PER_NEIGHBOUR = 1.25
# Fraction of the recall error budget (1 - recall) that may be lost to quantization.
QUANTIZATION_LOSS = 0.2
WIDENING_FACTOR = 8

Pairs = set[tuple[int, int]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurveIndexConfig:
    """Settings for fitting the index. The two samples only tune the search; every vector is indexed."""

    n_curves: int = 8
    recall: float = 0.95
    """Target fraction of the true neighbours found by the initial, narrowest windows."""
    n_probes: int = 256
    """Number of queries answered by brute force to measure recall."""
    sample_rows: int = 2_000
    """Number of vectors sampled to fit the scale of the curves."""
    seed: int = 0


@dataclass(frozen=True)
class _VectorBounds:
    """Upper bounds on the indexed vectors."""

    n_rows: int
    dimension: int | None
    largest_norm: float | None


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index: CurveIndexConfig = CurveIndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top `k` matches found in `vectors` for each query: `query_id`, 1-based `rank`, the id and `score`.

    The score is the double-precision inner product; ties go to the smaller id, and a query never matches its own id.
    A query gets all other vectors if there are fewer than `k`. Rows are ignored if their id is null, or their vector
    is null, zero or contains a null or non-finite value. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. `vectors` is scanned several times, so it should be a stored table.
    """
    if (
        k < 1
        or min(index.n_curves, index.n_probes, index.sample_rows) < 1
        or not 0 < index.recall <= 1
    ):
        raise ValueError(
            "k and the sizes of the index must be positive, and the recall above 0 and at most 1"
        )
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col))
    )
    unique_queries = (
        valid_queries.groupBy("vector")
        .agg(F.min("id").alias("query"))
        .withColumnRenamed("vector", "asked")
    )
    distinct = Lookup(
        unique_queries, ["query"], n_rows=count("*"), dimension=F.max(F.size("asked"))
    )
    # Search for k + 1 matches, since one may be the query itself.
    items, bounds = _select_eligible_items(
        _filter_valid_vectors(vectors, id_col, vector_col), k + 1
    )
    reranked = materialize(
        _rerank(
            _generate_candidates(items, bounds, distinct, k + 1, index),
            items,
            distinct,
            k + 1,
        )
    )
    exact_results = _exact_search(
        distinct.join(reranked.where("NOT is_sure"), "inner"), items, bounds, k + 1
    )
    results = materialize(
        reranked.where("is_sure").select("query", "matches").unionByName(exact_results)
    )
    vector_matches = distinct.join(results, "inner").selectExpr(
        "asked AS vector", "matches"
    )
    neighbours = F.slice(
        F.filter("matches", lambda match: match["id"] != F.col("id")), 1, k
    )
    ranked = lookup_join(valid_queries, vector_matches, ["vector"], "inner").select(
        "id", posexplode(neighbours).alias("before", "match")
    )
    return ranked.selectExpr("id", "before + 1", "match.id", "match.score").toDF(
        "query_id", "rank", id_col, "score"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float32 = dict(df.dtypes)[vector_col] == "array<float>"
    vector = col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    projected = df.select(
        col(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )
    # NaN sorts above every number, and array_contains returns null for a missing value if the array contains a null.
    is_finite = (
        "array_max(vector) < float('inf') AND NOT array_contains(vector, float('-inf'))"
    )
    is_nonzero = (
        "get(vector, 0) != 0 OR array_max(vector) != 0 OR array_min(vector) != 0"
    )
    return projected.dropna().where(is_finite).where(is_nonzero)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: xxhash64(lit(seed), "vector")
            for seed, name in enumerate(DIGEST_COLUMNS)
        }
    )


def _select_eligible_items(df: DataFrame, k: int) -> tuple[DataFrame, _VectorBounds]:
    """Deduplicate by id and keep the `k` smallest ids per distinct vector, since no others can ever be returned.

    Both steps work on ids and digests, so vectors are not shuffled as long as the duplicates fit in a broadcast.
    """
    norm = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
    digests, metrics = materialize_and_measure(
        _with_digest(df).selectExpr(
            "id", *DIGEST_COLUMNS, "size(vector) AS dimension", norm
        ),
        n_rows=count("*"),
        n_ids=count_distinct("id"),
        dimension=F.max("dimension"),
        largest_norm=F.max("norm"),
    )
    if metrics.pop("n_ids") < metrics["n_rows"]:
        duplicate_ids = Lookup(
            digests.groupBy("id").count().where("count > 1").select("id"), ["id"]
        )
        df = materialize(
            duplicate_ids.join(df, "anti").unionByName(
                _deduplicate_by_id(duplicate_ids.join(df, "semi"))
            )
        )
        digests = _with_digest(df)

    copy_no = row_number().over(Window.partitionBy(*DIGEST_COLUMNS).orderBy("last_id"))
    numbered = digests.select(*DIGEST_COLUMNS, F.col("id").alias("last_id")).withColumn(
        "copy_no", copy_no
    )
    id_cutoffs = Lookup(
        numbered.where(F.col("copy_no") == k).drop("copy_no"), DIGEST_COLUMNS
    )
    if not id_cutoffs.is_empty:
        df = (
            id_cutoffs.join(_with_digest(df), "left")
            .where("id <= nvl(last_id, id)")
            .select("id", "vector")
        )
    return df if id_cutoffs.is_small else materialize(df), _VectorBounds(**metrics)


def _generate_candidates(
    items: DataFrame,
    bounds: _VectorBounds,
    distinct: Lookup,
    k: int,
    index: CurveIndexConfig,
) -> DataFrame:
    """Return the `id` of the top candidates, slightly more than `k`, in the windows of each distinct `query`.

    `rough` is the approximate score from the codes, and `is_agreed` is whether the curves agree on the shortlist.
    """
    if not bounds.n_rows or distinct.is_empty:
        return small_table(
            items.sparkSession,
            [],
            "query long, id long, rough double, is_agreed boolean",
        )
    queries = distinct.table.selectExpr("query AS id", "asked AS vector")
    points = items.withColumn("is_item", lit(True)).unionByName(
        queries.withColumn("is_item", lit(False))
    )
    n_queries = distinct.measured["n_rows"]
    dimension = max(bounds.dimension, distinct.measured["dimension"])
    probes = sample_by_hash(queries, ["vector"], index.n_probes, n_queries).toArrow()
    sample = sample_by_hash(items, ["id"], index.sample_rows, bounds.n_rows).toArrow()

    float_type = (
        np.float32 if dict(points.dtypes)["vector"] == "array<float>" else np.float64
    )
    lossless = VectorCodec(dimension, float_type, float_type)
    shortlist_size = math.ceil(k * SHORTLIST_PER_NEIGHBOUR)
    ground_truth = _brute_force(items, probes, lossless, k)
    for coding in (
        replace(lossless, number_type=np.int8),
        replace(lossless, number_type=np.int16),
        lossless,
    ):
        retrievable = (
            ground_truth
            if coding is lossless
            else ground_truth & _brute_force(items, probes, coding, shortlist_size)
        )
        if len(retrievable) >= (1 - QUANTIZATION_LOSS * (1 - index.recall)) * len(
            ground_truth
        ):
            break

    encoded = _encode_points(points, sample, probes, coding, bounds.largest_norm, index)
    codes, metrics = materialize_and_measure(encoded, n_items=count_if("is_item"))
    n_items = metrics["n_items"]
    places = _curve_positions(
        codes.select("id", "is_item", posexplode("keys").alias("curve", "key")), n_items
    )
    reach, block_rows = _estimate_window_sizes(
        places,
        retrievable,
        index.recall * len(ground_truth) / len(retrievable),
        dimension,
    )
    log.info(
        "A recall of %s takes %s of %s vectors to either side, with %s",
        index.recall,
        reach,
        n_items,
        coding,
    )
    accepted, active_places = [], places
    while True:
        matches = _search_windows(
            active_places,
            reach,
            block_rows,
            n_items,
            codes.drop("keys"),
            coding,
            shortlist_size,
        )
        shortlists = materialize(
            _merge_curve_matches(
                _rank_top_k(matches, shortlist_size), k, index.n_curves
            )
        )
        reach = WIDENING_FACTOR * max(reach, block_rows // 2, shortlist_size)
        # Once the windows add up to the length of a curve, exact search is cheaper.
        if 2 * reach * index.n_curves >= n_items:
            return union_all([*accepted, shortlists])
        retry_queries = Lookup(
            shortlists.where("NOT is_agreed").selectExpr("query AS id").distinct(),
            ["id"],
        )
        if retry_queries.is_empty:
            return union_all([*accepted, shortlists])
        accepted.append(shortlists.where("is_agreed"))
        active_places = places.where("is_item").unionByName(
            retry_queries.join(places.where("NOT is_item"), "semi")
        )
        block_rows = _block_rows(reach, dimension)


def _merge_curve_matches(matches: DataFrame, k: int, n_curves: int) -> DataFrame:
    """Deduplicate matches across curves and flag whether the curves agree.

    They agree if each of the top `k` was found on multiple curves, and on at least half of the curves on average.
    """
    match_counts = matches.groupBy(
        "query", "id", "rank", F.col("score").alias("rough")
    ).count()
    votes = when(F.col("rank") <= k, F.col("count"))
    query_window = Window.partitionBy("query")
    is_agreed = (F.min(votes).over(query_window) > 1) & (
        avg(votes).over(query_window) >= n_curves / 2
    )
    return match_counts.select("query", "id", "rough", is_agreed.alias("is_agreed"))


def _brute_force(
    items: DataFrame, probes: pa.Table, coding: VectorCodec, k: int
) -> Pairs:
    """Return (probe id, item id) pairs for each probe's top `k` items, scoring all vectors as quantized by `coding`."""

    def quantize(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["id"].to_numpy(), coding.decode(
            coding.encode(to_matrix(batch["vector"], coding.dimension))
        )

    broadcast_probes = items.sparkSession.sparkContext.broadcast(quantize(probes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(
                *broadcast_probes.value, *quantize(batch), k
            ).to_batches()

    return set(
        map(
            tuple,
            _rank_top_k(items.mapInArrow(search, MATCH_SCHEMA), k)
            .select("query", "id")
            .collect(),
        )
    )


def _encode_points(
    points: DataFrame,
    sample: pa.Table,
    probes: pa.Table,
    coding: VectorCodec,
    largest_norm: float,
    index: CurveIndexConfig,
) -> DataFrame:
    """Compute each point's `code` and per-curve `keys`, with the curves fitted to the item `sample` and `probes`."""
    examples = np.concatenate(
        [to_matrix(table["vector"], coding.dimension) for table in (sample, probes)]
    )
    unit_examples = project_to_unit_sphere(
        examples, np.arange(len(examples)) >= len(sample), largest_norm
    )
    rng = np.random.default_rng(index.seed)
    curves = [Curve.fit(unit_examples, rng) for _ in range(index.n_curves)]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], coding.dimension)
            unit_vectors, codes = project_to_unit_sphere(
                vectors, ~np.array(batch["is_item"]), largest_norm
            ), coding.encode(vectors)
            keys = pa.array(
                zip(*(curve.keys(unit_vectors) for curve in curves)),
                pa.list_(pa.binary()),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "is_item": batch["is_item"],
                    "code": codes,
                    "keys": keys,
                }
            )

    return points.mapInArrow(
        encode_batches, "id long, is_item boolean, code binary, keys array<binary>"
    )


def _curve_positions(keys: DataFrame, n_items: int) -> DataFrame:
    """Compute each point's position (`place`) on each `curve`, as the number of items preceding it."""

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_before = 0
        for batch in batches:
            is_item = np.array(batch["is_item"])
            yield batch.append_column(
                "in_range", pa.array(n_before + np.cumsum(is_item) - is_item)
            )
            n_before += is_item.sum()

    spark = keys.sparkSession
    sort_cols = ["curve", "key", "is_item", "id"]
    sorted_keys = keys.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    tagged = sorted_keys.selectExpr(
        "id", "is_item", "curve", "spark_partition_id() AS range"
    )
    local_positions = materialize(
        tagged.mapInArrow(
            count_items, f"{tagged.schema.toNullable().toDDL()}, in_range long"
        )
    )

    # Collects only one row per shuffle partition.
    sizes = sorted(local_positions.groupBy("range").agg(count_if("is_item")).collect())
    starts = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    offsets = small_table(
        spark,
        zip((partition_id for partition_id, _ in sizes), starts),
        "range int, start long",
    )
    position_expr = f"start + in_range - curve * {n_items}L AS place"
    return local_positions.join(broadcast(offsets), "range").selectExpr(
        "id", "is_item", "curve", position_expr
    )


def _estimate_window_sizes(
    places: DataFrame, neighbours: Pairs, share: float, dimension: int
) -> tuple[int, int]:
    """Return the window radius needed to find a fraction `share` of `neighbours`, and the block size, both in items."""
    endpoints = {
        point for probe, item in neighbours for point in ((probe, False), (item, True))
    }
    endpoints_df = broadcast(
        small_table(places.sparkSession, endpoints, "id long, is_item boolean")
    )
    positions_pdf = (
        places.join(endpoints_df, ["id", "is_item"])
        .toPandas()
        .sort_values(["id", "is_item", "curve"])
    )
    positions = dict(
        zip(
            sorted(endpoints),
            positions_pdf["place"].to_numpy().reshape(len(endpoints), -1),
        )
    )
    probe_pos, item_pos = np.stack(
        [
            (positions[probe, False], positions[item, True])
            for probe, item in neighbours
        ],
        axis=1,
    )

    def estimate_reach(block_rows: int) -> int:
        """Estimate the window radius, given that every block a window overlaps is searched in full."""
        block_start = item_pos // block_rows * block_rows
        min_reach = np.maximum(
            block_start - probe_pos, probe_pos - (block_start + block_rows - 1)
        ).min(axis=1)
        return int(np.quantile(min_reach, min(share, 1), method="higher"))

    block_rows = _block_rows(estimate_reach(1), dimension)
    return estimate_reach(block_rows), block_rows


def _block_rows(reach: int, dimension: int) -> int:
    return max(MIN_BLOCK_ROWS, min(reach // 2, VALUES_PER_BLOCK // dimension))


def _search_windows(
    places: DataFrame,
    reach: int,
    block_rows: int,
    n_items: int,
    codes: DataFrame,
    coding: VectorCodec,
    k: int,
) -> DataFrame:
    """Return each query's top `k` matches in every block its windows overlap. A window spans at least `k` items."""
    item_blocks = places.where("is_item").selectExpr(
        "curve", f"place div {block_rows} AS block", "id"
    )
    first = f"greatest(place - {max(reach, k)}, 0)"
    last = f"least(place + {max(reach, k)}, {n_items - 1})"
    blocks_expr = (
        f"explode(sequence({first} div {block_rows}, {last} div {block_rows})) AS block"
    )
    query_blocks = places.where("NOT is_item").selectExpr("curve", blocks_expr, "id")

    # Salt skewed blocks, which have far more queries than items, to spread their queries over several tasks.
    salt_counts = query_blocks.groupBy("curve", "block").agg(
        ceil(count("*") / (2 * block_rows)).alias("n_shares")
    )
    skewed_blocks = Lookup(salt_counts.where("n_shares > 1"), ["curve", "block"])

    def group_by_tile(df: DataFrame, side_codes: DataFrame, share: str) -> GroupedData:
        tile_cols = ["curve", "block", "share"]
        with_codes = skewed_blocks.join(df, "left").join(side_codes, "id")
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
        aliased = with_codes.withColumn("share", expr(share)).select(
            *(col(n).alias(n) for n in (*tile_cols, "id", "code"))
        )
        return aliased.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_cols
        ).groupBy(*tile_cols)

    def search(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        queries, items = (
            (table["id"].to_numpy(), coding.decode(table["code"]))
            for table in (query_table, item_table)
        )
        return find_top_k_matches(*queries, *items, k)

    query_tiles = group_by_tile(
        query_blocks, codes.where("NOT is_item"), "pmod(xxhash64(id), nvl(n_shares, 1))"
    )
    item_tiles = group_by_tile(
        item_blocks,
        codes.where("is_item"),
        "explode(sequence(0L, nvl(n_shares, 1) - 1))",
    )
    return query_tiles.cogroup(item_tiles).applyInArrow(search, MATCH_SCHEMA)


def _rerank(
    shortlists: DataFrame, items: DataFrame, queries: Lookup, k: int
) -> DataFrame:
    """Rerank the shortlist of each `query` by exact score, returning the top `k` `matches` and the k-th score as `bar`.

    `is_sure` is true if the curves agree and `bar` exceeds the shortlist cutoff by more than the quantization error.
    """
    score = "aggregate(zip_with(asked, vector, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + nvl(x, 0))"
    query_vectors = broadcast(queries.table) if queries.is_small else queries.table
    scored = (
        _with_vectors(shortlists, items)
        .join(query_vectors, "query")
        .withColumn("score", expr(score))
    )
    excluded_bound = expr(
        "if(bool_and(is_agreed), min(rough) + 2 * max(abs(score - rough)), NULL) AS left_out"
    )
    top_matches = scored.groupBy("query").agg(_collect_top_k(k), excluded_bound)
    with_threshold = top_matches.withColumn(
        "bar", expr(f"nvl(get(matches, {k - 1}).score, double('-inf'))")
    )
    return with_threshold.selectExpr(
        "query", "matches", "bar", "nvl(bar >= left_out, false) AS is_sure"
    )


def _exact_search(
    unresolved: DataFrame, items: DataFrame, bounds: _VectorBounds, k: int
) -> DataFrame:
    """Find the top `k` `matches` scoring at least `bar` for each unresolved `query`, by tiled brute-force search."""
    queries, metrics = materialize_and_measure(
        unresolved.select("query", "asked", "bar"),
        n_rows=count("*"),
        dimension=F.max(F.size("asked")),
    )
    if not metrics["n_rows"]:
        return unresolved.select("query", "matches")
    dimension = max(bounds.dimension, metrics["dimension"])
    block_rows = _block_rows(bounds.n_rows, dimension)
    n_buckets = {
        "block": math.ceil(bounds.n_rows / block_rows),
        "share": math.ceil(metrics["n_rows"] / block_rows),
    }

    def group_by_tile(
        df: DataFrame, key: str, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        bucket_expr = (
            f"pmod(xxhash64({key}), {n_buckets[hashed_axis]}) AS {hashed_axis}"
        )
        tiled = df.selectExpr(
            "*",
            bucket_expr,
            f"explode(sequence(0L, {n_buckets[replicated_axis] - 1})) AS {replicated_axis}",
        )
        return tiled.repartition(
            get_shuffle_partitions(df.sparkSession), *n_buckets
        ).groupBy(*n_buckets)

    def search(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        query_vectors = to_matrix(query_table["asked"], dimension)
        item_vectors = to_matrix(item_table["vector"], dimension)
        thresholds = query_table["bar"].to_numpy()
        return find_top_k_matches(
            query_table["query"].to_numpy(),
            query_vectors,
            item_table["id"].to_numpy(),
            item_vectors,
            k,
            thresholds,
        )

    tiles = group_by_tile(queries, "query", "share", "block").cogroup(
        group_by_tile(items, "id", "block", "share")
    )
    return (
        _rank_top_k(tiles.applyInArrow(search, MATCH_SCHEMA), k)
        .groupBy("query")
        .agg(_collect_top_k(k))
    )


def _collect_top_k(k: int) -> Column:
    """Aggregate a small group into a sorted `matches` array of its top `k` entries."""
    entry = struct((-F.col("score")).alias("order"), "id", "score")
    return F.slice(sort_array(collect_list(entry)), 1, k).alias("matches")


def _with_vectors(shortlists: DataFrame, items: DataFrame) -> DataFrame:
    """Join the shortlists to their item vectors, broadcasting the shortlists if they are small.

    Otherwise, broadcast only the hot keys: vectors with a large norm that appear on many shortlists.
    """
    lookup = Lookup(shortlists, ["query", "id"])
    pairs = lookup.table
    if lookup.is_small:
        return items.join(broadcast(pairs), "id")
    hot_keys = find_hot_groups(pairs, ["id"])
    if not hot_keys:
        return pairs.join(items, "id")
    hot_pairs = pairs.where(hot_keys.is_hot).join(
        broadcast(items.where(hot_keys.is_hot)), "id"
    )
    return pairs.where(~hot_keys.is_hot).join(items, "id").unionByName(hot_pairs)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep the matches for each query's top `k` distinct items and add their `rank`."""
    rank = dense_rank().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import (
    NAN,
    assert_rows_equal,
    edit_distance,
    get_physical_plan,
    sort_key,
)
from tieout.plans import graphs
from tieout.plans.allotment import allocate
from tieout.plans.graphs import find_roots, nearest_origins
from tieout.plans.hot_groups import find_hot_groups
from tieout.plans.lookup import Lookup
from tieout.plans.rank_pairing import pair_by_rank
from tieout.plans.repeat import repeat_rows
from tieout.plans.running import (
    contains_percentile,
    group_total,
    running_totals,
    running_total,
)
from tieout.plans.scratch import union_all
from tieout.plans.similar_text import join_similar_text
from tieout.plans.tiled_join import tiled_join
from tieout.settings import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS, configured


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing so that partition skew is observable on small tables."""
    with configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            SLICE_ROWS: 200,
            TILE_ROWS: 50,
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one key has half of the rows, and half of those are duplicates of one row."""
    return spark.range(40_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS k", "if(id % 4 = 0, 0, id) AS x"
    )


def max_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_splits_only_hot_groups(skewed, unmerged):
    hot_groups = find_hot_groups(skewed, ["k"], ["x"])
    assert_rows_equal(skewed.filter(hot_groups.is_hot).select("k").distinct(), [(-1,)])
    assert skewed.select(hot_groups.slice_no).distinct().count() > 10
    assert find_hot_groups(skewed.filter("k > 0"), ["k"], ["x"]) is None


def test_distributes_hot_key_across_partitions(spark, skewed, unmerged):
    assert max_partition_fraction(pair_by_rank(skewed, skewed, ["k"], ["x"])) < 0.15
    assert (
        max_partition_fraction(
            running_totals(skewed, ["k"], ["x"], {"n": count("*")}).filter(
                running_total("n") > 0
            )
        )
        < 0.25
    )
    joined_df = tiled_join(
        skewed.filter("x BETWEEN 1 AND 4000"), skewed.filter("x > 36000"), ["k"], "full"
    )
    assert max_partition_fraction(joined_df) < 0.3
    assert (
        max_partition_fraction(
            repeat_rows(spark.range(1).selectExpr("id", "40000 AS n"), "n")
        )
        < 0.25
    )
    with configured(spark, {BROADCAST_BYTES: 0}):
        assert (
            max_partition_fraction(
                Lookup(skewed.select("k").distinct(), ["k"]).join(skewed, "semi")
            )
            < 0.15
        )


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_sequential_sum(table, both_plans, keys):
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, "a", "a", f"k{i}"]) if keys else "",
            choice([None, NAN, -1.5, 0.0, float(i)]),
        )
        for i in range(200)
    ]
    expected_result = []
    for (key, value), n in Counter(rows).items():
        group = [row[1:] for row in rows if row[0] == key]
        expected_result.append(
            (
                value,
                n,
                sum(sort_key(other) <= sort_key([value]) for other in group),
                len(group),
            )
        )
    totals = running_totals(
        table(rows, "k string, x double"), keys, ["x"], {"n": count("*")}
    )
    assert_rows_equal(
        totals.select("x", "n", running_total("n"), group_total("n")), expected_result
    )


def test_percentile_positions_round_up(spark):
    ranked = running_totals(spark.range(1, 102), [], ["id"], {"n": count("*")})
    assert_rows_equal(
        ranked.filter(
            contains_percentile("n", 50) | contains_percentile("n", 99)
        ).select("id"),
        [(51,), (100,)],
    )


def test_lookup_joins_are_null_safe_under_every_plan(table, both_plans):
    df = table([(1,)] * 9 + [(None,), (2,), (99,)], "k int")
    lookup = Lookup(
        table([(1, "one"), (None, "none"), (3, "three")], "k bigint, name string"),
        ["k"],
    )
    matched_rows = [(1, "one")] * 9 + [(None, "none")]
    assert_rows_equal(lookup.join(df, "inner"), matched_rows)
    assert_rows_equal(lookup.join(df, "left"), [*matched_rows, (2, None), (99, None)])
    assert_rows_equal(lookup.join(df, "semi"), [row[:1] for row in matched_rows])
    assert_rows_equal(lookup.join(df, "anti"), [(2,), (99,)])


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(100)
    with configured(spark, {BROADCAST_BYTES: 50_000}):
        assert "Broadcast" in get_physical_plan(
            Lookup(df.withColumn("note", lit("x")), ["id"]).join(df, "left")
        )
        assert "Broadcast" not in get_physical_plan(
            Lookup(df.withColumn("note", lit("x" * 999)), ["id"]).join(df, "left")
        )


def test_find_roots_handles_chains_stars_and_cycles(table, both_plans):
    chain = [(node, node - 1) for node in range(70)]
    star = [(100, None), *((node, 100) for node in range(101, 120))]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    assert_rows_equal(
        find_roots(table(chain + star + cycles, "node int, parent int")),
        [(node, 0, node) for node, _ in chain]
        + [(node, 100, int(node > 100)) for node, _ in star]
        + [(node, None, None) for node, _ in cycles],
    )


@pytest.mark.parametrize("seed", range(2))
def test_nearest_origins_matches_breadth_first_search(table, both_plans, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(260)]
    edges += [
        (0, 1000),
        *((node, node + 1) for node in range(1000, 1300)),
        (1300, 1100),
        (None, 5),
    ]
    visited = {origin: (0, origin) for origin in range(8)}
    frontier = dict(visited)
    while frontier:
        candidates = sorted(
            (
                (frontier[src], node)
                for src, node in edges
                if src in frontier and node not in visited
            ),
            reverse=True,
        )
        frontier = {node: (hops + 1, origin) for (hops, origin), node in candidates}
        visited |= frontier
    result = nearest_origins(
        table(zip(range(8)), "node int"), table(edges, "via int, node int")
    )
    assert_rows_equal(result, [(node, *route) for node, route in visited.items()])


def test_nearest_origins_stores_each_route_once_in_deep_graph_with_unreachable_cycle(
    table, monkeypatch
):
    def record_lookup(*args, **kwargs) -> Lookup:
        lookups.append(Lookup(*args, **kwargs))
        return lookups[-1]

    lookups = []
    monkeypatch.setattr(graphs, "Lookup", record_lookup)
    dag_edges = [
        (2 * level + i, 2 * level + 2 + j)
        for level in range(70)
        for i in (0, 1)
        for j in (0, 1)
    ]
    edges = table([*dag_edges, (-1, -2), (-2, -3), (-3, -1)], "via int, node int")
    result = nearest_origins(table([(0,)], "node int"), edges)
    assert_rows_equal(
        result, [(node, node // 2, 0) for node in range(142) if node != 1]
    )
    frontiers = [
        lookup.table
        for lookup in lookups
        if lookup.table.columns == ["node", "cost", "origin"]
    ]
    assert union_all(frontiers).count() == 141, "Each route should be stored once"


def test_allocate_matches_sequential_greedy_allocation(table):
    rng = random.Random(2)
    pools = {
        pool: [100 * pool + n for n in range(rng.randrange(7))] for pool in range(40)
    }
    options = {
        option: Counter(rng.choices(range(40), k=rng.randrange(2, 4)))
        for option in range(60)
    }
    members = table(
        [(pool, member) for pool in pools for member in pools[pool]],
        "pool int, member int",
    )
    demand_rows = [
        (option, *demand) for option in options for demand in options[option].items()
    ]
    expected_result = []
    for option, demand in options.items():
        for instance in range(min(len(pools[pool]) // n for pool, n in demand.items())):
            expected_result += [
                (pools[pool].pop(0), option, instance + 1) for pool in demand.elements()
            ]
    assert_rows_equal(
        allocate(members, table(demand_rows, "option int, pool int, needs int")),
        expected_result,
    )


def test_slice_boundaries_do_not_embed_full_strings(spark, unmerged):
    df = spark.range(2000).selectExpr("1 AS k", "repeat(md5(string(id)), 1000) AS memo")
    assert len(str(find_hot_groups(df, ["k"], ["memo"]).slice_no)) < 32_000


@pytest.mark.parametrize("tile_rows", [1000, 3])
def test_similarity_join_matches_brute_force(spark, tables, tile_rows):
    rng = random.Random(3)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    names = [
        "".join(rng.choices("abcdefgh", k=rng.randrange(9, 14)))
        + rng.choice([" & co", " ltd", " bros"])
        for _ in range(90)
    ]
    expected = [
        (int(index % 10 == 0), name) for index, name in enumerate([*names, "", "ab"])
    ]
    actual = [(key, apply_random_edits(name)) for key, name in expected]
    distances = {
        (*e, *a): edit_distance(e[1], a[1])
        for e in expected
        for a in actual
        if e[0] == a[0]
    }
    with configured(spark, {TILE_ROWS: tile_rows}):
        result = join_similar_text(
            *tables(expected, actual, "k int, name string"), ["k"], "name", 3
        )
        assert_rows_equal(
            result,
            [
                (*pair, distance)
                for pair, distance in distances.items()
                if distance <= 3
            ],
        )

"""Graph traversals that handle arbitrary depth, cycles and high-degree nodes in far fewer iterations than hops.

Each iteration is materialized to shared storage, which truncates the lineage and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, struct

from tieout.functions.columns import quote_all
from tieout.plans.lookup import Lookup
from tieout.plans.scratch import materialize, union_all

JUMPS_PER_PASS = 4


def build_iteration_lookup(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> Lookup:
    """Build a `Lookup` for one iteration of a graph algorithm. It is broadcast only if it is very small."""
    return Lookup(df, keys, per_pass=True, **aggregates)


def find_roots(parents: DataFrame, forest: Sequence[str] = ()) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given one `parent` per node.

    Both are null if the node's ancestry contains a cycle. A node whose parent is null or not in the table is a root.
    The `forest` columns identify independent hierarchies. Uses pointer jumping, so each iteration at least doubles
    the distance traversed from every node.
    """
    forest_cols = quote_all(forest)
    paths = parents.selectExpr(
        *forest_cols, "node", "node AS root", "0L AS depth", "parent AS above"
    )
    prev_n_unresolved = None
    while True:
        ancestor_lookup = build_iteration_lookup(
            paths.selectExpr(
                *forest_cols,
                "node AS above",
                "root AS its_root",
                "depth AS its_depth",
                "above AS its_above",
            ),
            ["above", *forest],
            n_climbing=F.count("its_above"),
        )
        paths = ancestor_lookup.table.toDF(*paths.columns)
        # Each iteration resolves the pending node closest to a root, so no progress means only cycles remain.
        if ancestor_lookup.measured["n_climbing"] in (0, prev_n_unresolved):
            break
        prev_n_unresolved = ancestor_lookup.measured["n_climbing"]

        unresolved = paths.filter("above IS NOT NULL")
        for _ in range(JUMPS_PER_PASS if ancestor_lookup.is_small else 1):
            unresolved = ancestor_lookup.join(unresolved, "left").selectExpr(
                *forest_cols,
                "node",
                "nvl(its_root, root) AS root",
                "depth + nvl(its_depth + 1, 0) AS depth",
                "its_above AS above",
            )
        paths = paths.filter("above IS NULL").union(unresolved)
    return paths.selectExpr(
        *forest_cols,
        "node",
        "if(above IS NULL, root, NULL) AS root",
        "int(if(above IS NULL, depth, NULL)) AS depth",
    )


def nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` along `edges` (`via` to `node`), with its `hops` and `origin`.

    `origin` is the nearest origin, with ties broken by the smallest value.
    """
    return _shortest_paths(origins, edges, 1).selectExpr(
        "node", "int(cost) AS hops", "origin"
    )


def longest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` with its longest path length in `hops`. `edges` must be acyclic."""
    return _shortest_paths(origins, edges, -1).selectExpr("node", "int(-cost) AS hops")


def _shortest_paths(
    origins: DataFrame, edges: DataFrame, cost_per_hop: int
) -> DataFrame:
    """Find minimum-cost paths, contracting single-parent chains with `find_roots` so only junctions are searched."""
    edges_with_origins = (
        edges.filter("via != node")
        .select("node", "via")
        .unionByName(origins, allowMissingColumns=True)
    )
    in_edges = materialize(edges_with_origins.distinct())
    parents = in_edges.groupBy("node").agg(
        expr("if(count(*) = 1, first(via), NULL) AS parent")
    )
    chains = build_iteration_lookup(
        find_roots(parents).filter("root IS NOT NULL"), ["node"]
    )

    junction_in_edges = (
        chains.join(in_edges, "inner")
        .filter("depth = 0")
        .selectExpr("node AS next", "via AS node")
    )
    weight_expr = f"(depth + 1) * {cost_per_hop} AS toll"
    contracted_edges = chains.join(junction_in_edges, "inner").selectExpr(
        "root AS node", "next", weight_expr
    )
    paths = _search_frontier(
        origins.selectExpr("node", "0L AS cost", "node AS origin"),
        build_iteration_lookup(contracted_edges, ["node"]),
    )
    reachable = build_iteration_lookup(
        paths.withColumnRenamed("node", "root"), ["root"]
    ).join(chains.table, "inner")
    return reachable.selectExpr(
        "node", f"cost + depth * {cost_per_hop} AS cost", "origin"
    )


def _search_frontier(initial_paths: DataFrame, edges: Lookup) -> DataFrame:
    """Relax edges until convergence, extending and writing only the paths improved by the previous iteration."""

    def select_min_cost_paths(paths: DataFrame) -> DataFrame:
        best = F.min(struct(*paths.drop("node").columns)).alias("best")
        return paths.groupBy("node").agg(best).select("node", "best.*")

    frontier = build_iteration_lookup(initial_paths.distinct(), ["node"])
    visited = [frontier.table]
    while not frontier.is_empty and not edges.is_empty:
        extended = frontier.join(edges.table, "inner")
        candidates = select_min_cost_paths(
            extended.selectExpr("next AS node", "cost + toll AS cost", "origin")
        )
        for _ in range(JUMPS_PER_PASS if edges.is_small else 0):
            keep_or_extend = "inline(array(struct(node, cost), struct(next AS node, cost + toll AS cost)))"
            candidates = select_min_cost_paths(
                edges.join(candidates, "left")
                .selectExpr(keep_or_extend, "origin")
                .filter("cost IS NOT NULL")
            )
        candidate_lookup = build_iteration_lookup(
            candidates.withColumn("is_new", lit(True)), ["node"]
        )
        existing_paths = candidate_lookup.join(union_all(visited), "semi").withColumn(
            "is_new", lit(False)
        )
        frontier = build_iteration_lookup(
            select_min_cost_paths(candidate_lookup.table.unionByName(existing_paths))
            .filter("is_new")
            .drop("is_new"),
            ["node"],
        )
        visited.append(frontier.table)
    return select_min_cost_paths(union_all(visited))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle of `edges` with its strongly connected `component`. May include other nodes.

    Under any node ordering, nodes in one component share the same minimum ancestor and minimum descendant. When
    these are the same node, it becomes the component ID. Edges whose endpoints differ on either cannot be on a cycle
    and are dropped, and the search repeats on the remaining edges with a new random ordering.
    """
    edges = edges.filter("via != node").select("via", "node").distinct()
    components = []
    for seed in count():
        endpoints = edges.selectExpr(
            "inline(array(struct(via AS node, 1 AS way), struct(node, 2 AS way)))"
        )
        internal_nodes = build_iteration_lookup(
            endpoints.groupBy("node")
            .agg(bit_or("way").alias("ways"))
            .filter("ways = 3"),
            ["node"],
        )
        if internal_nodes.is_empty:
            return union_all(
                [
                    *components,
                    internal_nodes.table.selectExpr("node", "node AS component"),
                ]
            )
        edges = materialize(_filter_same_label_edges(edges, internal_nodes))
        min_nodes = _find_min_reachable_nodes(edges, seed)
        components.append(
            min_nodes.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS component"
            )
        )
        unassigned = min_nodes.filter("ancestor != descendant").selectExpr(
            "node", "struct(ancestor, descendant) AS firsts"
        )
        edges = materialize(
            _filter_same_label_edges(
                edges, build_iteration_lookup(unassigned, ["node"])
            )
        )


def label_endpoints(edges: DataFrame, labels: Lookup) -> DataFrame:
    """Add `via_label` and `node_label` to `edges`, dropping edges with an endpoint missing from `labels`.

    `labels` must contain `node` and exactly one label column.
    """
    (label,) = quote_all(labels.table.drop("node").columns)
    dst_labeled = labels.join(edges, "inner").selectExpr(
        "via AS node", "node AS head", f"{label} AS node_label"
    )
    return labels.join(dst_labeled, "inner").selectExpr(
        "node AS via", "head AS node", f"{label} AS via_label", "node_label"
    )


def _filter_same_label_edges(edges: DataFrame, labels: Lookup) -> DataFrame:
    return (
        label_endpoints(edges, labels)
        .filter("via_label = node_label")
        .select("via", "node")
    )


def _find_min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum `ancestor` and `descendant` in hash order, including the node itself.

    Labels propagate from a node's neighbours and from its current minimum, so each iteration covers more hops.
    """
    adjacency = edges.selectExpr(
        "inline(array(struct(via AS node, true AS up, node AS asker), struct(node, false AS up, via AS asker)))"
    )
    candidates = adjacency.selectExpr(
        "explode(array(node, asker)) AS node", "up"
    ).selectExpr("*", "node AS first")
    prev_checksum = None
    while True:
        min_labels = candidates.groupBy("node", "up").agg(
            expr(f"min(struct(xxhash64({seed}, first), first)).first AS first")
        )
        checksum = expr(f"sum(cast(xxhash64({seed}, first) AS decimal(20)))")
        labels = build_iteration_lookup(min_labels, ["node", "up"], progress=checksum)
        if labels.measured["progress"] == prev_checksum:
            ancestor = expr("max(if(up, first, NULL))")
            descendant = expr("max(if(up, NULL, first))")
            return labels.table.groupBy("node").agg(
                ancestor.alias("ancestor"), descendant.alias("descendant")
            )
        prev_checksum = labels.measured["progress"]
        propagation_edges = adjacency.unionByName(
            labels.table.selectExpr("first AS node", "up", "node AS asker")
        )
        candidates = labels.join(propagation_edges, "inner").selectExpr(
            "asker AS node", "up", "first"
        )

"""Find the connected components of a graph of any size or topology by randomized contraction.

Each iteration reseeds the hash and maps every node to the lowest-hashing node among itself and its neighbours. This
contracts chains as fast as cliques, so the number of iterations is logarithmic in the component size. Each iteration
is materialized to shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in the (`one`, `other`) edge list with its `component`, identified by one of its nodes.

    Edges are undirected and self-loops are ignored. The edges of a high-degree node are spread across tasks.
    """
    mapping_dfs = []
    for seed in count():
        canonical_edges_df = edges_df.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges_df = materialize(canonical_edges_df.distinct())
        node_mapping = Lookup(_min_hash_neighbours(edges_df, seed), ["node"])
        if node_mapping.is_empty:
            break
        mapping_dfs.append(node_mapping.table)
        source_mapped_df = node_mapping.join(
            edges_df.toDF("node", "other"), "inner"
        ).selectExpr("merged AS one", "other AS node")
        edges_df = node_mapping.join(source_mapped_df, "inner").selectExpr(
            "one", "merged AS other"
        )

    components_df = node_mapping.table.toDF("node", "component")
    for mapping_df in reversed(mapping_dfs):
        # A contracted node with no remaining edges is absent from later iterations, so it becomes the component id.
        components_df = lookup_join(
            mapping_df, components_df.toDF("merged", "component"), ["merged"], "left"
        ).selectExpr("node", "nvl(component, merged) AS component")
    return components_df


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = (
        f"if(xxhash64({seed}, one) < xxhash64({seed}, other), one, other)"
    )
    candidates_df = edges_df.selectExpr(
        "explode(array(one, other)) AS node", f"{min_endpoint_sql} AS offer"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS merged")
    )

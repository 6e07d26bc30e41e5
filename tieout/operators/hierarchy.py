"""Comparison of parent-child hierarchies by each node's root and depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieout.functions.columns import col
from tieout.plans.graphs import find_roots
from tieout.plans.sides import IS_EXPECTED, differs, union_sides, pivot_sides


def hierarchy_root_diff(
    expected: DataFrame, actual: DataFrame, key: str, parent_key: str
) -> DataFrame:
    """Return the keys present on both sides whose root or depth differs, with the values from each side.

    A key with multiple rows uses its smallest parent. Root and depth are null if the path reaches a cycle.
    """
    parents = (
        union_sides(expected, actual, [key, parent_key])
        .groupBy(IS_EXPECTED, col(key).alias("node"))
        .agg(F.min(col(parent_key)).alias("parent"))
        .filter("node IS NOT NULL")
    )
    roots = find_roots(parents, forest=[IS_EXPECTED])
    return (
        pivot_sides(roots, ["node"], ["root", "depth"], count("*").alias("n_sides"))
        .filter((F.col("n_sides") == 2) & (differs("root") | differs("depth")))
        .select(
            F.col("node").alias(key),
            "root_expected",
            "root_actual",
            "depth_expected",
            "depth_actual",
        )
    )

"""Fuzzy record linkage for missing records that reappear under a new id with a similar name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tieout.functions.columns import col
from tieout.operators.keys import find_unmatched_rows
from tieout.plans.lookup import lookup_join
from tieout.plans.scratch import materialize
from tieout.plans.sides import split_sides
from tieout.plans.similar_text import join_similar_text


def relink_records(
    expected: DataFrame,
    actual: DataFrame,
    key: str,
    name: Column,
    blocking_key: Column,
    max_edits: int = 3,
) -> DataFrame:
    """Link each missing `old_<key>` to the `new_<key>` with the closest name and the same `blocking_key`.

    Names must be within an edit distance of `max_edits`, and ties go to the smallest id. Also returns the `distance`
    and the number of new ids within the threshold (`n_candidates`). Multiple old ids may link to the same new id.
    """
    record_dfs = [
        df.select(col(key), blocking_key, name).toDF("id", "place", "name")
        for df in (expected, actual)
    ]
    old_df, new_df = split_sides(
        materialize(find_unmatched_rows(*record_dfs, ["id"]).dropna().distinct())
    )

    # Deduplicate new ids that share their only name. Ids with multiple names stay separate so each is counted once.
    name_counts_df = new_df.groupBy("id").agg(count("*").alias("n_names"))
    candidates_df = (
        lookup_join(
            new_df,
            name_counts_df.filter("n_names > 1").selectExpr("id", "id AS apart"),
            ["id"],
            "left",
        )
        .groupBy("place", "name", "apart")
        .agg(F.min("id").alias("id"), count("*").alias("n_ids"))
    )
    best_matches_df = (
        join_similar_text(
            old_df.select("place", "name").distinct(),
            materialize(candidates_df),
            ["place"],
            "name",
            max_edits,
        )
        .groupBy(
            F.col("place_expected").alias("place"),
            F.col("name_expected").alias("name"),
            "id_actual",
        )
        .agg(F.min("distance").alias("distance"), F.max("n_ids_actual").alias("n_ids"))
        .groupBy("place", "name")
        .agg(
            F.min(struct("distance", "id_actual")).alias("best"),
            F.sum("n_ids").alias("n_candidates"),
        )
    )
    links_df = lookup_join(old_df, best_matches_df, ["place", "name"], "inner").select(
        "id", "best.id_actual", "best.distance", "n_candidates"
    )
    return links_df.toDF(f"old_{key}", f"new_{key}", "distance", "n_candidates")

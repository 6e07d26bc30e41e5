"""Apply deduplication results to the source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, min_by, struct

from tieout.functions.columns import col
from tieout.plans.lookup import Lookup, lookup_join


def select_representatives(
    docs: DataFrame,
    dedup_results: DataFrame,
    signature_fn: Callable[[Column], Column],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return exactly one row of `docs` for each group of duplicates.

    `dedup_results` has one row per row of `docs`: its `id`, the `signature` of its text from `signature_fn`, its
    `group`, and whether its id is `kept` in that group. Only dropped or duplicate ids are looked up, so the texts are
    not shuffled as long as those ids can be broadcast. Rows that share an id, including null, are disambiguated by
    recomputing their signatures. If they also share a group, the row with the smallest text is kept, with ties broken
    by the smallest row.
    """
    per_id = dedup_results.groupBy("id").agg(
        F.max("kept").alias("stays"), count("*").alias("n_rows")
    )
    id_lookup = Lookup(
        per_id.filter("NOT stays OR n_rows > 1").drop("n_rows"),
        ["id"],
        n_repeated=count_if("stays"),
    )
    # Nest the document columns in a struct to avoid column name collisions.
    rows = docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        struct("*").alias("document"),
    )
    if not id_lookup.measured["n_repeated"]:
        return id_lookup.join(rows, "anti").select("document.*")

    flagged = id_lookup.join(rows, "left")
    kept_keys = (
        id_lookup.join(dedup_results.filter("kept"), "semi")
        .select("id", "signature", "group")
        .distinct()
    )
    candidates = flagged.filter("stays").withColumn(
        "signature", signature_fn(F.col("text"))
    )
    min_doc = min_by("document", struct("text", F.col("document").cast("string")))
    deduped = (
        lookup_join(candidates, kept_keys, ["id", "signature"], "inner")
        .groupBy("group")
        .agg(min_doc.alias("document"))
    )
    return (
        flagged.filter("stays IS NULL")
        .select("document.*")
        .union(deduped.select("document.*"))
    )

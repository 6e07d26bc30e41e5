"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group to rule out collisions.

Grouping shuffles only the hashes. Text is then fetched for documents that share a hash, using a broadcast join if their
ids fit and a single shuffle on the id otherwise. Identical texts are combined map-side before the shuffle, so a text
with a billion copies costs one row per task.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from tieout.functions.columns import col
from tieout.llm.survivors import select_representatives
from tieout.llm.text import null_to_empty
from tieout.plans.lookup import Lookup, lookup_join
from tieout.plans.scratch import materialize

HASH_BYTES = 16
KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs_df: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag exact duplicates, returning the id, `keep_id`, `group_size`, `kept` and `digest` for each input row.

    Texts are compared byte for byte after `normalize`, with null treated as empty. Each duplicate group keeps its
    smallest or largest id, according to `keep`. A null id is kept only if its group has no other ids. Repeated rows
    each count towards `group_size` and get the same result. `digest` is the SHA-256 of the normalized text, and its
    first half is the content hash.
    """
    if keep not in KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {', '.join(KEEP_AGGREGATES)}, not {keep!r}"
        )
    texts_df = docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    hashed_df = materialize(
        _with_content(texts_df, normalize).select("id", "digest")
    ).withColumn("hash", _content_hash())

    duplicate_hashes_df = (
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_ids = Lookup(
        lookup_join(hashed_df, duplicate_hashes_df, ["hash"], "semi")
        .select("id")
        .distinct(),
        ["id"],
    )
    contents_df = _with_content(
        candidate_ids.join(texts_df, "semi"), normalize
    ).withColumn("hash", _content_hash())
    groups_df = contents_df.groupBy("hash", "content").agg(
        KEEP_AGGREGATES[keep]("id").alias("keep_id"), count("*").alias("group_size")
    )

    keep_id = when(F.col("group_size").isNull(), F.col("id")).otherwise(
        F.col("keep_id")
    )
    return _with_equivalence_classes(hashed_df, contents_df, groups_df).select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents `find_exact_duplicates` keeps, with all columns: one row per text, even if ids repeat."""
    groups_df = find_exact_duplicates(
        docs_df.select(col(id_col), col(text_col)).toDF("id", "text"),
        normalize,
        keep,
        "id",
    )
    keep_flags_df = groups_df.selectExpr(
        "id", "digest AS signature", "digest AS group", "kept"
    )
    return select_representatives(
        docs_df,
        keep_flags_df,
        lambda text: _digest(_normalize_content(text, normalize)),
        id_col,
        text_col,
    )


def _with_content(texts_df: DataFrame, normalize: Normalizer | None) -> DataFrame:
    contents_df = texts_df.select(
        "id", _normalize_content(F.col("text"), normalize).alias("content")
    )
    return contents_df.withColumn("digest", _digest(F.col("content")))


def _normalize_content(text: Column, normalize: Normalizer | None) -> Column:
    return (normalize(null_to_empty(text)) if normalize else null_to_empty(text)).cast(
        "binary"
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _content_hash() -> Column:
    return substring("digest", 1, HASH_BYTES)


def _with_equivalence_classes(
    hashed_df: DataFrame, contents_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Join each row to its duplicate group by hash, falling back to the full content on hash collisions."""
    hash_stats_df = groups_df.groupBy("hash").agg(
        F.min("keep_id").alias("keep_id"),
        F.min("group_size").alias("group_size"),
        (count("*") > 1).alias("collides"),
    )
    hash_lookup = Lookup(hash_stats_df, ["hash"], n_collisions=count_if("collides"))
    joined_by_hash_df = hash_lookup.join(hashed_df, "left")
    if not hash_lookup.measured["n_collisions"]:
        return joined_by_hash_df
    colliding_hashes = Lookup(
        hash_lookup.table.filter("collides").select("hash"), ["hash"]
    )
    joined_by_content_df = lookup_join(
        colliding_hashes.join(contents_df, "semi"),
        colliding_hashes.join(groups_df, "semi"),
        ["hash", "content"],
        "inner",
    )
    return joined_by_hash_df.filter("collides IS NOT TRUE").unionByName(
        joined_by_content_df.drop("content"), allowMissingColumns=True
    )

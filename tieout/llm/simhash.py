"""Near-duplicate detection with SimHash: group texts whose 64-bit fingerprints are within a small Hamming distance.

Texts are read once and never shuffled. Later stages run on distinct fingerprints, so exact duplicates add no cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count
from xxhash import xxh64_intdigest

from tieout.functions.columns import col
from tieout.llm.components import connected_components
from tieout.llm.hamming_join import BITS, hamming_links
from tieout.llm.survivors import select_representatives
from tieout.llm.text import map_texts, iter_text_chunks
from tieout.plans.lookup import lookup_join
from tieout.plans.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint: a bit is 1 if it is set in the XXH64 hash of more than half of the shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` consecutive words joined
    by spaces, or all words if there are fewer. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `kept` flag for each row of `docs`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the smallest id in
    the connected component, and that document is marked `kept`. Texts without words form one group. A null id is kept
    only if its group has no other ids, and duplicate rows get the same result.
    """
    groups = _find_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return groups.select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `near_duplicates` keeps, with all columns: one row per group, even if ids repeat."""
    groups = _find_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    dedup_results = groups.selectExpr(
        "id", "fingerprint AS signature", "component AS group", "kept"
    )
    return select_representatives(
        docs,
        dedup_results,
        partial(simhash, shingle_words=shingle_words),
        id_col,
        text_col,
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the `near_duplicates` rows plus `component`, which distinguishes groups even when they share an id."""
    fingerprints = materialize(
        docs.select(
            col(id_col).alias("id"),
            simhash(col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(hamming_links(fingerprints, max_distance)).toDF(
        "fingerprint", "component"
    )
    grouped = lookup_join(fingerprints, components, ["fingerprint"], "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_stats = grouped.groupBy("component").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    component_id = coalesce("leader", "id")
    joined = lookup_join(
        grouped, component_stats.filter("size > 1").drop("size"), ["component"], "left"
    )
    return joined.withColumns(
        {"component_id": component_id, "kept": F.col("id").eqNullSafe(component_id)}
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    fingerprint_bits = np.array([_majority_bits(text, shingle_words) for text in texts])
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        shingles = list(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
        bit_counts += _count_bits(shingles)
        n_shingles += len(shingles)
        words = words[len(shingles) :]
    if words and not n_shingles:
        return _count_bits([b" ".join(words)]) > 0
    return 2 * bit_counts > n_shingles


def _count_bits(shingles: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    return (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )

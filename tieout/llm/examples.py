"""Sampling and feature extraction for labelled classifier training data."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from tieout.functions.columns import col
from tieout.llm.sampling import sample_by_hash
from tieout.llm.text import to_list_array, map_texts, null_to_empty

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_examples` labelled ids and return their documents as `id`, `text` and `label` (0 or 1).

    Sampling is hash-based and deterministic. Null ids and null labels are dropped, and conflicting labels are resolved
    by majority vote, with ties going to 1. The sampled labels are broadcast to avoid shuffling the text.
    """
    binary_labels = labels.select(
        col(id_col).alias("id"),
        (col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    majority_labels = (
        binary_labels.dropna()
        .groupBy("id")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
    )
    sampled = sample_by_hash(majority_labels, ["id"], max_examples)
    return docs.select(
        col(id_col).alias("id"), null_to_empty(col(text_col)).alias("text")
    ).join(broadcast(sampled), "id")


def extract_features(
    examples: DataFrame, featurize: Callable[[bytes], np.ndarray], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run `featurize` on the executors and collect the feature matrix and labels, one row per id, sorted by id."""
    features = map_texts(
        lambda texts: to_list_array([*map(featurize, texts)], np.float64),
        examples.text,
        "array<double>",
    )
    featurized = examples.select("id", "label", features.alias("features"))
    rows = (
        featurized.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    return (
        np.array(rows["features"].to_pylist()).reshape(-1, n_features),
        rows["label"].to_numpy(),
    )

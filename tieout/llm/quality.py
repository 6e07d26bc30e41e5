"""Text quality classifier using histogram gradient-boosted trees over document-level statistics.

Features are extracted on the executors, and the forest is trained on the resulting bounded feature matrix. Scoring is
a single pass over the corpus without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import col
from tieout.llm.boosting import BoostingParams, Forest, fit_forest
from tieout.llm.examples import MAX_EXAMPLES, sample_labelled_examples, extract_features
from tieout.llm.text import map_texts
from tieout.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.5


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Train the classifier on at most `max_examples` labelled documents, with label 1 as the positive class.

    The text is the model's only input. With no training examples, it scores every text 0.5 and so rejects none.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    return fit_forest(
        *extract_features(examples, text_statistics, len(STATISTICS)), boosting
    )


def score_quality(docs: DataFrame, model: Forest, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that the text is high quality, and `predicted`, 1 if `score` >= 0.5 and else 0.

    Null text is scored as an empty string, and identical texts get identical scores.
    """
    scored = docs.withColumn("score", quality_score(col(text_col), model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD, text_col: str = "text"
) -> DataFrame:
    """Keep the documents that score at least `threshold`, leaving the schema unchanged."""
    return docs.filter(quality_score(col(text_col), model) >= threshold)


def quality_score(text: Column, model: Forest) -> Column:
    """Return the predicted probability that the text is high quality."""
    return map_texts(partial(_score_batch, model), text, "double")


def _score_batch(model: Forest, texts: list[bytes]) -> pa.Array:
    return pa.array(
        model.probabilities(np.array([text_statistics(text) for text in texts]))
    )

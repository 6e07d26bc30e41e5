"""Toxicity classification with a fuzzy-matched lexicon and context windows that distinguish abuse from quotation.

The lexicon is learned from labelled documents in any language: its terms are the words and stems that are
significantly overrepresented in toxic documents. Each match contributes the evidence learned for its term and edit
distance, discounted if the context window suggests it is quoted. A logistic regression converts the evidence to
a probability. Scoring takes one pass over the corpus and no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    log,
)

from tieout.functions.columns import col
from tieout.llm.boosting import sigmoid
from tieout.llm.examples import MAX_EXAMPLES, sample_labelled_examples, extract_features
from tieout.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon, Match, allowed_edits
from tieout.llm.memo import MemoCache
from tieout.llm.text import map_texts, iter_text_chunks
from tieout.llm.word_context import WINDOW, mention_score, tokens
from tieout.plans.scratch import materialize, materialize_and_measure

THRESHOLD = 0.5
# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
MIN_LIFT = 10
STEM_LENGTHS = (3, 10)
MISSPELLINGS_PER_USE = 0.1
SEED_EVIDENCE = 6.0
# Prior weights for `_FeatureExtractor.features`. The fitted weights are regularized towards these.
PRIOR_WEIGHTS = np.array([-4.0, 1.5, 1.0, 0.0])
PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds `evidence` per term and edit distance, with an allowlist of `harmless` words that resemble terms."""

    evidence: dict[Match, float]
    harmless: frozenset[str]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights that map a text's features to log odds."""

    lexicon: Lexicon
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    seed_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on at most `max_examples` labelled documents, where label 1 means toxic.

    `seed_terms` are known terms, or stems ending in `*`, that are added to the lexicon and work even without labels.
    The text is the model's only input. With neither labels nor seed terms, nothing is classified as toxic.
    """
    examples = materialize(
        sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        )
    )
    lexicon = _learn_lexicon(examples, {term.lower() for term in seed_terms})
    features, targets = extract_features(
        examples, _FeatureExtractor(lexicon).features, len(PRIOR_WEIGHTS)
    )
    return ToxicityModel(lexicon, _fit_weights(features, targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if the score is at least 0.5, else 0.

    Null or empty text scores the same as any text with no matching terms. Identical texts get identical scores.
    """
    extractor = _FeatureExtractor(model.lexicon)
    weights = model.weights

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            sigmoid(
                (np.array([extractor.features(text) for text in texts]) * weights).sum(
                    axis=1
                )
            )
        )

    scored = docs.withColumn("score", map_texts(score_batch, col(text_col), "double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


class _FeatureExtractor:
    """Extracts lexicon features from texts. The matching automaton is built lazily in each task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def features(self, text: bytes) -> np.ndarray:
        """Return a bias term and the log-scaled abuse evidence, abuse evidence per word, and quoted evidence."""
        abuse_score = quoted_score = n_words = 0
        padding = words = [""] * WINDOW
        for chunk_tokens in chain(map(tokens, iter_text_chunks(text)), [padding]):
            words = words[-2 * WINDOW :] + chunk_tokens
            with_full_window = words[WINDOW:-WINDOW]
            n_words += len(with_full_window)
            for pos in compress(
                count(WINDOW), map(self._evidence.__getitem__, with_full_window)
            ):
                mention = mention_score(
                    words[pos - WINDOW : pos][::-1], words[pos + 1 : pos + 1 + WINDOW]
                )
                abuse_score += (1 - mention) * self._evidence[words[pos]]
                quoted_score += mention * self._evidence[words[pos]]
        return np.array(
            [
                1,
                math.log1p(abuse_score),
                math.log1p(100 * abuse_score / (100 + n_words)),
                math.log1p(quoted_score),
            ]
        )

    @cached_property
    def _evidence(self) -> MemoCache:
        evidence = self.lexicon.evidence
        harmless = self.lexicon.harmless
        matcher = FuzzyLexicon({term for term, _ in evidence})
        return MemoCache(
            lambda word: (
                0.0 if word in harmless else evidence.get(matcher.match(word), 0.0)
            )
        )


def _learn_lexicon(examples: DataFrame, seed_terms: set[str]) -> Lexicon:
    vocabulary, totals = materialize_and_measure(
        _build_vocabulary(examples),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
        n_words=F.count("*"),
    )
    prior_odds = (1 + (totals["toxic"] or 0)) / (1 + (totals["clean"] or 0))
    terms = seed_terms | _select_discriminative_terms(
        vocabulary, prior_odds, totals["n_words"]
    )

    # Allowlist words that resemble a term but recur in clean texts. Use the rest to estimate each match's reliability.
    harmless = set()
    match_counts = defaultdict(lambda: np.zeros(2))
    for word, toxic, clean, term, edits in _find_matching_words(vocabulary, terms):
        if (
            word != term
            and clean > 1
            and _compute_lift(toxic, clean, prior_odds) < MIN_LIFT
        ):
            harmless.add(word)
        else:
            match_counts[term, edits] += toxic, clean
    evidence = {}
    for term in terms:
        for edits in range(allowed_edits(term) + 1):
            toxic, clean = match_counts[term, edits]
            pseudocount = (
                match_counts[term, 0][0] * MISSPELLINGS_PER_USE**edits if edits else 0
            )
            log_lift = math.log(
                max(1, _compute_lift(toxic + pseudocount, clean, prior_odds))
            )
            evidence[term, edits] = max(
                log_lift, SEED_EVIDENCE - edits if term in seed_terms else 0.0
            )
    return Lexicon(evidence, frozenset(harmless))


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """For each `word`, count the distinct words that precede it in `toxic` and in `clean` examples.

    Counting distinct contexts rather than occurrences stops duplicates and boilerplate from inflating the evidence.
    """

    def tokenize(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [[*chain(*map(tokens, iter_text_chunks(text)))] for text in texts],
            pa.list_(pa.string()),
        )

    tokenized = examples.select(
        "label", map_texts(tokenize, examples.text, "array<string>").alias("word")
    )
    bigrams = tokenized.select(
        "label",
        inline_outer(arrays_zip("word", array_prepend("word", "").alias("before"))),
    )
    contexts = (
        bigrams.filter("word IS NOT NULL")
        .select("word", "label", F.hash("before"))
        .distinct()
    )
    return contexts.groupBy("word").agg(
        expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean")
    )


def _compute_lift(toxic, clean, prior_odds: float):
    """Return the smoothed ratio of frequency in toxic texts to frequency in clean ones. Accepts numbers or Columns."""
    return toxic / (clean + 1) / prior_odds


def _select_discriminative_terms(
    vocabulary: DataFrame, prior_odds: float, n_words: int
) -> set[str]:
    """Select high-lift words, and stems of other words, that stay significant after correcting for vocabulary size."""
    toxic, clean = F.col("toxic"), F.col("clean")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / ((toxic + clean) * class_prior)), lit(0))
        for observed, class_prior in (
            (toxic, prior_odds / (1 + prior_odds)),
            (clean, 1 / (1 + prior_odds)),
        )
    )
    is_significant = (_compute_lift(toxic, clean, prior_odds) >= MIN_LIFT) & (
        log_likelihood_ratio >= math.log1p(n_words)
    )

    min_length, max_length = STEM_LENGTHS
    remaining = vocabulary.filter(~is_significant & (length("word") >= min_length))
    prefixes = expr(
        f"transform(sequence({min_length}, least(length(word), {max_length})), n -> left(word, n))"
    )
    stems = remaining.withColumn("word", explode(prefixes)).groupBy(
        concat("word", lit(STEM_WILDCARD)).alias("word")
    )
    candidates = vocabulary.union(stems.agg(F.sum(toxic), F.sum(clean)))
    return {row.word for row in candidates.filter(is_significant).collect()}


def _find_matching_words(
    vocabulary: DataFrame, terms: set[str]
) -> list[tuple[str, int, int, str, int]]:
    """Collect the small set of words that match a term, with their counts, matched term and edit distance."""

    def match_batch(words: list[bytes]) -> pa.Array:
        matcher = FuzzyLexicon(terms)
        matches = [matcher.match(word.decode()) or (None, None) for word in words]
        return pa.array(matches, pa.struct({"term": pa.string(), "edits": pa.int32()}))

    matched = vocabulary.withColumn(
        "match", map_texts(match_batch, vocabulary.word, "term string, edits int")
    )
    return (
        matched.filter("match.term IS NOT NULL")
        .select("word", "toxic", "clean", "match.*")
        .collect()
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards `PRIOR_WEIGHTS`, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + PRIOR_STRENGTH * np.sum((weights - PRIOR_WEIGHTS) ** 2) / 2

    weights = PRIOR_WEIGHTS
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return weights
        weights = weights - step

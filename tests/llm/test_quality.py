import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.boosting import BoostingParams, fit_forest, sigmoid
from tieout.llm.examples import sample_labelled_examples
from tieout.llm.quality import drop_low_quality, fit_quality, score_quality
from tieout.llm.text_statistics import STATISTICS, text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def make_document(doc_id: int) -> str:
    """Generate a synthetic test document. Every third document is deliberately corrupted in one of three ways."""
    words = generate_text(doc_id, 40 + doc_id % 200).split()
    corrupted = [
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:2] * 60),
    ]
    return corrupted[doc_id // 3 % 3] if doc_id % 3 == 0 else " ".join(words)


def test_forest_learns_interaction_and_matches_reference_traversal():
    values = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > -0.2)).astype(int)
    forest = fit_forest(
        values[:3000], labels[:3000], BoostingParams(n_trees=30, feature_share=1)
    )
    assert np.mean((forest.probabilities(values[3000:]) >= 0.5) == labels[3000:]) > 0.97

    def predict_tree(
        row: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        leaves: np.ndarray,
    ) -> float:
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    expected_logits = np.array(
        [
            forest.base + sum(predict_tree(row, *tree) for tree in trees)
            for row in values[:50]
        ]
    )
    assert forest.probabilities(values[:50]) == pytest.approx(sigmoid(expected_logits))


def test_statistics_cover_short_text_and_tail_of_long_text():
    short_stats = dict(zip(STATISTICS, text_statistics(b"Go go 42\nGo go 42\nStop.\n")))
    expected = {
        "doubled_words": 2 / 7,
        "letterless_words": 2 / 7,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: short_stats[name] for name in expected} == pytest.approx(expected)
    long_stats = dict(
        zip(STATISTICS, text_statistics(b"abc " * 500_000 + b"### " * 500_000))
    )
    assert long_stats["letterless_words"] == 0.5
    assert not text_statistics(b"").any()


def test_detects_low_quality_text_in_held_out_documents(table):
    docs = table([(n, make_document(n)) for n in range(450)], DOCS_SCHEMA).withColumn(
        "score", lit("own")
    )
    labels = table(
        [(n, int(n % 3 > 0)) for n in range(300)] + [(None, 1), (400, None), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality(docs, labels)
    filtered = drop_low_quality(docs.filter("doc_id >= 300"), model)
    assert_rows_equal(
        filtered, [(n, make_document(n), "own") for n in range(300, 450) if n % 3]
    )
    assert np.array_equal(
        fit_quality(docs.union(docs).repartition(3), labels, "quality").leaves,
        model.leaves,
    )

    edge_cases = table(
        [
            (None, None),
            (1, ""),
            (1, ""),
            (2, " | ".join(generate_text(1, 300_000).split())),
        ],
        DOCS_SCHEMA,
    )
    scored = score_quality(edge_cases.withColumn("predicted", lit("own")), model)
    null_row, empty_row, duplicate_row, long_row = scored.collect()
    assert (
        0 <= null_row.score == empty_row.score == duplicate_row.score <= 1
        and long_row.predicted == 0
    )
    assert "Exchange" not in get_physical_plan(scored)


def test_sampling_limits_examples_and_resolves_conflicting_labels(table):
    docs = table([(n, "x") for n in range(50)], DOCS_SCHEMA)
    labels = table(
        [(n, label) for n in range(50) for label in (0, 0, 1)], LABELS_SCHEMA
    )
    assert_rows_equal(
        sample_labelled_examples(docs, labels, "quality", 20, "doc_id", "text").select(
            "label"
        ),
        [(0,)] * 20,
    )


def test_model_without_training_data_accepts_all_documents(table):
    model = fit_quality(table([], DOCS_SCHEMA), table([], LABELS_SCHEMA))
    assert_rows_equal(
        score_quality(table([(1, "!!!")], DOCS_SCHEMA), model), [(1, "!!!", 0.5, 1)]
    )
    assert score_quality(table([], DOCS_SCHEMA), model).collect() == []

"""Test the corpus queries and pipeline on sample data against equivalent SQL, reference implementations or labels."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import reference_near_duplicates, plain_simhash, split_words
from tests.llm.test_mixing import assert_balanced
from tests.llm.test_neighbours import recall
from tests.llm.test_secret_scan import pattern_spans
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    connect_duckdb,
)
from tieout.llm import queries
from tieout.plans.scratch import materialize
from tieout.warehouse import load_equivalent_sql

SQL = load_equivalent_sql("tieout.llm")


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        connect_duckdb(folder).execute("SELECT doc_id, text FROM documents").fetchall()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_equivalent_sql(spark, folder, name):
    assert_matches_sql(getattr(queries, name)(spark, folder), SQL[name], folder)


def test_near_duplicates_match_all_pairs_reference(spark, folder, texts):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    clusters = reference_near_duplicates(fingerprints)
    expected = [
        (n, f"{fingerprints[n]:016x}", clusters[n], clusters[n] == n) for n in texts
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, folder), expected)


def test_token_digests_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    encoded = zip(texts, tokenizer.encode(list(texts.values()), add_eos=True))
    expected = [
        (n, len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids)))
        for n, ids in encoded
    ]
    assert_rows_equal(queries.sentencepiece_round_trip(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "label", "holdout", "least_f1"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.99),
        (queries.toxicity_scores, "toxic", (5, 0), 0.93),
    ],
)
def test_classifiers_meet_f1_target_on_held_out_labels(
    spark, query, label, holdout, least_f1
):
    labels = dict(
        connect_duckdb(data_dir("sf0.1"))
        .execute(f"SELECT doc_id, {label} FROM labels")
        .fetchall()
    )
    scored = query(spark, data_dir("sf0.1")).collect()
    divisor, remainder = holdout
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % divisor == remainder)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    confusion = Counter(
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


def test_neighbours_meet_recall_target(spark):
    embeddings = (
        connect_duckdb(data_dir("sf0.1"))
        .execute("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    results = queries.embedding_neighbours(spark, data_dir("sf0.1")).collect()
    assert {row.query_id for row in results} == set(range(0, len(embeddings), 20))
    assert recall(results, np.array([vector for (vector,) in embeddings]), 20) >= 0.9


def test_secret_spans_include_all_regex_matches(spark, folder, texts):
    results = queries.secret_spans(spark, folder).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts) and any(
        row.spans for row in results
    )
    for row in results:
        spans = pattern_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(",".join(serialized)),
        )
        assert set(serialized) <= set(row.spans.split(","))


def test_source_mix_matches_target_weights(spark, folder, texts):
    plan = queries.source_mix(spark, folder).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_balanced(
        plan,
        {
            source: 1 + n % 3
            for n, source in enumerate(sorted({row.source for row in plan}))
        },
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, folder, texts, monkeypatch
):
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda docs: outputs.append(materialize(docs)) or outputs[-1],
    )
    tokenized = corpus_pipeline.run(spark, folder)
    assert all(
        docs.dtypes == queries.table(spark, folder, "documents").dtypes
        for docs in outputs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        [row.doc_id for row in docs.collect()] for docs in outputs
    )

    labels = (
        connect_duckdb(folder).execute("SELECT doc_id, quality FROM labels").fetchall()
    )
    assert (
        np.mean([(doc_id in filtered) == quality for doc_id, quality in labels]) >= 0.99
    )
    assert sorted(exact_deduped) == sorted(
        {texts[n].encode().lower(): n for n in sorted(filtered)}.values()
    )
    clusters = reference_near_duplicates(
        {n: plain_simhash(texts[n]) for n in exact_deduped}
    )
    assert sorted(near_deduped) == sorted(set(clusters.values()))
    words_before, words_after = (
        sum(len(split_words(texts[n])) for n in ids) for ids in (near_deduped, mixed)
    )
    assert set(mixed) < set(near_deduped) and words_after == pytest.approx(
        words_before, rel=0.03
    )
    assert_rows_equal(
        tokenized.select("doc_id", size("ids") == col("n_tokens")),
        [(n, True) for n in mixed],
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_pipeline_stage_handles_edge_cases_and_empty_input(
    spark, table, folder, texts, is_empty
):
    rows = [
        (1, None, None),
        (2, "", "a"),
        *[(3, texts[0], "a")] * 2,
        (None, texts[1] * 300, "b"),
    ]
    docs = table([] if is_empty else rows, "doc_id long, text string, source string")
    docs = materialize(
        docs.withColumns(
            {name: lit(7) for name in ("score", "kept", "rank", "size", "ids", "id")}
        )
    )
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and set(result.collect()) <= set(
            docs.collect()
        )
    assert (
        tokenize_stage(spark, docs, folder).filter("n_tokens > 0").count()
        == docs.count()
    )

import hashlib

import pytest
from pyspark.sql.functions import count_if, expr, lit

from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows_equal
from tests.test_retries import unreliable
from tieout.llm import exact_dedup
from tieout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tieout.llm.text import ascii_lower

LONG_TEXT = "word " * 400_000


def test_ignores_only_ascii_case_and_treats_null_as_empty(table, both_plans):
    texts = [
        "Äb",
        "ÄB",
        "äb",
        "ab ",
        "AB",
        "ab",
        None,
        "",
        " ",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "a",
    ]
    result = find_exact_duplicates(
        table(enumerate(texts), DOCS_SCHEMA), ascii_lower, keep="largest"
    )
    contents = [(text or "").encode().lower() for text in texts]
    groups = [
        [doc_id for doc_id, candidate in enumerate(contents) if candidate == content]
        for content in contents
    ]
    assert_rows_equal(
        result,
        [
            (i, max(ids), len(ids), i == max(ids), hashlib.sha256(contents[i]).digest())
            for i, ids in enumerate(groups)
        ],
    )


def test_resolves_hash_collisions_by_comparing_bytes(table, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_BYTES", 1)
    result = find_exact_duplicates(
        table([(index, str(index % 400)) for index in range(600)], DOCS_SCHEMA)
    )
    assert_rows_equal(
        result.drop("digest"),
        [(i, i % 400, 1 + (i % 400 < 200), i < 400) for i in range(600)],
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", "y"),
        (None, "a", "y"),
        (3, "b", None),
        (3, "c", "z"),
    ]
    docs = table(rows, f"{DOCS_SCHEMA}, kept string").withColumns(
        {name: lit(0) for name in ("id", "stays", "document")}
    )
    assert_rows_equal(
        find_exact_duplicates(docs).drop("digest"),
        [
            *[(1, 1, 4, True)] * 2,
            (2, 1, 4, False),
            (None, 1, 4, False),
            *[(3, 3, 1, True)] * 2,
        ],
    )
    assert_rows_equal(
        drop_exact_duplicates(docs), [(*rows[index], 0, 0, 0) for index in (0, 4, 5)]
    )


def test_drops_duplicate_but_keeps_distinct_text_with_same_id(table, both_plans):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "c"),
        (3, "C"),
        (None, "a"),
        (None, "d"),
        (None, None),
        (None, ""),
    ]
    docs = table(rows, DOCS_SCHEMA).withColumn("group", expr("map('signature', text)"))
    deduped = drop_exact_duplicates(docs, ascii_lower)
    assert_rows_equal(
        deduped,
        [
            (i, text, [text])
            for i, text in [(1, "a"), (2, "b"), (3, "C"), (None, "d"), (None, None)]
        ],
    )


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    assert_rows_equal(
        find_exact_duplicates(docs).groupBy("group_size").agg(count_if("kept")),
        [(1, 100_000), (50_000, 1)],
    )


def test_is_deterministic_under_task_retries_and_row_reordering(spark):
    docs = unreliable(
        spark.range(300, numPartitions=2).selectExpr(
            "id AS doc_id", "string(id % 70) AS text"
        )
    )
    assert_rows_equal(drop_exact_duplicates(docs), [(n, str(n)) for n in range(70)])


def test_handles_empty_input_and_rejects_invalid_keep_option(table):
    assert drop_exact_duplicates(table([], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="smallest"):
        find_exact_duplicates(table([], DOCS_SCHEMA), keep="newest")

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import INF, NAN, assert_rows_equal
from tieout.llm import neighbours
from tieout.llm.hilbert import hilbert_index
from tieout.llm.neighbours import nearest_neighbours
from tieout.llm.vectors import VectorCodec

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Compute recall@k against brute-force search and check scores and ranks. Ids must be indices into `vectors`."""
    hits = 0
    for query_id in {row.query_id for row in results}:
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        scores[query_id] = -INF
        top_k = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            scores[[row.vec_id for row in top_k]], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)), np.uint32)
    positions = hilbert_index(cells, bits) @ 2 ** np.arange(n_axes * bits)[::-1]
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)].astype(int), axis=0)).sum(axis=1)
        == 1
    ).all()


def test_clustered_vectors_meet_recall_target_with_narrow_windows(table, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 24))[rng.integers(200, size=12_000)] + rng.normal(
        0, 0.1, (12_000, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    search = neighbours._search_windows
    window_radii = []
    monkeypatch.setattr(
        neighbours,
        "_search_windows",
        lambda *args: window_radii.append(args[1]) or search(*args),
    )
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        recall(
            nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).collect(),
            vectors,
            10,
        )
        >= 0.9
    )
    assert window_radii[0] < 100


@pytest.mark.parametrize(
    ("number_type", "error"),
    [(np.int8, 1 / 254), (np.int16, 1 / 65534), (np.float32, 0)],
)
def test_quantization_error_is_at_most_half_a_step(number_type, error):
    rng = np.random.default_rng(3)
    vectors = (
        (rng.normal(size=(500, 5)) * 10.0 ** rng.integers(-30, 30, (500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    codec = VectorCodec(5, np.float32, number_type)
    abs_errors = np.abs(codec.decode(codec.encode(vectors)) - vectors)
    assert (abs_errors <= error * np.abs(vectors).max(axis=1, keepdims=True)).all()


@pytest.mark.parametrize(("noise", "number_type"), [(1, np.int8), (1e-7, np.float64)])
def test_codec_precision_adapts_to_near_duplicates(
    table, monkeypatch, noise, number_type
):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors[::3] = vectors[1] + noise * vectors[::3]
    search, codecs = neighbours._search_windows, []
    monkeypatch.setattr(
        neighbours,
        "_search_windows",
        lambda *args: codecs.append(args[5]) or search(*args),
    )
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        recall(
            nearest_neighbours(df, df.filter("vec_id % 5 = 0"), 10).collect(),
            vectors,
            10,
        )
        >= 0.9
    )
    assert codecs[0].number_type is number_type


def test_handles_varying_norms_and_many_duplicates(table):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 2 * np.abs(vectors).max(axis=0)
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = nearest_neighbours(df, df.filter("vec_id % 5 = 0"), 5).collect()
    assert len(results) == 600 * 5 and recall(results, vectors, 5) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 2985] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_outlier_and_duplicate_queries_have_full_recall(table):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=6000)] + rng.normal(
        0, 0.1, (6000, 32)
    )
    outliers = [20, 40, 60]
    near_duplicates = range(101, 201)
    duplicates = range(4000, 6000)
    vectors[outliers] = rng.normal(size=(len(outliers), 32))
    vectors[near_duplicates] = vectors[1] + rng.normal(
        0, 1e-5, (len(near_duplicates), 32)
    )
    vectors[duplicates] = rng.normal(size=32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[duplicates] /= 10
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20).collect()
    assert len(results) == 300 * 20 and recall(results, vectors, 20) >= 0.99
    for query_ids in (outliers, near_duplicates, duplicates):
        assert (
            recall([row for row in results if row.query_id in query_ids], vectors, 20)
            == 1
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(table, both_plans):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [NAN, 1.0]),
        (10, [INF]),
        (None, [9.0]),
    ]
    df = table(valid + invalid, VECTORS_SCHEMA).withColumns(
        {name: lit(0) for name in ("score", "id", "vector")}
    )
    assert_rows_equal(
        nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"), 20),
        [
            (1, 1, 2, 1.0),
            (1, 2, 3, 1.0),
            (1, 3, 4, -2.0),
            (4, 1, 1, -2.0),
            (4, 2, 2, -2.0),
            (4, 3, 3, -2.0),
        ],
    )


def test_duplicate_id_uses_smallest_valid_vector(table):
    df = table(
        [
            (1, [0.0, -1.0]),
            (2, [0.0, 3.0]),
            (2, [0.0, 2.0]),
            (2, [-INF, 9.0]),
            (3, [0.0, 1.0, 7.0]),
        ],
        VECTORS_SCHEMA,
    )
    assert_rows_equal(
        nearest_neighbours(df, df.filter("vec_id = 1")),
        [(1, 1, 3, -1.0), (1, 2, 2, -2.0)],
    )


def test_handles_empty_input_and_rejects_invalid_k(table):
    assert (
        nearest_neighbours(
            table([], VECTORS_SCHEMA), table([(1, [1.0])], VECTORS_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        nearest_neighbours(table([], VECTORS_SCHEMA), table([], VECTORS_SCHEMA), k=0)

"""Task-local embedding utilities: Arrow to NumPy conversion, quantization and top-k inner product search."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SCORES_PER_BATCH = 1_000_000
MATCH_SCHEMA = "query long, id long, score double"


@dataclass(frozen=True)
class VectorCodec:
    """Serializes vectors to bytes. An integer `number_type` applies absmax quantization; `float_type` is lossless."""

    dimension: int
    float_type: type
    number_type: type

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each row of `vectors` as a binary code. Zero vectors are not supported."""
        codes = np.empty(len(vectors), self._layout)
        if self.number_type is self.float_type:
            codes["peak"], codes["numbers"] = 1, vectors
        else:
            codes["peak"] = np.abs(vectors).max(axis=1, keepdims=True)
            codes["numbers"] = np.rint(vectors / codes["peak"] * self._n_steps)
        return pa.Array.from_buffers(
            pa.binary(codes.itemsize), len(codes), [None, pa.py_buffer(codes)]
        ).cast("binary")

    def decode(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode `codes` to a float64 matrix with one vector per row."""
        fields = np.frombuffer(b"".join(codes.to_pylist()), self._layout)
        return fields["numbers"].astype(float) / self._n_steps * fields["peak"]

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [
                ("peak", self.float_type, (1,)),
                ("numbers", self.number_type, (self.dimension,)),
            ]
        )

    @property
    def _n_steps(self) -> int:
        return (
            1 if self.number_type is self.float_type else np.iinfo(self.number_type).max
        )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to a float64 matrix, zero-padding each row to `dimension`."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product search to nearest neighbours."""
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    return np.nan_to_num(
        np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - np.sum(scaled**2, axis=1)))])
    )


def find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
    min_scores: np.ndarray | None = None,
) -> pa.Table:
    """Return the `id` and `score` of the top `k` items for each `query`, breaking ties by the smaller id.

    Candidates are selected with a matrix product. Its rounding error depends on a pair's position in the block, so
    they are rescored one dimension at a time: equal vectors then tie exactly, and a pair has the same score in every
    block. If `min_scores` gives a threshold per query, items that score clearly below it are pruned.
    """
    results = [
        pa.schema(
            {"query": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(items):
        return results[0]
    items_t = items.T.copy()
    k = min(k, len(items))
    batch_size = max(1, MAX_SCORES_PER_BATCH // len(items))
    tolerance = (
        4 * len(items_t) * np.finfo(float).eps * np.linalg.norm(items, axis=1).max()
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        approx_scores = batch @ items_t
        threshold = (
            -np.inf if min_scores is None else min_scores[start : start + batch_size]
        )
        cutoff = np.maximum(
            np.partition(approx_scores, -k, axis=1)[:, -k], threshold
        ) - tolerance * np.linalg.norm(batch, axis=1)
        rows, columns = np.divmod(
            np.flatnonzero(~(approx_scores < cutoff[:, None])), len(items)
        )
        scores = sum(
            query_dim[rows] * item_dim[columns]
            for query_dim, item_dim in zip(batch.T.copy(), items_t)
        )
        order = np.lexsort((item_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matched_query_ids = query_ids[start + rows[top_k]]
        results.append(
            pa.table(
                {
                    "query": matched_query_ids,
                    "id": item_ids[columns[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)

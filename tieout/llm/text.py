"""Text utilities shared by the corpus operators: lowercasing, word splitting and size-bounded UDF batching."""

import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1024**2

_WHITE_SPACE = re.compile(rb"\s")


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with the empty string."""
    return coalesce(text.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def map_texts(
    function: Callable[[list[bytes]], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `function` as an Arrow UDF to batches of whole UTF-8 texts, about 1 MiB each. Null is passed as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64)
                // CHUNK_BYTES
            )
            for start, end in zip(*find_run_boundaries(chunk_ids)):
                yield function(batch[start:end].to_pylist())

    return arrow_udf(apply, return_type)(null_to_empty(text).cast("binary"))


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text at word boundaries into chunks of about 1 MiB, so word lists stay bounded for large texts."""
    start = 0
    while separator := _WHITE_SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def find_run_boundaries(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, boundaries), np.append(boundaries, len(values))


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert numeric NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(dtype, copy=False)
    )

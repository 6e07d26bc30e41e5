"""Bounded, deterministic sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

OVERSAMPLE_ROWS = 100


def sample_by_hash(
    df: DataFrame, keys: list[str], sample_size: int, n_rows: int | None = None
) -> DataFrame:
    """Deterministically sample the `sample_size` rows with the lowest hash of `keys`, which should be unique.

    `df` is counted unless `n_rows` is given. If `n_rows` is over twice the actual count, the sample may be smaller.
    """
    # Without this pre-filter, every partition would send its lowest-hash rows to the single task that applies the limit.
    fraction = 2 * (sample_size + OVERSAMPLE_ROWS) / max(1, n_rows or df.count())
    return (
        df.filter(xxhash64(*keys) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(*keys), *keys)
        .limit(sample_size)
    )

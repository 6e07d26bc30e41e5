"""Locality-preserving sort keys for vectors, using shifted Hilbert curves over random projections."""

from dataclasses import dataclass

import numpy as np

AXES = 8
BITS = 16
# Maximum shift as a fraction of the grid. Shifting makes each curve split different neighbourhoods.
MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curve:
    """A random projection, scaled so that the vectors fill the grid evenly, and a random shift within the grid."""

    projection: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Generate a random curve and fit its centre and scale to `sample`."""
        dimension = sample.shape[1]
        projection, _ = np.linalg.qr(
            rng.standard_normal((dimension, min(AXES, dimension)))
        )
        projected = sample @ projection
        std = np.maximum(projected.std(axis=0), np.finfo(float).eps)
        return cls(
            projection,
            projected.mean(axis=0),
            std,
            rng.uniform(0, MAX_SHIFT, projection.shape[1]),
        )

    def keys(self, vectors: np.ndarray) -> list[bytes]:
        """Return a binary key for each vector that sorts in Hilbert curve order."""
        normalized = (
            1 + np.tanh((vectors @ self.projection - self.centre) / self.spread)
        ) / 2
        cells = ((normalized * (1 - MAX_SHIFT) + self.shift) * (2**BITS - 1)).astype(
            np.uint32
        )
        return [
            key.tobytes() for key in np.packbits(hilbert_index(cells, BITS), axis=1)
        ]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index as a bit array, most significant bit first (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in reversed(range(1, bits)):
        lower_bits = np.uint32(2**level - 1)
        for axis in range(len(axes)):
            is_upper = (axes[axis] >> level & 1).astype(bool)
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axes[axis]) & lower_bits)
            axes[0] ^= np.where(is_upper, lower_bits, swap_mask)
            axes[axis] ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.bitwise_xor.accumulate(gray_code, axis=0).T

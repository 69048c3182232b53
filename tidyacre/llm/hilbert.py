"""Compute vector keys along randomly projected and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Each key uses AXES * BITS bits and must fit in a signed 64-bit integer.
AXES, BITS = 10, 6


@dataclass(frozen=True)
class HilbertCurves:
    """Randomized Hilbert curves, each with `AXES` columns in `projection` and entries in `shifts`."""

    longest: float
    centre: np.ndarray
    projection: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, longest: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Fit `num_curves` curves to `sample`, where `longest` is the maximum vector norm.

        The projection axes are random but biased towards the sample's high-variance directions.
        """
        rng = np.random.default_rng(seed)
        augmented = _augment_to_unit_norm(sample / longest)
        centre = augmented.mean(axis=0)
        centred = augmented - centre
        axes = centred.T @ rng.standard_normal((len(centred), num_curves * AXES))
        std_devs = np.maximum((centred @ axes).std(axis=0), 1e-12)
        return cls(longest, centre, axes / std_devs, rng.random(num_curves * AXES))

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per vector and one column per curve."""
        norms = np.where(is_query, np.linalg.norm(vectors, axis=1), self.longest)
        projected = (
            _augment_to_unit_norm(vectors / norms[:, None]) - self.centre
        ) @ self.projection
        # Approximate the normal CDF so that points are spread roughly uniformly across cells.
        cdf_values = (1 + np.tanh(0.85 * projected)) / 2
        cells = ((cdf_values + self.shifts) / 2 * 2**BITS).astype(np.int64)
        return hilbert_keys(cells.reshape(-1, AXES), BITS).reshape(len(vectors), -1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates in `[0, 2 ** bits)`.

    See Skilling, "Programming the Hilbert Curve", 2004.
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Interleave the bits and decode the Gray code in a single pass.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives each vector unit norm.

    For a unit-norm query, this reduces maximum inner product search to nearest-neighbour search.
    """
    extra_component = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, extra_component])

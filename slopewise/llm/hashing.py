"""Vectorized 64-bit hashing of NumPy arrays. All arithmetic wraps on overflow."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value, so every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def powers(count: int) -> np.ndarray:
    """Return powers 1 through `count` of the polynomial hash base."""
    return np.full(count, GOLDEN_RATIO_64).cumprod()


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `window_size` values."""
    window_count = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(window_size):
        hashes = (hashes + values[offset : offset + window_count]) * GOLDEN_RATIO_64
    return hashes

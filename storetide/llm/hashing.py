"""Sliding-window hashing and content-defined window selection (minimizers)."""

import numpy as np

# Odd 64-bit multipliers with well-distributed bits: the golden ratio constant and the first SplitMix64 multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_HALF_WIDTH_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width`` by repeatedly merging it with a shifted copy."""
    steps, current_width = [], 1
    while current_width < width:
        steps.append(min(current_width, width - current_width))
        current_width += steps[-1]
    return steps


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` values. Hashes can collide, so matches are only candidates."""
    hashes = values.astype(np.uint64) * _MIX_MULTIPLIER
    for step in doubling_steps(width):
        left = hashes[:-step] * _GOLDEN_RATIO_64
        hashes = (left ^ (left >> _HALF_WIDTH_BITS)) + hashes[step:]
    return hashes * _MIX_MULTIPLIER


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, taking the leftmost on ties.

    Identical windows select the same relative position, and adjacent windows usually share a minimizer
    (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """
    keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & _LOW_32_MASK).astype(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start

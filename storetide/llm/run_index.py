"""Run-length Burrows-Wheeler transform (BWT) index over the texts in a single task.

Adjacent suffixes preceded by the same byte remain adjacent when that byte is prepended, and their longest common prefix
grows by one. Matches can therefore only start at BWT run boundaries, and the suffixes sampled there determine all
others (Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space", 2018). Near duplicates add
few runs, so both the index size and the number of bytes compared scale only with the distinct content.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from storetide.llm.batches import lengths_to_offsets
from storetide.llm.hashing import run_start_mask

# Symbol 0 pads the last text, 1 terminates each text, and byte values start at 2. Seven symbols fit in one sort key.
_END_SYMBOL = 1
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7

_MAX_COMPARISON_WIDTH = 256


class RunIndex:
    """BWT of the concatenated ``texts``, stored as the first and last suffix array sample of each run."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._size = int(self.offsets[-1])
        self._symbols = np.zeros(self._size + _MAX_COMPARISON_WIDTH, np.uint16)
        self._symbols[: self._size - 1] = np.frombuffer(
            b" ".join(texts), np.uint8
        ) + np.uint16(_END_SYMBOL + 1)
        self._symbols[self.offsets[1:] - 1] = _END_SYMBOL

        suffix_array = _build_suffix_array(self._symbols, self._size)
        bwt = self._symbols[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == _END_SYMBOL))
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[np.append(run_starts[1:], self._size) - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of each position's longest match at any other position. Matches stop at text boundaries.

        Only the samples on either side of each run boundary are compared. Every other position inherits the remainder
        of the earlier match that extends furthest.
        """
        left = self.last_samples[:-1]
        right = self.first_samples[1:]
        lcp_lengths = self._common_prefixes(left, right)
        positions = np.arange(self._size)
        match_ends = positions.copy()
        for samples in (left, right):
            match_ends[samples] = np.maximum(match_ends[samples], samples + lcp_lengths)
        return np.maximum.accumulate(match_ends) - positions

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp_lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        width = 8
        while len(active):
            windows = sliding_window_view(self._symbols, width)
            n_matched = lcp_lengths[active]
            left_windows = windows[left[active] + n_matched]
            stop_mask = (left_windows != windows[right[active] + n_matched]) | (
                left_windows == _END_SYMBOL
            )
            is_finished = stop_mask.any(axis=1)
            lcp_lengths[active] += np.where(
                is_finished, stop_mask.argmax(axis=1), width
            )
            active = active[~is_finished]
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
        return lcp_lengths


def _build_suffix_array(symbols: np.ndarray, size: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. Suffixes with a unique rank are skipped in later sorting rounds."""
    keys = np.zeros(size, np.int64)
    for shift in range(_KEY_SYMBOLS):
        keys = keys << _SYMBOL_BITS | symbols[shift : shift + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    suffixes = np.argsort(keys)
    prefix_length = _KEY_SYMBOLS
    keys = keys[suffixes]
    while len(slots):
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        suffixes = suffixes[order]
        prefix_length = 2 * prefix_length
    return suffix_array

"""Split texts into passages for deduplication: paragraphs with their MinHash bands, and excerpts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from storetide.llm.batches import lengths_to_offsets
from storetide.llm.hashing import minimizers, run_start_mask, window_hashes

_RANGE_FIELDS = "start int, end int"
PASSAGES_SCHEMA = (
    f"paragraphs array<struct<{_RANGE_FIELDS}, digest binary, bands array<bigint>>>, "
    f"excerpts array<struct<{_RANGE_FIELDS}, digest binary, lead int, trail int>>, echoes array<struct<{_RANGE_FIELDS}>>"
)

# Separate seeds prevent an excerpt-length paragraph from being flagged as a duplicate of itself.
_PARAGRAPH_SEED, _EXCERPT_SEED = 1, 0

_IS_WORD_BYTE = bytes(not bytes([code]).isspace() for code in range(256))


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and target recall for duplicate passage detection.

    Paragraphs are lines or runs of short lines with at least ``paragraph_words`` words, or entire short texts with no
    minimum. A pair at exactly the ``similarity`` threshold shares a band with probability ``recall``, which rises for
    more similar pairs. Excerpts have ``min_words`` words, and any ``sure_words`` consecutive words contain an excerpt.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    band_rows: int = 4
    min_words: int = 32
    sure_words: int = 50
    paragraph_words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")
        if not 0 < self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError("need 0 < shingle_words <= min_words <= sure_words")
        if not 0 < self.paragraph_words <= self.min_words:
            raise ValueError("need 0 < paragraph_words <= min_words")

    @property
    def bands(self) -> int:
        """Minimum number of LSH bands needed to reach the target recall."""
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - self.similarity**self.band_rows)
        )

    @property
    def margin_words(self) -> int:
        """Maximum number of words a duplicate passage can extend beyond its outermost excerpts."""
        return self.sure_words - self.min_words


class _TokenizedTexts:
    """Word hashes and byte offsets of the words, lines and texts in a concatenated batch of texts."""

    def __init__(self, texts: list[bytes]) -> None:
        concatenated = b"\n".join([*texts, b""]).lower()
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, concatenated.split()), np.uint64
        )
        in_word = np.frombuffer(concatenated.translate(_IS_WORD_BYTE), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        self.line_starts = np.append(
            0, np.flatnonzero(np.frombuffer(concatenated, np.uint8) == ord("\n")) + 1
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

    def digests(
        self, word_starts: np.ndarray, word_stops: np.ndarray, seed: int
    ) -> pa.Array:
        """Return a 128-bit digest for each half-open range of word indices."""
        hash_bytes = self.hashes.tobytes()
        width = self.hashes.itemsize
        ranges = zip((word_starts * width).tolist(), (word_stops * width).tolist())
        return pa.array(
            [
                xxhash.xxh3_128_digest(hash_bytes[start:stop], seed)
                for start, stop in ranges
            ],
            pa.binary(),
        )

    def owners(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.text_starts, byte_offsets, "right") - 1

    def per_text(
        self, starts: np.ndarray, ends: np.ndarray, **fields: pa.Array
    ) -> pa.ListArray:
        """Group sorted byte ranges into one list per text, with offsets relative to the start of that text."""
        text_offsets = self.text_starts[self.owners(starts)]
        ranges = {
            "start": (starts - text_offsets).astype(np.int32),
            "end": (ends - text_offsets).astype(np.int32),
        }
        rows = pa.record_batch(ranges | fields).to_struct_array()
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.text_starts), rows)


def find_passages(matching: MatchConfig, texts: pa.Array) -> pa.Array:
    """Return each text's ``paragraphs``, ``excerpts`` and ``echoes`` (repeats of an excerpt and its margins in that text).

    An excerpt's margins are its surrounding context: ``lead`` bytes before it and ``trail`` bytes after it.
    """
    words = _TokenizedTexts(texts.to_pylist())
    shingles = window_hashes(words.hashes, matching.shingle_words)
    passage_arrays = [
        _extract_paragraphs(matching, words, shingles),
        *_extract_excerpts(matching, words, shingles),
    ]
    return pa.StructArray.from_arrays(
        passage_arrays, ["paragraphs", "excerpts", "echoes"]
    )


def _extract_paragraphs(
    matching: MatchConfig, words: _TokenizedTexts, shingles: np.ndarray
) -> pa.ListArray:
    line_word_offsets = np.searchsorted(words.starts, words.line_starts)
    nonblank_lines = np.flatnonzero(np.diff(line_word_offsets))
    is_text_start = run_start_mask(words.owners(words.line_starts[nonblank_lines]))
    line_ranges = np.concatenate(
        list(
            _iter_paragraph_line_ranges(
                matching,
                nonblank_lines,
                np.diff(line_word_offsets)[nonblank_lines],
                is_text_start,
            )
        )
    )
    start_lines, stop_lines, is_banded = line_ranges[
        np.argsort(line_ranges[:, 0], kind="stable")
    ].T
    word_starts = line_word_offsets[start_lines]
    word_stops = line_word_offsets[stop_lines]

    # Each odd multiplier defines one hash permutation. A band's key is the sum of its MinHash values.
    multipliers = window_hashes(
        np.arange(1, matching.bands * matching.band_rows + 2), 2
    ) | np.uint64(1)
    padded = np.append(shingles, np.uint64(0))
    bounds = np.column_stack([word_starts, word_stops - matching.shingle_words + 1])[
        is_banded > 0
    ].ravel()
    signatures = np.column_stack(
        [np.minimum.reduceat(padded * factor, bounds)[::2] for factor in multipliers]
    )
    band_keys = signatures.reshape(-1, matching.band_rows).sum(axis=1).view(np.int64)

    # With very few shingles, only identical sets meet the similarity threshold, and they always share the first band.
    n_shingles = np.maximum(word_stops - word_starts - matching.shingle_words + 1, 0)
    n_bands = is_banded * np.where(
        n_shingles / (n_shingles + 1) < matching.similarity, 1, matching.bands
    )
    band_mask = np.arange(matching.bands) < n_bands[is_banded > 0, None]
    bands = pa.ListArray.from_arrays(
        lengths_to_offsets(n_bands), band_keys[band_mask.ravel()]
    )
    starts = words.line_starts[start_lines]
    ends = np.minimum(
        words.line_starts[stop_lines], words.text_starts[words.owners(starts) + 1] - 1
    )
    return words.per_text(
        starts,
        ends,
        digest=words.digests(word_starts, word_stops, _PARAGRAPH_SEED),
        bands=bands,
    )


def _iter_paragraph_line_ranges(
    matching: MatchConfig,
    nonblank_lines: np.ndarray,
    word_counts: np.ndarray,
    is_text_start: np.ndarray,
) -> Iterator[np.ndarray]:
    """Group ``nonblank_lines`` into paragraphs, yielding arrays of (start line, exclusive stop line, is_banded) rows.

    Lines are merged in stages, and every stage emits paragraphs: first list items, then wrapped lines up to a blank
    line, and finally, across blank lines, items that are still too short and entire short texts.
    """

    def count_run_words(is_run_start: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_counts, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]

    def mark_boundaries_around(is_long: np.ndarray) -> np.ndarray:
        return is_long | np.roll(is_long, 1)

    min_size = matching.paragraph_words
    overlap = matching.shingle_words - 1
    text_sizes = count_run_words(is_text_start)
    is_block_start = is_text_start | (np.diff(nonblank_lines, prepend=0) > 1)
    list_boundaries = is_block_start | mark_boundaries_around(word_counts >= min_size)
    wrapped_boundaries = is_block_start | mark_boundaries_around(
        word_counts >= matching.min_words
    )
    multi_block_boundaries = is_text_start | (
        wrapped_boundaries
        & mark_boundaries_around(count_run_words(wrapped_boundaries) >= min_size)
        & (text_sizes >= matching.min_words)
    )

    part_sizes = np.zeros_like(word_counts)
    for is_run_start in (
        np.ones_like(is_text_start),
        list_boundaries,
        wrapped_boundaries,
        multi_block_boundaries,
    ):
        merged_sizes = count_run_words(is_run_start)
        size = merged_sizes[is_run_start]
        max_part_size = np.maximum.reduceat(part_sizes, np.flatnonzero(is_run_start))
        is_paragraph = (size > max_part_size) & (
            (size >= min_size) | (size == text_sizes[is_run_start])
        )
        # Skip banding for a run similar to one of its parts, or a duplicate of that part would also remove adjacent lines.
        is_similar_to_part = (max_part_size >= min_size) & (
            max_part_size - overlap >= matching.similarity * (size - overlap)
        )
        is_banded = (size > overlap) & ~is_similar_to_part
        yield np.column_stack(
            [
                nonblank_lines[is_run_start],
                nonblank_lines[np.roll(is_run_start, -1)] + 1,
                is_banded,
            ]
        )[is_paragraph]
        part_sizes = merged_sizes


def _extract_excerpts(
    matching: MatchConfig, words: _TokenizedTexts, shingles: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return excerpts and within-text repeats. Excerpts start at minimizers and at a text's first and last valid positions."""
    text_word_offsets = np.searchsorted(words.starts, words.text_starts)
    remaining_words = np.repeat(
        text_word_offsets[1:], np.diff(text_word_offsets)
    ) - np.arange(len(words.hashes))
    minimizer_indices = minimizers(shingles, matching.margin_words + 1)
    is_excerpt_start = remaining_words == matching.min_words
    is_excerpt_start[
        text_word_offsets[:-1][np.diff(text_word_offsets) >= matching.min_words]
    ] = True
    is_excerpt_start[
        minimizer_indices[np.flatnonzero(remaining_words >= matching.sure_words)]
    ] = True

    word_starts = np.flatnonzero(is_excerpt_start)
    word_stops = word_starts + matching.min_words
    text_indices = words.owners(words.starts[word_starts])
    context_word_starts = np.maximum(
        word_starts - matching.margin_words, text_word_offsets[text_indices]
    )
    context_word_stops = np.minimum(
        word_stops + matching.margin_words, text_word_offsets[text_indices + 1]
    )
    digests = words.digests(word_starts, word_stops, _EXCERPT_SEED)

    # Margins truncated at a text boundary can cover the same words for two excerpts, so they do not prove a duplicate.
    has_full_margins = (
        context_word_stops - context_word_starts
        == matching.min_words + 2 * matching.margin_words
    )
    is_candidate = (
        _text_digest_keys(text_indices, digests).duplicated(keep=False)
        & has_full_margins
    )
    context_digests = words.digests(
        context_word_starts[is_candidate],
        context_word_stops[is_candidate],
        _EXCERPT_SEED,
    )
    is_duplicate = np.zeros_like(is_candidate)
    is_duplicate[is_candidate] = _text_digest_keys(
        text_indices[is_candidate], context_digests
    ).duplicated()

    starts = words.starts[word_starts[~is_duplicate]]
    ends = words.ends[word_stops[~is_duplicate] - 1]
    context_starts = words.starts[context_word_starts]
    context_ends = words.ends[context_word_stops - 1]
    lead = (starts - context_starts[~is_duplicate]).astype(np.int32)
    trail = (context_ends[~is_duplicate] - ends).astype(np.int32)
    excerpts = words.per_text(
        starts, ends, digest=digests.filter(~is_duplicate), lead=lead, trail=trail
    )

    starts = context_starts[is_duplicate]
    ends = context_ends[is_duplicate]
    is_run_start = starts > np.append(-1, ends)[:-1]
    return excerpts, words.per_text(
        starts[is_run_start], ends[np.roll(is_run_start, -1)]
    )


def _text_digest_keys(text_indices: np.ndarray, digests: pa.Array) -> pd.Index:
    """Encode each (text index, digest) pair as an integer composite key."""
    return pd.Index(text_indices << 32 | digests.dictionary_encode().indices.to_numpy())

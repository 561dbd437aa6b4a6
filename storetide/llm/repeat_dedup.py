"""Exact substring deduplication: remove long repeated byte strings using run-length indexes of candidate regions.

A corpus is too large to index in one task, so its windows of ``min_bytes`` are partitioned such that identical windows
are co-located:

1. Each window's anchor is its minimizer. Consecutive windows share an anchor, giving about one row per 150 bytes.
2. Windows whose anchor occurs only once are unique. This rules out most of a corpus without shuffling any text.
3. Segments around the remaining anchors are assigned to buckets called cells. Rare anchors are keyed by a document that
   contains them, so near duplicates are co-located in long regions. Each frequent anchor gets its own cell.
4. Tasks build a ``RunIndex`` over a few cells at a time and emit the ranges with a long enough match.

A hot anchor can exceed the capacity of a cell, for example in a passage quoted by a third of the corpus. Identical
segments around hot anchors are matched directly. The distinct ones are processed recursively with longer, more
selective anchors. After two or three levels an anchor spans a full window, so distinct windows no longer share one.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, sha2, size, struct, when, xxhash64

from storetide.llm.batches import map_rows, iter_slices
from storetide.llm.corpus import read_documents
from storetide.llm.hashing import minimizers, run_start_mask, window_hashes
from storetide.llm.run_index import RunIndex
from storetide.llm.spans import (
    remove_spans,
    to_keyed_texts,
    merge_ranges,
    join_texts_with_ranges,
)
from storetide.llm.working_tables import materialize_result_table, passing_tables
from storetide.operators.joins import join_skew_aware, repartition_for_fanout

# Segment and region offsets refer to window start positions; range offsets refer to bytes.
_SEGMENT_SCHEMA = (
    "key {key}, anchor bigint, start bigint, end bigint, occurrences bigint"
)
_REGION_SCHEMA = "cell bigint, key {key}, copies bigint, start bigint, content binary"
_RANGE_SCHEMA = "key {key}, start bigint, end bigint"

_BLOCK_WINDOWS = 2**14
_INDEX_BYTES = 2**17

# An anchor is rare if the total size of its segments is at most the cell size divided by this value.
_RARE_ANCHOR_THRESHOLD = 16

# Each recursion level divides the candidate anchor positions per window by this factor, lengthening the anchor.
_REFINEMENT = 20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, cell_bytes: int = 2**18
) -> DataFrame:
    """Remove repeated substrings, returning each row's UTF-8 size ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is in a ``min_bytes`` window that also occurs elsewhere in the input, even overlapping in
    the same text. All occurrences are removed, so no tie-break is needed, and duplicate rows match each other. Matches
    never cross text boundaries. Shorter texts, including empty and null ones, are left intact. A span may split a
    character. ``cell_bytes`` roughly caps the text per index; an index can use up to 100 times that in memory.

    Null ids are preserved. Long texts are not truncated, other columns are ignored regardless of name, and empty input
    returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    texts = to_keyed_texts(docs)
    return remove_spans(
        texts,
        _find_repeated_ranges(texts, min_bytes, min_bytes - min_bytes // 6, cell_bytes),
    )


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, choices: int, cell_bytes: int
) -> DataFrame:
    """Return (key, start, end) ranges covering all repeated windows, using ``choices`` anchor positions per window."""
    key_type = texts.schema["key"].dataType.simpleString()
    with passing_tables(texts.sparkSession, "repeats") as materialize:
        segments = texts.mapInArrow(
            partial(_iter_anchored_segments, min_bytes, choices),
            _SEGMENT_SCHEMA.format(key=key_type),
        )
        assigned_segments = _assign_segments_to_cells(
            materialize(segments, "stretches"), min_bytes, cell_bytes
        )
        regions = map_rows(
            join_texts_with_ranges(texts, assigned_segments),
            partial(_extract_regions, min_bytes),
            _REGION_SCHEMA.format(key=key_type),
        )
        regions = materialize(regions, "regions")
        regions_by_cell = repartition_for_fanout(
            regions.filter(col("cell").isNotNull()), "cell"
        ).sortWithinPartitions("cell")
        ranges = map_rows(
            regions_by_cell,
            partial(_index_cells, min_bytes),
            _RANGE_SCHEMA.format(key=key_type),
        )

        hot_regions = regions.filter(col("cell").isNull())
        if not hot_regions.isEmpty():
            first_location = F.min(struct("key", "start")).alias("place")
            n_copies = F.sum("copies").alias("copies")
            distinct_regions = materialize(
                hot_regions.groupBy("content").agg(first_location, n_copies), "distinct"
            )
            duplicate_regions = hot_regions.join(
                distinct_regions.filter("copies > 1"), "content", "left_semi"
            )
            ranges = ranges.union(
                duplicate_regions.select(
                    "key", "start", col("start") + length("content")
                )
            )
            if choices > 1:
                region_texts = distinct_regions.selectExpr(
                    "place AS key", "content AS text"
                )
                nested_ranges = _find_repeated_ranges(
                    region_texts, min_bytes, max(1, choices // _REFINEMENT), cell_bytes
                )
                ranges = ranges.union(
                    nested_ranges.selectExpr(
                        "key.key", "key.start + start", "key.start + end"
                    )
                )
        return materialize_result_table(ranges, "marks")


def _iter_anchored_segments(
    min_bytes: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        block_segments = [
            _split_block_by_anchor(
                row_index,
                start,
                text[start : start + _BLOCK_WINDOWS + min_bytes - 1],
                min_bytes,
                choices,
            )
            for row_index, text in enumerate(batch_slice["text"].to_pylist())
            for start in range(0, len(text) - min_bytes + 1, _BLOCK_WINDOWS)
        ]
        if block_segments:
            row_indices, *segment_columns = np.hstack(block_segments)
            yield pa.record_batch(
                [batch_slice["key"].take(row_indices), *segment_columns],
                ["key", "anchor", "start", "end", "occurrences"],
            )


def _split_block_by_anchor(
    row_index: int, offset: int, block: bytes, min_bytes: int, choices: int
) -> np.ndarray:
    """Return one column per run of windows sharing an anchor. In periodic text, a run has up to ``choices`` occurrences."""
    hashes = window_hashes(np.frombuffer(block, np.uint8), min_bytes - choices + 1)
    minimizer_positions = minimizers(hashes, choices)
    change_points = np.flatnonzero(run_start_mask(minimizer_positions))
    anchors = hashes[minimizer_positions[change_points]].view(np.int64)
    indices = np.arange(len(change_points))
    segment_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * run_start_mask(anchors))) % choices
        == 0
    )
    boundaries = offset + np.append(
        change_points[segment_starts], len(minimizer_positions)
    )
    occurrences = np.diff(np.append(segment_starts, len(anchors)))
    return np.stack(
        [
            np.full(len(segment_starts), row_index),
            anchors[segment_starts],
            boundaries[:-1],
            boundaries[1:],
            occurrences,
        ]
    )


def _assign_segments_to_cells(
    segments: DataFrame, min_bytes: int, cell_bytes: int
) -> DataFrame:
    """Keep segments with a repeated anchor and assign each a ``cell``, or null if the anchor would overflow one."""
    anchor_stats = segments.groupBy("anchor").agg(
        (F.sum("occurrences") > 1).alias("recurs"),
        F.sum(col("end") - col("start") + min_bytes - 1).alias("load"),
        F.min(xxhash64("key", floor(col("start") / _BLOCK_WINDOWS))).alias("home"),
    )
    total_bytes = col("load")
    cell = when(total_bytes * _RARE_ANCHOR_THRESHOLD <= cell_bytes, col("home")).when(
        total_bytes <= cell_bytes, col("anchor")
    )
    return join_skew_aware(segments, anchor_stats.filter("recurs"), "anchor").select(
        "key", cell.alias("cell"), "start", "end"
    )


def _extract_regions(min_bytes: int, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Extract the bytes of each text's segments, merging adjacent segments assigned to the same cell."""
    for key, text, n_copies, segments in texts:
        for cell, cell_segments in groupby(segments, itemgetter("cell")):
            for start, end in (
                map(itemgetter("start", "end"), cell_segments)
                if cell is None
                else merge_ranges(cell_segments)
            ):
                yield cell, key, n_copies, start, text[start : end + min_bytes - 1]


def _index_cells(min_bytes: int, regions: Iterator[tuple]) -> Iterator[tuple]:
    """Yield repeated ranges, batching whole cells to amortize index construction. Identical regions are indexed once."""
    locations_by_content = defaultdict(list)
    buffered_bytes = 0
    for _, cell_regions in groupby(regions, itemgetter(0)):
        for _, key, n_copies, start, content in cell_regions:
            locations_by_content[content].append((key, n_copies, start))
            buffered_bytes += len(content)
        if buffered_bytes >= _INDEX_BYTES:
            yield from _iter_repeated_ranges(locations_by_content, min_bytes)
            locations_by_content = defaultdict(list)
            buffered_bytes = 0
    if locations_by_content:
        yield from _iter_repeated_ranges(locations_by_content, min_bytes)


def _iter_repeated_ranges(
    locations_by_content: dict[bytes, list[tuple]], min_bytes: int
) -> Iterator[tuple]:
    """Yield the repeated byte ranges for every location of the given regions."""
    index = RunIndex(list(locations_by_content))
    has_match = index.matching_statistics() >= min_bytes
    for (content, locations), offset in zip(
        locations_by_content.items(), index.offsets.tolist()
    ):
        is_duplicate = sum(n_copies for _, n_copies, _ in locations) > 1
        is_repeated = (
            has_match[offset : offset + len(content) - min_bytes + 1] | is_duplicate
        )
        for run_start, run_end in (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            yield from (
                (key, start + run_start, start + run_end + min_bytes - 1)
                for key, _, start in locations
            )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated substrings of 400+ bytes, and the SHA-256 of the remainder."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

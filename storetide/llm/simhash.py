"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Each task sorts its fingerprints by popcount and splits them into tiles. Tiles are compared using XOR and popcount,
skipping candidates whose popcounts alone differ by more than the radius.

An all-pairs comparison over the corpus would take quadratic time, so the work is sharded first. Two fingerprints within
Hamming distance r must match on at least one of r + 1 segments. Each distinct fingerprint is sent to one shard per
segment, with enough shards to keep each at a few thousand fingerprints. Sharding never drops a matching pair.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from storetide.llm.batches import map_text_batches
from storetide.llm.corpus import select_rows_by_key, read_documents, row_key, utf8
from storetide.llm.linking import find_bucketed_components
from storetide.llm.working_tables import materialize_result_table, passing_tables
from storetide.operators.joins import join_skew_aware

_SEED = 42
_TILE_SIZE = 128
_BLOCK_BYTES = 2**18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 4096
) -> DataFrame:
    """Return each row's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. A bit is set if it is set in over half of the
    XXH64 hashes of the text's ASCII-lowercased shingles. A text shorter than a shingle counts as one shingle. A text
    with no words has fingerprint 0 and is matched as usual. A component's id is null only if all its rows' ids are.

    Duplicate rows share a component, and a tied vote leaves the bit unset. Long texts are not truncated, other columns
    are ignored regardless of name, and empty input returns an empty result.
    """
    clustered = _with_canonical_key(
        docs.select("doc_id", "text"), shingle_words, radius, shard_size
    )
    return clustered.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 4096
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_copies`` component, breaking ties by row hash."""
    clustered = _with_canonical_key(docs, shingle_words, radius, shard_size)
    return select_rows_by_key(
        docs, clustered.select(col("keeper").alias("key")).distinct()
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and canonical key ``keeper``, the smallest key in its component."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            f"need shingle_words >= 1 and a radius from 0 to 63, got {shingle_words} and {radius}"
        )
    fingerprint = map_text_batches(
        partial(_compute_fingerprints, shingle_words), utf8(), "bigint"
    )
    doc_fingerprints = materialize_result_table(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    with passing_tables(docs.sparkSession, "simhash") as materialize:
        fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
        nodes = materialize(
            fingerprint_stats.withColumnRenamed("fingerprint", "node"), "distinct"
        )
        shard_ids = _segment_shard_ids(
            col("node"), radius, max(1, math.ceil(nodes.count() / shard_size))
        )
        bucketed_nodes = nodes.select(
            explode(shard_ids).alias("bucket"), "node", col("node").alias("item")
        )
        components = find_bucketed_components(
            bucketed_nodes, partial(link_in_tiles, radius=radius), 2 * shard_size
        )
        duplicates = nodes.join(components, "node", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        duplicates = duplicates.withColumn("root", coalesce("root", "node"))
        canonical_keys = join_skew_aware(
            duplicates,
            duplicates.groupBy("root").agg(F.min("first").alias("keeper")),
            "root",
        )
        canonical_keys = materialize_result_table(
            canonical_keys.select(col("node").alias("fingerprint"), "keeper"), "keepers"
        )
    return doc_fingerprints.join(canonical_keys, "fingerprint", "left").withColumn(
        "keeper", coalesce("keeper", "key")
    )


def _segment_shard_ids(
    fingerprint: Column, radius: int, shards_per_segment: int
) -> Column:
    """Return the shard id for each of the fingerprint's ``radius + 1`` segments."""
    boundaries = [64 * i // (radius + 1) for i in range(radius + 2)]
    segments = [
        shiftrightunsigned(shiftleft(fingerprint, start), 64 - (end - start))
        for start, end in pairwise(boundaries)
    ]
    return array(
        *(
            i * shards_per_segment + pmod(xxhash64(bits), shards_per_segment)
            for i, bits in enumerate(segments)
        )
    )


def link_in_tiles(
    fingerprints: list[int], radius: int, tile: int = _TILE_SIZE
) -> np.ndarray:
    """Label each signed 64-bit fingerprint with the index of its connected component's representative."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    bits = bits[order]
    popcounts = np.bitwise_count(bits)
    labels = np.arange(len(bits))
    for start in range(0, len(bits), tile):
        tile_rows = slice(start, start + tile)
        candidates = slice(
            start,
            np.searchsorted(popcounts, popcounts[tile_rows][-1] + radius, "right"),
        )
        within_radius = (
            np.bitwise_count(bits[tile_rows, None] ^ bits[candidates]) <= radius
        )
        left, right = np.divmod(np.flatnonzero(within_radius), within_radius.shape[1])
        labels = _union_components(labels, order[start + left], order[start + right])
    return labels


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return ``labels`` updated to the smallest index in each component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_index, text in enumerate(texts.to_pylist()):
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _shingle_blocks(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        fingerprint_bits[row_index] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in blocks to avoid holding all the words of a long text in memory."""
    overlap_words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        words = overlap_words + text[start:end].lower().split()
        has_shingles |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        overlap_words = words[max(0, len(words) - shingle_words + 1) :]
        start = end
    if overlap_words and not has_shingles:
        yield iter([b" ".join(overlap_words)])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, using 3-word shingles and a Hamming radius of 2."""
    clustered = find_near_copies(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )

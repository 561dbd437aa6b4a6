"""Pack tokenised documents into training sequences with first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Chunks are randomly assigned to groups of a fixed target size,
and each group is packed independently: longest chunk first, each into the first sequence with enough free capacity,
which a tournament tree finds in logarithmic time. Document content, including duplicates, cannot skew the group sizes.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    rand,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from storetide.llm.batches import lengths_to_offsets, iter_slices
from storetide.llm.corpus import read_documents, resolve_tokenizer_path, utf8
from storetide.llm.token_ids import TextEncoder
from storetide.llm.working_tables import materialize_result_table

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_SLICE_BYTES = 8 * 2**20


class BinCapacityTree:
    """Tournament tree over bins, where each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset in that bin."""
        free_capacity, node = self._room, 1
        if size > free_capacity[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    ``ids`` holds a chunk's ``length`` token ids as little-endian uint32, and ``start`` is the chunk's offset within the
    document's ``doc_tokens`` tokens. Empty or null text yields one chunk containing only ``end_id``. Invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows yield duplicate chunks. Executors do not need access to ``tokenizer_path``.

    Null ids are preserved. Long texts are not truncated, other columns are ignored regardless of name, and empty input
    returns an empty result.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    # Workers cache broadcast values across tasks, so storing the encoder here reuses it and its word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                terminated_ids = np.insert(
                    ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets).astype(np.int64) + 1,
                    capacity,
                )
        # The worker outlives the task and would otherwise retain its largest slice's memory while others need it.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"), utf8(make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    start = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    ) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    byte_offsets = (lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        start,
        length,
        binary_ids,
        doc_tokens[doc_indices],
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must not exceed ``capacity``.

    Existing columns with those two names are replaced; all others pass through. Offsets are contiguous from 0.
    Sequence ids are unique but not consecutive. The random value that selects a chunk's group and breaks length ties is
    materialized with the chunk, so packing is deterministic across task retries and reruns on the same files.
    """
    chunk_struct = struct("*").alias("piece")
    salted_chunks = materialize_result_table(
        chunks.drop("sequence_id", "offset").select(
            chunk_struct, rand(seed).alias("draw")
        ),
        "pieces",
    )
    n_groups = max(1, math.ceil(salted_chunks.count() / group_size))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins = BinCapacityTree(len(group), capacity)
        bin_indices, offsets = np.array(
            [bins.place(length) for length in group["length"].to_pylist()]
        ).T
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": bin_indices * n_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    output_schema = (
        StructType([salted_chunks.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        salted_chunks.select(
            "*", "piece.length", floor(col("draw") * n_groups).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` padded to ``capacity`` and its chunk offsets."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .withColumns(
            {
                "ids": padded_ids,
                "offsets": col("pieces.offset"),
                "doc_ids": col("pieces.doc_id"),
            }
        )
        .drop("pieces")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with its token ids replaced by their CRC-32 checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32"),
        capacity,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents, using 4096-token sequences."""
    return build_packing_manifest(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )

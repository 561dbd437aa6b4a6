"""Tests for tokenization and first-fit decreasing sequence packing."""

import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from storetide.llm import packing, token_ids
from storetide.llm.corpus import resolve_tokenizer_path
from tests.llm.brute_force import pack_first_fit
from tests.llm.corpora import make_numbered_corpus, prose, read_corpus_rows
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aZ0's.!<Éß×Σİé漢🙂 \t\n\x0b\x0c\r\x00\x1c\x85 ́​",
    "<|endoftext|>",
    "'ll",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(packing.TOKENIZER))


def get_validated_lengths(packed_df, capacity):
    """Return each sequence's token count, asserting that its chunks are contiguous and within capacity."""
    sequence_lengths = []
    for _, chunks in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda chunk: chunk[0],
    ):
        _, offsets, lengths = zip(*chunks)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_each_token_is_in_exactly_one_chunk(spark, any_corpus, tokenizer):
    expected = []
    for doc_id, text in read_corpus_rows(any_corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    packed_df = packing.packed_documents(spark, any_corpus)
    assert_same_rows([row[:5] for row in packed_df.collect()], expected)
    sequence_lengths = get_validated_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


@given(st.lists(st.integers(1, 20), max_size=70))
def test_capacity_tree_matches_brute_force_first_fit(sizes):
    bins = packing.BinCapacityTree(len(sizes), 20)
    assert [bins.place(size) for size in sizes] == pack_first_fit(sizes, 20)


def test_rejects_chunk_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="no bin has room"):
        packing.BinCapacityTree(3, 20).place(21)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name, by_word):
    monkeypatch.setattr(token_ids, "_MEMO_BYTES", 2000)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = token_ids.TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_identical_chunks_are_balanced_across_groups_and_packed_efficiently(spark):
    chunks_df = spark.range(3000).select(
        lit(25).alias("length"), lit("stale").alias("offset"), lit(1).alias("draw")
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=100, group_size=300)
    assert packed_df.columns == ["length", "draw", "sequence_id", "offset"]
    assert 750 <= len(get_validated_lengths(packed_df, 100)) <= 760
    assert (
        max(
            size
            for _, size in packed_df.groupBy(col("sequence_id") % 10).count().collect()
        )
        < 400
    )


def test_documents_round_trip_through_padded_sequences(tokenizer):
    texts = [None, *(prose(seed, 3 * seed) for seed in range(20))]
    chunks_df = packing.tokenize_and_chunk(
        make_numbered_corpus(*texts),
        resolve_tokenizer_path(packing.TOKENIZER),
        capacity=64,
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=64, group_size=10)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    reconstructed = [[] for _ in texts]
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        sequence = sequences[sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        assert sequence.doc_ids[sequence.offsets.index(offset)] == doc_id
        reconstructed[doc_id] += ids[offset : offset + length]
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]

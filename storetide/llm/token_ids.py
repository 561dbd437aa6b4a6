"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storetide.llm.batches import iter_slices, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMO_BYTES = 64 * 2**20

# An encoding uses about 100 times the memory of its input text.
_ENCODE_BYTES = 2**15

# Pipeline steps of tokenizers that lowercase text, drop whitespace and never merge letters with punctuation.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For words matching this pattern, the steps above only lowercase the word and split off trailing punctuation.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<punctuation>[.,;:!?]*)$"


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode`` without special tokens.

    If the tokenizer definition shows that words are encoded independently, each word is encoded once and cached,
    which is several times faster. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text's ids. Input must be valid UTF-8."""
        if not self.by_word:
            ids = self._encode_each(texts.cast(pa.string()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = split_words(texts)
        ids = self._word_ids(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Look up letters and punctuation separately, so case and punctuation variants share a cache entry."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
        )
        parts = parts.dictionary_encode()
        interleaved_ids = self._look_up(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            interleaved_ids.offsets.to_numpy()[::2], interleaved_ids.values
        )

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        """Return ids for distinct word parts. A full cache evicts its newer half, as common parts are cached early."""
        part_indices = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        is_lower_alpha = pc.and_(
            pc.ascii_is_alpha(parts), pc.ascii_is_lower(parts)
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_lower_alpha, self._merge_each),
            (~is_lower_alpha, self._encode_each),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._known) + np.arange(
                len(cache_misses)
            )
            self._known = pa.concat_arrays([self._known, parts.take(cache_misses)])
            self._ids = pa.concat_arrays([self._ids, encode(parts.take(cache_misses))])
        ids = self._ids.take(cache_indices)
        if self._known.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._known, self._ids = (
                self._known[: len(self._known) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Encode a-z words directly with the tokenizer's model, since preprocessing would leave them unchanged."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [
                [token.id for token in tokenize(word)]
                for word in words.to_numpy(zero_copy_only=False)
            ],
            _TOKEN_IDS_TYPE,
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_slices(texts, _ENCODE_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)


def _encodes_words_independently(definition: dict) -> bool:
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_NORMALISERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )

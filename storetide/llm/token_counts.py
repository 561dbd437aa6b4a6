"""Token counts under a unigram model, using a Viterbi search shared across words with a common prefix.

Text is split on spaces into pre-tokens, each prefixed with a word boundary marker. The token count is the total number
of pieces in their most probable segmentations. The forward score of a prefix does not depend on its suffix, so each
task builds a trie of its distinct pre-tokens and scores every node once, level by level. A pre-token's terminal node
holds its count, and these counts are summed per document. No tokens are materialized and no shuffle is needed.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, make_valid_utf8

from storetide.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    iter_slices,
    segment_sums,
)
from storetide.llm.corpus import read_documents, resolve_tokenizer_path, utf8
from storetide.llm.hashing import run_start_mask

WORD_MARK = "▁"

# Log-probability penalty for an unknown character, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21
_ROOT, _DEAD = 0, -1
_TEXT_BYTES = 8 * 2**20
_TRIE_BYTES = 2**19

# Deeper trie levels have too few nodes to benefit from vectorization.
_TRIE_DEPTH = 1024


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models only store integer ranks, so probabilities are derived from the
    ranks using Zipf's law. The resulting token counts approximate the true BPE counts but may not match exactly.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class UnigramModel:
    """A scored vocabulary stored as an array-backed automaton with one state per piece prefix."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        if not prefixes:
            raise ValueError("the vocabulary has no pieces")
        # This ordering keeps the edges sorted and makes edge n lead to state n + 1.
        states = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        state_ids = {prefix: state for state, prefix in enumerate(states)}
        self._edges = np.array(
            [
                state_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in states[1:]
            ]
        )
        self._scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in states), -np.inf]
        )
        self._state_of = state_ids
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Count the tokens in each pre-token. Sorted input is fastest because adjacent items share prefix nodes."""
        lengths = np.array([len(pre_token) for pre_token in pre_tokens])
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        terminal_counts = np.zeros(len(pre_tokens), np.int64)
        for long_idx in np.flatnonzero(lengths > _TRIE_DEPTH):
            terminal_counts[long_idx] = self._count_along_one_branch(
                pre_tokens[long_idx]
            )

        # One row per trie node at this level. Column j of ``scores`` and ``counts`` holds the best segmentation of its
        # j-th ancestor. Column j of ``states`` holds the automaton state for the path from that ancestor to the node.
        states = np.full((1, 1), _ROOT)
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int64)
        active = np.flatnonzero((0 < lengths) & (lengths <= _TRIE_DEPTH))
        nodes, depth = np.zeros(len(active), np.int64), 0
        while len(active):
            chars = code_points[offsets[active] + depth]
            is_new_node = run_start_mask(nodes << _CODE_POINT_BITS | chars)
            parents = nodes[is_new_node]
            states, scores, counts = self._extend(
                states[parents], scores[parents], counts[parents], chars[is_new_node]
            )
            nodes = np.cumsum(is_new_node) - 1
            depth = depth + 1
            is_terminal = lengths[active] == depth
            terminal_counts[active[is_terminal]] = counts[nodes[is_terminal], 0]
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
        return terminal_counts

    def _count_along_one_branch(self, pre_token: str) -> int:
        """Run the Viterbi recurrence on a single long pre-token, storing only reachable, unprocessed positions."""
        state_scores = self._scores.tolist()
        frontier = {0: (0.0, 0)}
        for start, char in enumerate(pre_token):
            score, count = frontier.pop(start)
            candidates = {
                start + 1: (score + self._unknown, count + len(char.encode()))
            }
            for end in range(start + 1, len(pre_token) + 1):
                if (state := self._state_of.get(pre_token[start:end])) is None:
                    break
                if state_scores[state] > -math.inf:
                    candidates[end] = score + state_scores[state], count + 1
            for end, candidate in candidates.items():
                if candidate[0] >= frontier.get(end, candidate)[0]:
                    frontier[end] = candidate
        return frontier[len(pre_token)][1]

    def _extend(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        chars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the child node rows by advancing each parent row by one character."""
        is_active = states != _DEAD
        edge_keys = (states << _CODE_POINT_BITS | chars[:, None])[is_active]
        edge_idx = np.searchsorted(self._edges, edge_keys)
        states[is_active] = np.where(
            self._edges.take(edge_idx, mode="clip") == edge_keys, edge_idx + 1, _DEAD
        )

        last_piece_scores = self._scores[states]
        is_unknown = np.isinf(last_piece_scores[:, 0])
        last_piece_scores[is_unknown, 0] = self._unknown
        path_scores = scores + last_piece_scores
        rows = np.arange(len(chars))
        best = path_scores.argmax(axis=1)
        utf8_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], chars, "right")
        best_counts = counts[rows, best] + np.where(
            is_unknown & (best == 0), utf8_bytes, 1
        )

        active_width = np.flatnonzero((states != _DEAD).any(axis=0)).max(initial=-1) + 1
        return (
            np.column_stack([np.full(len(chars), _ROOT), states[:, :active_width]]),
            np.column_stack([path_scores[rows, best], scores[:, :active_width]]),
            np.column_stack([best_counts, counts[:, :active_width]]),
        )


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Compute ``n_tokens``, ``n_pre_tokens`` and ``n_bytes`` per document, using the log probabilities in ``scores``.

    An out-of-vocabulary character counts as one token per byte, and invalid UTF-8 is replaced with U+FFFD. Ties between
    segmentations are broken in favour of the shorter last piece. Empty or null text has no tokens.

    Rows are processed independently, including duplicates and rows with a null id. Long texts are not truncated, extra
    columns are ignored regardless of name, and empty input returns an empty result.
    """
    count_batch = partial(_count_tokens_batch, UnigramModel(scores))
    counts = map_text_batches(
        count_batch,
        utf8(make_valid_utf8("text")),
        "n_tokens bigint, n_pre_tokens bigint",
        _TEXT_BYTES,
    )
    n_bytes = length(utf8()).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", counts.alias("counts"), n_bytes).select(
        "doc_id", "counts.*", "n_bytes"
    )


def _count_tokens_batch(model: UnigramModel, texts: pa.Array) -> pa.Array:
    parts = pc.split_pattern(texts.cast(pa.string()), " ")
    words = parts.values.dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    order = pc.sort_indices(words.dictionary).to_numpy()
    pre_tokens = pc.binary_join_element_wise(
        WORD_MARK, words.dictionary.take(order), ""
    )
    counts = np.zeros(len(order), np.int64)
    for chunk in iter_slices(pre_tokens, _TRIE_BYTES):
        counts[order[chunk]] = model.count(
            pre_tokens[chunk].to_numpy(zero_copy_only=False).tolist()
        )
    has_text = pc.binary_length(texts).to_numpy() > 0
    totals = {
        "n_tokens": segment_sums(counts[words.indices.to_numpy()], offsets),
        "n_pre_tokens": np.diff(offsets),
    }
    return pa.record_batch(
        {name: values * has_text for name, values in totals.items()}
    ).to_struct_array()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using unigram segmentation with a 32,000-piece vocabulary."""
    return count_tokens(
        read_documents(spark, data_dir),
        load_piece_scores(resolve_tokenizer_path("piece_bpe_32k.model")),
    )

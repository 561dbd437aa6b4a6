"""Tests for unigram token counting with a shared trie."""

from functools import cache

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from storetide.llm.corpus import resolve_tokenizer_path
from storetide.llm.token_counts import (
    UnigramModel,
    count_tokens,
    document_token_counts,
    load_piece_scores,
)
from tests.llm.brute_force import count_unigram_tokens
from tests.llm.corpora import make_numbered_corpus, read_corpus_rows
from tests.support import assert_same_rows, collect_sorted_rows

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def scores():
    return load_piece_scores(resolve_tokenizer_path(MODEL_FILE))


def test_counts_match_per_word_brute_force(spark, any_corpus, scores):
    unknown_score = min(scores.values()) - 10
    count_word_tokens = cache(
        lambda word: count_unigram_tokens(f"▁{word}", scores, unknown_score)
    )
    expected = []
    for doc_id, text in read_corpus_rows(any_corpus):
        words = text.split(" ") if text else []
        expected.append(
            (
                doc_id,
                sum(map(count_word_tokens, words)),
                len(words),
                len((text or "").encode()),
            )
        )
    assert_same_rows(document_token_counts(spark, any_corpus).collect(), expected)


def test_counts_match_reference_unigram_tokenizer(small_corpus, scores):
    min_score = min(scores.values())
    fallback_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    reference = Unigram(
        [("<unk>", min_score), *fallback_pieces, *scores.items()],
        unk_id=0,
        byte_fallback=True,
    )
    words = sorted(
        {
            f"▁{word}"
            for _, text in read_corpus_rows(small_corpus)
            for word in text.split(" ")
        }
    )
    assert UnigramModel(scores).count(words).tolist() == [
        len(reference.tokenize(word)) for word in words
    ]


def test_counts_approximate_sentencepiece_bpe(spark, small_corpus):
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(MODEL_FILE)
    )
    expected = sum(
        len(bpe_tokenizer.encode(text)) for _, text in read_corpus_rows(small_corpus)
    )
    actual = sum(
        row.n_tokens for row in document_token_counts(spark, small_corpus).collect()
    )
    assert actual == pytest.approx(expected, rel=0.03)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab🙂", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text("abé🙂\0", max_size=12), min_size=1),
)
def test_prefix_sharing_preserves_counts_with_ties_and_unknown_characters(
    piece_scores, words
):
    for ordered_words in (words, sorted(words)):
        expected = [
            count_unigram_tokens(word, piece_scores, min(piece_scores.values()) - 10)
            for word in ordered_words
        ]
        assert UnigramModel(piece_scores).count(ordered_words).tolist() == expected
    long_word = "".join(words) * (1100 // max(1, sum(map(len, words))) + 1)
    assert UnigramModel(piece_scores).count([long_word])[0] == count_unigram_tokens(
        long_word, piece_scores, min(piece_scores.values()) - 10, 4
    )


def test_prefers_most_probable_segmentation_over_shortest():
    piece_scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "▁ab": -5.0, "▁ba": -2.5}
    counts_df = count_tokens(
        make_numbered_corpus("ab", "ba", "ba  é", None), piece_scores
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (0, 3),
        (1, 1),
        (2, 5),
        (3, 0),
    ]

"""Tests for the run-length index and its use in removing long repeated substrings."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from storetide.llm.repeat_dedup import remove_repeats, repeated_bytes
from storetide.llm.run_index import RunIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_random_text,
    prose,
    read_corpus_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def summarize_repeat_removal(rows, **options):
    return collect_sorted_rows(
        remove_repeats(make_corpus(rows), **options),
        "doc_id",
        "n_bytes",
        "kept",
        size("spans"),
    )


def test_removed_bytes_match_brute_force(spark, any_corpus):
    assert_same_rows(
        repeated_bytes(spark, any_corpus).collect(),
        brute_force.summarize_repeated_bytes(read_corpus_rows(any_corpus)),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b" ", b"ab" * 5]), max_size=12).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:index] + suffixes[index + 1 :]
            ),
            default=0,
        )
        for index, suffix in enumerate(suffixes)
    ]
    assert RunIndex(texts).matching_statistics().tolist() == expected


def test_near_duplicates_add_few_runs():
    versions = [
        replace_words(prose(1, 500), position).encode()
        for position in range(0, 500, 10)
    ]
    assert len(RunIndex(versions).first_samples) < 1.5 * len(
        RunIndex(versions[:1]).first_samples
    )


@pytest.mark.parametrize(
    "min_bytes, cell_bytes", [(1, 2**20), (12, 2**20), (12, 100), (60, 500)]
)
def test_finds_all_matches_with_small_cells_and_skewed_anchors(min_bytes, cell_bytes):
    rng = random.Random(min_bytes)
    fragments = [
        "",
        "é",
        "a" * 70,
        "ab" * 40,
        *(prose(seed, seed) for seed in range(1, 25)),
    ]
    rows = [
        (
            n % 70,
            "".join(rng.choice([*fragments, str(rng.random())]) for _ in range(n % 9)),
        )
        for n in range(90)
    ]
    rows += [(None, prose(50))] * 2
    expected = brute_force.remove_repeated_spans(rows, min_bytes)
    assert_same_rows(
        summarize_repeat_removal(rows, min_bytes=min_bytes, cell_bytes=cell_bytes),
        expected,
    )


def test_match_requires_minimum_length_within_one_document():
    long_enough = make_random_text(1, 20)[:400]
    too_short = make_random_text(2, 20)[:399]
    halves = [make_random_text(3, 20)[:250], make_random_text(4, 20)[:250]]
    texts = [
        f"<{long_enough}>",
        f"[{long_enough}]",
        f"<{too_short}>",
        f"[{too_short}]",
        *halves,
        "".join(halves),
    ]
    deduplicated_texts = [
        retained_bytes.decode()
        for _, _, retained_bytes, _ in summarize_repeat_removal(list(enumerate(texts)))
    ]
    assert deduplicated_texts == ["<>", "[]", *texts[2:]]


def test_finds_distant_repeats_within_long_document():
    middle = make_random_text(1, 3000)
    passage = make_random_text(2, 600)
    ((_, _, retained_bytes, n_spans),) = summarize_repeat_removal(
        [(1, f"{passage}({middle}){passage}")]
    )
    assert (retained_bytes.decode(), n_spans) == (f"({middle})", 2)

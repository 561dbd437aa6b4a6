"""Tests for exact and near-duplicate passage removal."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from storetide.llm.paragraph_dedup import (
    deduplicated_passages,
    remove_repeated_passages,
)
from storetide.llm.passages import MatchConfig
from tests.llm.brute_force import (
    find_components,
    lowercase_ascii,
    sliding_windows,
    split_words,
)
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_numbered_corpus,
    prose,
    read_corpus_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def deduplicate_texts(*texts, **options):
    return [
        text
        for _, text in collect_sorted_rows(
            remove_repeated_passages(make_numbered_corpus(*texts), **options),
            "doc_id",
            "text",
        )
    ]


def similarity(left, right):
    left_shingles, right_shingles = (
        set(sliding_windows(tuple(text.split()), 5)) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def wrap_text(text, width, separator="\n"):
    words = text.split()
    return separator.join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def group_lines_into_paragraphs(lines):
    """Return each paragraph's line indices from per-line word lists, assuming no blank lines between very short lines."""
    non_empty_indices = [index for index, line in enumerate(lines) if line]
    runs = [[index] for index in non_empty_indices]
    for limit in (5, 32):
        runs += [
            list(run)
            for is_short, run in groupby(
                range(len(lines)), lambda n: 0 < len(lines[n]) < limit
            )
            if is_short
        ]
    paragraphs = {
        tuple(run) for run in runs if sum(len(lines[index]) for index in run) >= 5
    }
    return sorted(
        paragraphs | {tuple(non_empty_indices)}
        if sum(map(len, lines)) < 32
        else paragraphs
    )


def remove_duplicate_paragraphs(rows):
    """Map each row to its text with word-for-word duplicates of earlier paragraphs removed."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = re.findall(r".*\n|.+", text or ""), set()
        words = [split_words(lowercase_ascii(line)) for line in lines]
        for paragraph in group_lines_into_paragraphs(words):
            dedup_key = tuple(word for index in paragraph for word in words[index])
            removed_indices.update(paragraph if dedup_key in seen else ())
            seen.add(dedup_key)
        deduplicated[doc_id, text] = "".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduplicated


def test_deduplicates_long_passages_across_documents_and_preserves_unique_ones(
    spark, any_corpus
):
    def get_ngrams(text, width):
        return sliding_windows(tuple(split_words(lowercase_ascii(text))), width)

    rows = read_corpus_rows(any_corpus)
    result_rows = deduplicated_passages(spark, any_corpus).collect()
    assert sort_rows(row[:2] for row in result_rows) == sort_rows(
        (doc_id, len((text or "").encode())) for doc_id, text in rows
    )
    assert all((row.n_removed > 0) == (row.n_spans > 0) for row in result_rows)
    distinct_results = {(row.doc_id, row.text) for row in result_rows}
    assert set(
        Counter(
            ngram for _, text in distinct_results for ngram in set(get_ngrams(text, 50))
        ).values()
    ) <= {1}
    input_counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text, 16))
    unique_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if all(input_counts[ngram] == 1 for ngram in get_ngrams(text, 16))
    ]
    expected = remove_duplicate_paragraphs(rows)
    assert {
        (doc_id, expected[doc_id, text]) for doc_id, text in unique_rows
    } <= distinct_results


def test_uses_minimum_band_count_for_target_recall():
    bands = MatchConfig().bands
    miss_probability = 1 - 0.8**4
    assert miss_probability**bands <= 0.01 < miss_probability ** (bands - 1)


def test_removes_near_duplicate_paragraph_and_preserves_adjacent_text():
    paragraph = prose(1, 200)
    texts = (
        f"A heading\n{paragraph}",
        f"Été\n{replace_words(paragraph, 50, 120).upper()}\n{prose(2)}",
    )
    assert deduplicate_texts(*texts) == [texts[0], f"Été\n{prose(2)}"]


def test_keeps_only_first_occurrence_of_embedded_passage():
    passage = prose(1, 50).replace(" ", "\n", 3)
    texts = [
        f"{prose(100 + n, 60 + n)} {passage} {prose(200 + n, 90)}" for n in range(30)
    ]
    first, *others = deduplicate_texts(*texts)
    assert first == texts[0]
    for n, text in enumerate(others, 1):
        assert text.startswith(prose(100 + n, 60 + n)) and text.endswith(
            prose(200 + n, 90)
        )
        assert len(text.split()) <= len(texts[n].split()) - 32


def test_similarity_threshold_is_inclusive():
    original = prose(1, 49)
    at_threshold = replace_words(original, 20)
    below_threshold = replace_words(original, 0, 30, word="other")
    assert (
        similarity(original, at_threshold)
        == 0.8
        > similarity(original, below_threshold)
    )
    whole_paragraph_config = MatchConfig(recall=0.999999, min_words=49)
    assert deduplicate_texts(
        original, at_threshold, below_threshold, matching=whole_paragraph_config
    ) == [original, "", below_threshold]


@pytest.mark.parametrize("cell_size", [256, 5])
def test_components_match_brute_force_even_with_oversized_buckets(cell_size):
    rng = random.Random(3)
    texts = [prose(1, 100), prose(2, 100)]
    for index in range(100):
        positions = rng.sample(range(100), rng.choice([1, 2, 2, 3, 6]))
        texts.append(replace_words(rng.choice(texts), *positions, word=f"edit{index}"))
    rng.shuffle(texts)
    labels = find_components(texts, lambda left, right: similarity(left, right) >= 0.8)
    expected = [
        text if label == index else ""
        for index, (text, label) in enumerate(zip(texts, labels))
    ]
    whole_paragraph_config = MatchConfig(recall=0.999999, min_words=100, sure_words=100)
    assert (
        deduplicate_texts(*texts, matching=whole_paragraph_config, cell_size=cell_size)
        == expected
    )


def test_single_word_edits_match_only_in_long_enough_texts():
    short_texts, long_texts = (
        [replace_words(prose(length, length), 20, word=f"edit{n}") for n in range(20)]
        for length in (48, 49)
    )
    whole_paragraph_config = MatchConfig(recall=0.999999, min_words=48)
    assert deduplicate_texts(
        *short_texts, *long_texts, matching=whole_paragraph_config
    ) == [*short_texts, long_texts[0], *[""] * 19]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document():
    text = prose(1)
    result_df = remove_repeated_passages(
        make_corpus([(None, text), (5, text), (5, text), (6, text)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (5, text),
        (5, text),
        (6, ""),
        (None, ""),
    ]


def test_excerpt_length_paragraph_does_not_match_itself():
    text = f"  {prose(1, 32)}\n"
    assert deduplicate_texts(text) == [text]


def test_removes_short_duplicate_paragraphs_and_preserves_adjacent_text():
    originals = [prose(1, 5), prose(2, 19), prose(3, 31), prose(4, 25)]
    duplicates = [*originals[:3], replace_words(originals[3], 24)]
    first = "\n".join(["Contents", *originals])
    others = [
        f"Contents\n{duplicate}\nPage {n}" for n, duplicate in enumerate(duplicates)
    ]
    assert deduplicate_texts(first, *others) == [
        first,
        *(f"Contents\nPage {n}" for n in range(4)),
    ]


def test_whole_document_duplicates_have_no_minimum_length():
    texts = ["One", "Two\n\nlines", prose(1, 29), f"A title\n\n{prose(2, 20)}"]
    assert deduplicate_texts(*texts, *texts, " \n", " \n") == [
        *texts,
        *[""] * 4,
        " \n",
        " \n",
    ]


def test_removes_near_duplicates_regardless_of_line_wrapping():
    original, unique_text = prose(1, 60), prose(2, 8)
    layouts = [(30, "\n"), (60, "\n"), (11, "\r\n"), (2, "\n"), (3, "\n\n")]
    near_duplicates = [
        wrap_text(replace_words(original, 28, word=f"edit{n}"), *layout)
        for n, layout in enumerate(layouts)
    ]
    texts = (
        wrap_text(original, 30),
        *near_duplicates,
        f"{unique_text}\n\n{wrap_text(replace_words(original, 30), 9)}",
    )
    assert deduplicate_texts(*texts) == [texts[0], *[""] * 5, f"{unique_text}\n\n"]


def test_multiline_paragraph_does_not_match_its_own_line():
    line = prose(1, 31)
    assert deduplicate_texts(
        f"Title\n{line}\n{replace_words(line, 30)}",
        matching=MatchConfig(recall=0.999999),
    ) == [f"Title\n{line}\n"]


def test_removes_full_span_of_embedded_duplicate():
    passages = [f"été {prose(n, 48 + 7 * n)} fin" for n in range(11)]
    originals = [
        f"{prose(100 + n, n)} from {passage} to {prose(200 + n, 90)}"
        for n, passage in enumerate(passages)
    ]
    templates = [
        f"{prose(300 + n, 70)} afrom {{}} too {prose(400 + n, 40)}" for n in range(11)
    ]
    texts_with_duplicates = [
        template.format(passage.replace(" ", " \t").replace("a", "A"))
        for template, passage in zip(templates, passages)
    ]
    assert deduplicate_texts(*originals, *texts_with_duplicates) == [
        *originals,
        *(template.format("") for template in templates),
    ]


def test_removes_full_span_of_duplicate_within_document():
    passages = [prose(n, 50 + 30 * n) for n in range(6)]
    texts = [
        f"once {passage} and {prose(100 + n, 40)} twice {passage} end"
        for n, passage in enumerate(passages)
    ]
    expected = [
        "".join(text.rsplit(passage, 1)) for text, passage in zip(texts, passages)
    ]
    assert deduplicate_texts(*texts, "ha " * 300) == [*expected, "ha  "]

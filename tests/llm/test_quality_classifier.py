"""Tests for the compression-based quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from storetide.llm.corpus import LABELS, read_labels
from storetide.llm.quality_classifier import (
    quality_scores,
    score_quality,
    train_classifier,
)
from tests.builders import make_df
from tests.llm.corpora import (
    make_numbered_corpus,
    prose,
    read_corpus_rows,
    write_corpus,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_every_row_has_score_and_matching_prediction(spark, any_corpus):
    scored_rows = quality_scores(spark, any_corpus).collect()
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in read_corpus_rows(any_corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, large_dir):
    held_out_df = (
        quality_scores(spark, large_dir)
        .filter("held_out")
        .join(read_labels(spark, large_dir), "doc_id")
    )
    score, predicted, label = np.array(
        collect_sorted_rows(held_out_df, "score", "predicted", "quality")
    ).T
    assert predicted[label == 1].mean() > 0.97 and predicted[label == 0].mean() < 0.1
    assert np.mean((score - label) ** 2) < 0.02
    assert score.mean() == pytest.approx(label.mean(), abs=0.02)


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, small_corpus, tmp_path
):
    labels = pq.read_table(f"{small_corpus}/labels.parquet").to_pylist()
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"])) for row in labels
    ]
    text_only_corpus = write_corpus(
        tmp_path, read_corpus_rows(small_corpus)[::-1], flipped_labels
    )
    assert_same_rows(
        quality_scores(spark, text_only_corpus).collect(),
        quality_scores(spark, small_corpus).collect(),
    )


def test_long_text_score_is_not_biased_toward_prefix():
    def make_low_quality_text(seed, n_words=120):
        return prose(seed, n_words).upper().replace(" ", "!! ")

    train_df = make_numbered_corpus(
        *(prose(n) if n % 2 else make_low_quality_text(n) for n in range(600))
    )
    classifier = train_classifier(
        train_df, make_df(LABELS, [(n, n % 2) for n in range(600)]), max_examples=400
    )
    texts = (
        f"{prose(70, 500)} {make_low_quality_text(71, 20_000)}",
        f"{make_low_quality_text(70, 500)} {prose(71, 20_000)}",
    )
    (_, mostly_bad_score), (_, mostly_good_score) = collect_sorted_rows(
        score_quality(make_numbered_corpus(*texts), classifier)
    )
    assert mostly_bad_score < 0.1 and mostly_good_score > 0.9


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([0, 1], 0.5, 0.5), ([1], 0.7, 1), ([0, 7], 0, 0.3)],
)
def test_handles_missing_conflicting_and_single_class_labels(labels, low, high):
    docs_df = make_numbered_corpus(*map(prose, range(20)))
    classifier = train_classifier(
        docs_df, make_df(LABELS, [(n, label) for n in range(20) for label in labels])
    )
    assert (
        low
        <= score_quality(make_numbered_corpus(prose(99)), classifier).first().score
        <= high
    )

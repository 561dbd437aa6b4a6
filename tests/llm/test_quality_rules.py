"""Tests for quality rules based on word metrics and compression ratios."""

import random

from storetide.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    fit_rules,
    evaluate_quality,
    quality_verdicts,
)
from tests.llm.brute_force import compute_word_metrics
from tests.llm.corpora import (
    replace_words,
    make_random_text,
    make_numbered_corpus,
    prose,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

ARTICLES = [prose(seed, 350 + seed % 200) for seed in range(1, 601)]


def get_quality_reasons(*texts, rules=QualityRules()):
    return [
        reason
        for _, reason in collect_sorted_rows(
            evaluate_quality(make_numbered_corpus(*texts), rules), "doc_id", "reason"
        )
    ]


def test_word_metrics_match_brute_force(spark, any_corpus):
    result_rows = quality_verdicts(spark, any_corpus).collect()
    assert_same_rows(
        [row[:7] for row in result_rows],
        [
            (doc_id, *compute_word_metrics(text))
            for doc_id, text in read_corpus_rows(any_corpus)
        ],
    )
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in result_rows
    )


def test_repeated_ngrams_are_counted_per_document():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(300)]
    result_rows = collect_sorted_rows(
        evaluate_quality(make_numbered_corpus(*texts).coalesce(1))
    )
    assert [row[1:7] for row in result_rows] == [
        compute_word_metrics(text) for text in texts
    ]


def test_values_at_threshold_pass():
    def make_text_with_repeat(n_words):
        return f"{prose(1, 15)} {prose(2, n_words - 30)} {prose(1, 15)}"

    texts = (
        prose(1, 20),
        prose(1, 19),
        make_text_with_repeat(100),
        make_text_with_repeat(99),
        None,
    )
    assert get_quality_reasons(*texts) == [
        None,
        "too_short",
        None,
        "repeated_words",
        "too_short",
    ]


def test_compression_thresholds_apply_to_documents_and_chunks():
    repetitive_text = " ".join(
        f"the_row_number_{number}_is_left_blank_on_purpose" for number in range(100)
    )
    mixed_texts = [
        f"{prose(1, 1200)} {repetitive_text}",
        f"{prose(1, 1200)} {make_random_text(1, 150)}",
    ]
    expected = [
        None,
        "repetitive",
        "incompressible",
        "repetitive_chunks",
        "incompressible_chunks",
    ]
    assert (
        get_quality_reasons(
            prose(1, 1200), repetitive_text, make_random_text(1, 100), *mixed_texts
        )
        == expected
    )


def test_thresholds_depend_on_text_length():
    length_dependent_rules = QualityRules(bands=((1024, 0.1, 0.9), (4096, 0.6, 0.9)))
    assert get_quality_reasons(
        prose(1, 100), prose(1, 1000), rules=length_dependent_rules
    ) == [None, "repetitive"]


def test_compression_thresholds_keep_high_quality_documents(spark, large_dir):
    high_quality_df = spark.read.parquet(f"{large_dir}/labels.parquet").filter(
        "quality = 1"
    )
    evaluated_df = (
        quality_verdicts(spark, large_dir)
        .filter("NOT base_failed")
        .join(high_quality_df, "doc_id")
    )
    kept_flags = [row.kept for row in evaluated_df.collect()]
    assert sum(kept_flags) >= 0.995 * len(kept_flags) > 0


def test_compression_thresholds_reject_most_low_quality_documents_passing_word_rules(
    spark, large_dir
):
    low_quality_df = spark.read.parquet(f"{large_dir}/labels.parquet").filter(
        "quality = 0"
    )
    evaluated_df = (
        quality_verdicts(spark, large_dir)
        .filter("NOT base_failed")
        .join(low_quality_df, "doc_id")
    )
    kept_flags = [row.kept for row in evaluated_df.collect()]
    assert sum(kept_flags) < len(kept_flags) / 2


def test_fitted_thresholds_reject_menu_text_accepted_by_defaults():
    texts = [prose(0, 300).replace(" ", " >> | "), *ARTICLES]
    assert get_quality_reasons(*texts) == [None] * len(texts)
    assert get_quality_reasons(
        *texts, rules=fit_rules(make_numbered_corpus(*texts))
    ) == ["repetitive", *[None] * len(ARTICLES)]


def test_high_entropy_duplicates_do_not_skew_fitted_thresholds():
    high_entropy_text = f"{prose(0, 380)} {make_random_text(0, 14)}"
    duplicates = [high_entropy_text] * 2000 + [
        replace_words(high_entropy_text, n % 380, word=f"edit{n}") for n in range(2000)
    ]
    assert set(
        get_quality_reasons(
            high_entropy_text,
            *ARTICLES,
            rules=fit_rules(make_numbered_corpus(*duplicates, *ARTICLES)),
        )
    ) == {None}


def test_fitted_thresholds_are_independent_of_partitioning():
    docs_df = make_numbered_corpus(*ARTICLES)
    assert (
        fit_rules(docs_df.repartition(5))
        == fit_rules(docs_df.coalesce(1))
        != QualityRules()
    )


def test_fit_rules_returns_defaults_without_eligible_texts():
    assert (
        fit_rules(make_numbered_corpus())
        == fit_rules(
            make_numbered_corpus(
                None, "", "short", "ha " * 300, make_random_text(1, 100)
            )
        )
        == QualityRules()
    )


def test_retained_rows_are_unchanged():
    docs_df = with_conflicting_columns(
        make_numbered_corpus(prose(1), None, "too short")
    )
    assert drop_low_quality(docs_df).collect() == docs_df.filter("doc_id = 0").collect()

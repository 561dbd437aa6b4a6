"""Tests for sort-based exact deduplication."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from storetide.llm import exact_dedup
from storetide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_copies,
    fold_case_and_space,
)
from storetide.session import default_settings
from tests.llm.corpora import (
    make_corpus,
    make_numbered_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{any_corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(
        exact_dedup.exact_duplicates(spark, any_corpus).collect(), expected
    )


def test_group_spanning_range_partitions_and_arrow_batches_keeps_one_row(
    unmerged_partitions,
):
    texts = ["hot" if doc_id % 2 else f"cold {doc_id // 4}" for doc_id in range(1200)]
    with default_settings(
        make_numbered_corpus().sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        actual = collect_sorted_rows(
            find_exact_copies(make_numbered_corpus(*texts)), *DECISION_COLUMNS
        )
    assert actual == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_hash_collisions_are_resolved_by_comparing_full_text(monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda content, bits: lit("00"))
    texts = [f"the same long beginning, then {suffix}" for suffix in "abab"]
    assert collect_sorted_rows(
        find_exact_copies(make_numbered_corpus(*texts)), "doc_id", "keep_id"
    ) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_normalizer_is_applied_before_comparison():
    result = find_exact_copies(
        make_numbered_corpus("Été  x", "\nété X ", "étéx"),
        normalise=fold_case_and_space,
    )
    assert collect_sorted_rows(result, *DECISION_COLUMNS) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 1, True),
    ]


@pytest.mark.parametrize(
    "keep, kept_ids", [("smallest", [1, 3, None]), ("largest", [2, 4, None])]
)
def test_keeps_one_full_row_per_text_and_prefers_non_null_ids(keep, kept_ids):
    rows = [
        (None, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "b"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(make_corpus(rows))
    deduplicated = drop_exact_duplicates(docs, keep)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in kept_ids
    ]

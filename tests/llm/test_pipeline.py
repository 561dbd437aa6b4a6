"""End-to-end pipeline tests and contract tests shared by all operators."""

import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from storetide.llm import (
    exact_dedup,
    licenses,
    mixing,
    packing,
    paragraph_dedup,
    quality_rules,
    repeat_dedup,
    simhash,
)
from storetide.llm.corpus import LABELS, read_documents, resolve_tokenizer_path
from storetide.llm.quality_classifier import score_quality, train_classifier
from storetide.llm.run_index import RunIndex
from storetide.llm.token_counts import count_tokens
from storetide.sources.scratch import get_scratch_root
from tests.builders import make_df
from tests.llm.corpora import (
    replace_words,
    make_numbered_corpus,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

REPORTS = {
    "mixing": lambda docs_df: mixing.build_fair_queue(
        docs_df, mixing.assign_round_robin_weights(docs_df), max_epochs=1
    ),
    "classifier": lambda docs_df: score_quality(
        docs_df, train_classifier(docs_df, make_df(LABELS, [(0, 1), (2, 0)]))
    ),
    "packing": lambda docs_df: packing.build_packing_manifest(
        docs_df, resolve_tokenizer_path(packing.TOKENIZER)
    ),
    "rules": lambda docs_df: quality_rules.evaluate_quality(
        docs_df, quality_rules.fit_rules(docs_df)
    ),
    "exact": exact_dedup.find_exact_copies,
    "licenses": licenses.scan_licenses,
    "simhash": simhash.find_near_copies,
    "passages": paragraph_dedup.remove_repeated_passages,
    "tokens": lambda docs_df: count_tokens(docs_df, {"a": -1.0}),
    "repeats": repeat_dedup.remove_repeats,
}


@pytest.mark.parametrize("name", REPORTS)
def test_returns_one_row_per_document_with_conflicting_columns_int_ids_and_invalid_utf8(
    name,
):
    invalid_text = concat("text", lit(b" mit license \xff\xc3").cast("string"))
    docs_df = make_numbered_corpus(prose(1), prose(1), "", None).withColumns(
        {"text": invalid_text, "doc_id": col("doc_id").cast("int")}
    )
    assert sorted(
        row.doc_id for row in REPORTS[name](with_conflicting_columns(docs_df)).collect()
    ) == [0, 1, 2, 3]


def test_packed_output_reflects_all_stages(spark, tmp_path):
    long_text = prose(1, 1000)
    rows = [
        (1, "too short"),
        (2, prose(2)),
        (3, prose(2)),
        (4, long_text),
        (5, replace_words(long_text, 0).upper()),
    ]
    rows = [(*row, "en", "a") for row in rows] + [
        (n, prose(n), "en", "b") for n in range(10, 60)
    ]
    initial_scratch_entries = set(os.listdir(get_scratch_root(spark)))
    first_chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).filter(
        "start = 0"
    )
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(first_chunks_df, "doc_id")
    )

    # Source a has 1,120 of the 7,120 remaining words and is sampled for three epochs; 31 documents from b fill the rest.
    assert {doc_id: count for doc_id, count in doc_counts.items() if doc_id < 10} == {
        3: 3,
        4: 3,
    }
    assert [count for doc_id, count in doc_counts.items() if doc_id >= 10] == [1] * 31
    assert len(set(os.listdir(get_scratch_root(spark))) - initial_scratch_entries) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_row_values_on_edge_case_input(
    spark, odd_corpus, name, stage
):
    docs_df = with_conflicting_columns(read_documents(spark, odd_corpus))
    result_df = stage(spark, docs_df, odd_corpus)
    input_rows = docs_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert {row in input_rows for row in result_df.collect()} == {True}


def test_pipeline_handles_empty_input(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        packed_df.columns
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )
    assert packed_df.isEmpty()


def test_executor_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['storetide'] = None; pickle.load(sys.stdin.buffer)([b'aa'])"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(RunIndex),
        cwd=tmp_path,
        check=True,
    )

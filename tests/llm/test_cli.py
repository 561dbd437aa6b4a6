"""Tests for the corpus CLI jobs, including resuming an interrupted prepare pipeline."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from storetide.llm import cli, jobs, packing
from storetide.llm.corpus import read_documents, read_labels, resolve_tokenizer_path
from storetide.llm.quality_classifier import score_quality, train_classifier
from storetide.sources.scratch import get_scratch_root
from tests.llm.corpora import prose, write_corpus
from tests.support import get_file_mtimes, collect_sorted_rows

END_ID = 49407
TEXTS = {
    1: "too short",
    2: prose(2),
    3: prose(2),
    4: prose(2).upper(),
    5: f"{prose(5, 118)} MIT License",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [
        (doc_id, text, "en", "books" if doc_id == 5 else "web")
        for doc_id, text in TEXTS.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, [(1, 0), (2, 1), (4, 0), (5, 1)]
    )


@pytest.fixture
def run(spark, corpus, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on the corpus and returns its output directory."""

    def run_command(command, *options):
        cli.main(
            [
                command,
                f"{corpus}/documents.parquet",
                *map(str, (tmp_path / command, *options)),
            ]
        )
        return str(tmp_path / command)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return run_command


def make_prepare_args(*weights):
    packing_args = (
        "--tokenizer",
        resolve_tokenizer_path(packing.TOKENIZER),
        "--end-id",
        END_ID,
        "--capacity",
        1024,
    )
    return "prepare", *packing_args, "--budget-share", 1.5, "--weights", *weights


@pytest.mark.parametrize("command", ["prepare", *cli.JOBS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"storetide.llm {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, condition, doc_ids",
    [
        ("filter-quality", "true", [2, 3, 4, 5]),
        ("scan-licenses", "array_contains(detections.label, 'mit')", [5]),
        ("drop-exact-copies --loose", "true", [1, 2, 5]),
        ("cut-passages", "text = ''", [3, 4]),
        ("cut-repeats --min-bytes 100", "length(kept) = 0", [2, 3]),
        ("mix --weights books=1 --max-epochs 2", "true", [5, 5]),
    ],
)
def test_job_writes_output_and_cleans_up_scratch_tables(
    spark, run, arguments, condition, doc_ids
):
    scratch_before = os.listdir(get_scratch_root(spark))
    result = spark.read.parquet(run(*arguments.split()))
    assert collect_sorted_rows(result.filter(condition), "doc_id") == list(zip(doc_ids))
    assert os.listdir(get_scratch_root(spark)) == scratch_before


def test_count_tokens_uses_given_vocabulary(spark, run):
    counts = spark.read.parquet(
        run(
            "count-tokens",
            "--vocabulary",
            resolve_tokenizer_path("piece_bpe_32k.model"),
        )
    )
    assert collect_sorted_rows(counts, "doc_id", "n_tokens")[0] == (1, 2)


def test_saved_classifier_scores_match_in_memory_model(spark, run, corpus):
    docs = read_documents(spark, corpus)
    model_path = run("train-classifier", "--labels", f"{corpus}/labels.parquet")
    expected = collect_sorted_rows(
        score_quality(docs, train_classifier(docs, read_labels(spark, corpus)))
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(run("score-quality", "--model", model_path))
        )
        == expected
    )


@pytest.mark.parametrize(
    "arguments",
    [("mix", "--weights", "web=1", "boks=2"), make_prepare_args("web=1", "boks=2")],
)
def test_rejects_unknown_source_before_writing_output(run, tmp_path, arguments):
    with pytest.raises(ValueError, match="no source named boks"):
        run(*arguments)
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize("arguments", [("filter-quality",), make_prepare_args("web=1")])
def test_does_not_overwrite_directory_with_unrelated_files(run, tmp_path, arguments):
    (tmp_path / arguments[0]).mkdir()
    (tmp_path / arguments[0] / "notes.txt").write_text("mine")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run(*arguments)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_prepare_resumes_after_interruption_and_rejects_changed_settings(
    spark, run, tmp_path, monkeypatch
):
    arguments = make_prepare_args("web=1", "books=2")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            jobs,
            "mix",
            lambda docs, **_: docs.filter("assert_true(doc_id < 0, 'stopped') IS NULL"),
        )
        run(*arguments)
    completed_mtimes = get_file_mtimes(tmp_path)
    assert (tmp_path / "prepare" / "dissimilar").exists() and not (
        tmp_path / "prepare" / "mixed"
    ).exists()

    sequences = spark.read.parquet(f"{run(*arguments)}/sequences").collect()
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    encode = Tokenizer.from_file(resolve_tokenizer_path(packing.TOKENIZER)).encode
    chunk_counts = Counter(
        tuple(chunk.tolist())
        for sequence in sequences
        for chunk in np.split(
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens],
            sequence.offsets[1:],
        )
    )
    assert chunk_counts == Counter(
        (*encode(TEXTS[doc_id], add_special_tokens=False).ids, END_ID)
        for doc_id in (2, 5, 5)
    )

    with pytest.raises(ValueError, match="choose another folder"):
        run(*make_prepare_args("web=1", "books=3"))

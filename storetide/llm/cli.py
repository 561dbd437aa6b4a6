"""Command-line interface for the corpus jobs. Subcommand options are derived from each function's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from storetide.llm import jobs
from storetide.llm.preparation import prepare
from storetide.session import build_session
from storetide.sources.folders import exists
from storetide.sources.scratch import own_scratch

JOBS = {
    "filter-quality": jobs.filter_quality,
    "train-classifier": jobs.train_classifier,
    "score-quality": jobs.score_quality,
    "scan-licenses": jobs.scan_licenses,
    "drop-exact-copies": jobs.drop_exact_copies,
    "drop-near-copies": jobs.drop_near_copies,
    "cut-passages": jobs.cut_passages,
    "cut-repeats": jobs.cut_repeats,
    "count-tokens": jobs.count_tokens,
    "mix": jobs.mix,
    "pack": jobs.pack,
}


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


# Options whose values are Parquet paths, loaded and passed to the job as DataFrames.
_TABLES = ("labels", "model")

_OPTIONS = {
    "labels": {
        "help": "Parquet files with a doc_id and a quality of 1 for good or 0 for bad"
    },
    "model": {"help": "the output of train-classifier"},
    "fixed_bands": {
        "action": "store_true",
        "help": "use the wide bands of any prose, not those of this corpus",
    },
    "max_examples": {"type": int, "help": "the most labelled documents to learn from"},
    "loose": {
        "action": "store_true",
        "help": "ignore case, and the amount and kind of white space",
    },
    "shingle_words": {"type": int, "help": "words per shingle"},
    "radius": {
        "type": int,
        "help": "the most bits in which linked fingerprints differ",
    },
    "similarity": {
        "type": float,
        "help": "the least Jaccard similarity of linked paragraphs",
    },
    "min_bytes": {
        "type": int,
        "help": "the length from which a repeated string is cut",
    },
    "vocabulary": {"help": "a local SentencePiece model file"},
    "weights": {
        "type": source_weight,
        "nargs": "+",
        "metavar": "SOURCE=WEIGHT",
        "help": "other sources are left out",
    },
    "budget_share": {
        "type": float,
        "help": "the words of the mix, as a multiple of those that go into it",
    },
    "max_epochs": {"type": int, "help": "the most times that a document is taken"},
    "seed": {
        "type": int,
        "help": "decides the order in which a source's documents are taken",
    },
    "tokenizer": {"help": "a local JSON file of the tokenizers library"},
    "end_id": {"type": int, "help": "the token id that ends a document"},
    "capacity": {"type": int, "help": "tokens per sequence"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="storetide.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {"prepare": prepare, **JOBS}.items():
        description = inspect.getdoc(function).replace("``", "'")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(
            action=(
                _run_preparation if function is prepare else partial(_run_job, function)
            )
        )
        _add_parameters(command, function)
    arguments = vars(parser.parse_args(argv))
    arguments.pop("action")(**arguments)


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    command.add_argument(
        "corpus_path",
        help="Parquet files with a doc_id and a text, and for mixing a source",
    )
    command.add_argument("output_dir", help="a new folder for the result")
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ("spark", "docs", "corpus_path", "output_dir"):
            continue
        required = parameter.default is parameter.empty
        option = command.add_argument(
            f"--{name.replace('_', '-')}", required=required, **_OPTIONS[name]
        )
        if not required:
            option.default = parameter.default
            option.help += " (default: %(default)s)"


def _run_preparation(**arguments) -> None:
    for step, row_count in prepare(build_session(), **arguments).items():
        print(f"{step:12}{row_count:>18,} rows")


def _run_job(job: Callable, corpus_path: str, output_dir: str, **options) -> None:
    spark = build_session()
    # Fail fast: most jobs do their expensive work before the write would detect an existing output path.
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    docs = spark.read.parquet(corpus_path)
    if "weights" in options:
        jobs.check_sources(docs, options["weights"])
    tables = {
        name: spark.read.parquet(options[name]) for name in options.keys() & _TABLES
    }
    with own_scratch(spark):
        job(docs, **options | tables).write.parquet(output_dir)

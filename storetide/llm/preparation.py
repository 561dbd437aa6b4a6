"""Resumable pipeline that turns a raw corpus into packed training sequences."""

import json
import uuid
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storetide.llm import jobs
from storetide.llm.packing import SEQUENCE_TOKENS
from storetide.sources.folders import (
    iter_child_names,
    exists,
    qualify_path,
    has_success_marker,
    move,
)
from storetide.sources.scratch import own_scratch
from storetide.sources.tables import write_table


def prepare(
    spark: SparkSession,
    corpus_path: str,
    output_dir: str,
    weights: jobs.Weights,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    budget_share: float = 1.0,
) -> dict[str, int]:
    """Filter, deduplicate, mix and pack a corpus, and return the output row count of each step.

    The steps write ``prose``, ``distinct``, ``dissimilar``, ``mixed`` and ``sequences`` under ``output_dir``. Reruns
    reuse completed tables and compute only the missing ones. The directory is tied to one corpus path, tokenizer and
    set of options; runs with different settings are rejected. Existing output is never deleted.
    """
    docs = spark.read.parquet(corpus_path)
    jobs.check_sources(docs, weights)
    settings = {
        "corpus": qualify_path(spark, corpus_path),
        "weights": sorted((source, float(weight)) for source, weight in weights),
        "tokenizer_sha256": sha256(Path(tokenizer).read_bytes()).hexdigest(),
        "end_id": end_id,
        "capacity": capacity,
        "budget_share": float(budget_share),
    }
    _init_or_validate_output_dir(spark, output_dir, json.dumps(settings))
    steps = {
        "prose": jobs.filter_quality,
        "distinct": jobs.drop_exact_copies,
        "dissimilar": jobs.drop_near_copies,
        "mixed": partial(jobs.mix, weights=weights, budget_share=budget_share),
        "sequences": partial(
            jobs.pack, tokenizer=tokenizer, end_id=end_id, capacity=capacity
        ),
    }
    row_counts = {}
    for name, step in steps.items():
        docs = _get_or_create_table(spark, output_dir, name, partial(step, docs))
        row_counts[name] = docs.count()
    return row_counts


def _init_or_validate_output_dir(
    spark: SparkSession, output_dir: str, settings_json: str
) -> None:
    """Save the settings in a new output directory, or validate them against those saved in an existing one."""
    if not exists(spark, f"{output_dir}/settings") and any(
        iter_child_names(spark, output_dir, "[!_]*")
    ):
        raise FileExistsError(
            f"{output_dir} holds something other than a prepared corpus"
        )
    settings_table = spark.range(1, numPartitions=1).select(
        lit(settings_json).alias("settings")
    )
    if (
        saved_settings := _get_or_create_table(
            spark, output_dir, "settings", lambda: settings_table
        )
        .first()
        .settings
    ) != settings_json:
        raise ValueError(
            f"{output_dir} holds a run with {saved_settings}, not {settings_json}; choose another folder"
        )


def _get_or_create_table(
    spark: SparkSession, output_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name``, creating it if missing. Writes are staged and renamed so an interruption cannot block a rerun."""
    path = f"{output_dir}/{name}"
    if not exists(spark, path):
        staging_path = f"{output_dir}/_attempts/{name}-{uuid.uuid4().hex}"
        with own_scratch(spark):
            write_table(compute(), staging_path)
        move(spark, staging_path, path)
    if not has_success_marker(spark, path):
        raise FileExistsError(f"{path} is there, but is no finished table")
    return spark.read.parquet(path)

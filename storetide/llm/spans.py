"""Helpers for joining byte ranges to their source texts, merging them and removing them.

Ranges are half-open: ``start`` is inclusive and ``end`` is exclusive. The distinct ranges of a text are collected into
a single row, and their count is bounded by the length of that text.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    first,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from storetide.llm.corpus import row_key, utf8
from storetide.operators.joins import join_skew_aware

_SPAN_REMOVAL_SCHEMA = "kept binary, spans array<struct<start bigint, end bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``text`` as bytes, with a join ``key`` shared only by rows with the same id and text."""
    return docs.select("doc_id", "text").select(
        row_key().alias("key"), utf8().alias("text")
    )


def join_texts_with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per ``key`` in ``ranges``, with its ``text``, row count (``copies``) and sorted ``ranges``."""
    distinct_texts = texts.groupBy("key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    return distinct_texts.join(_collect_ranges_by_key(ranges), "key")


def remove_spans(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove ``ranges`` from each text, returning ``doc_id``, ``n_bytes``, ``kept`` bytes and merged removed ``spans``."""
    joined = join_skew_aware(
        texts,
        _collect_ranges_by_key(ranges.select("key", "start", "end")),
        "key",
        "left",
    )
    has_ranges = col("ranges").isNotNull()
    removal_result = arrow_udf(_remove_spans_batch, _SPAN_REMOVAL_SCHEMA)(
        when(has_ranges, col("text")).otherwise(lit(b"")), "ranges"
    )
    return joined.withColumn("cut", removal_result).select(
        "key.doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        when(has_ranges, col("cut.kept")).otherwise(col("text")).alias("kept"),
        "cut.spans",
    )


def merge_ranges(ranges: Iterable[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for span in ranges:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _collect_ranges_by_key(ranges: DataFrame) -> DataFrame:
    range_struct = struct(*(name for name in ranges.columns if name != "key"))
    return ranges.groupBy("key").agg(
        sort_array(collect_set(range_struct)).alias("ranges")
    )


def _remove_spans_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    for text, text_ranges in zip(texts, ranges):
        content, spans = text.as_py(), merge_ranges(text_ranges.as_py() or ())
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        cleaned_texts.append(
            b"".join(
                content[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        removed_spans.append(spans)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), pa.array(removed_spans, _SPANS_TYPE)],
        ["kept", "spans"],
    )

"""Compression-based text quality classifier using Zstandard dictionaries.

One dictionary is trained on high-quality examples and one on low-quality examples. A text's margin is the number of
bytes saved by the good dictionary relative to the bad one, normalized by text length. Texts are compressed in short
chunks because, later in a long text, the compressor would reference the text itself instead of the dictionary.

Platt scaling converts the margin to a probability. A dictionary's own training texts compress unusually well, so
calibration is cross-validated: each fold calibrates dictionaries trained on the others, and the log-odds are averaged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from storetide.llm.batches import map_text_batches
from storetide.llm.corpus import read_documents, read_labels, utf8
from storetide.llm.working_tables import passing_tables

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1024
_EXCERPT_BYTES = 2048

# Added to each text's length when normalizing, which shrinks the margins of short texts toward zero.
_SHRINKAGE_BYTES = 128

# Dictionaries trained on the (good, bad) examples.
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained model holding a dictionary pair and logistic calibration coefficients for each fold."""

    dictionaries: tuple[DictionaryPair, ...]
    curves: tuple[tuple[float, ...], ...]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text, given as bytes, is high quality."""
        raw_texts = texts.to_pylist()
        lengths = np.array([len(text) for text in raw_texts])
        log_odds = [
            _build_calibration_features(_compute_margins(pair, raw_texts), lengths)
            @ coefs
            for pair, coefs in zip(self.dictionaries, self.curves)
        ]
        return pa.array(_logistic(np.mean(log_odds, axis=0)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the classifier to a DataFrame with one row per fold."""
        rows = [
            (fold, *pair, coefs)
            for fold, (pair, coefs) in enumerate(zip(self.dictionaries, self.curves))
        ]
        return spark.createDataFrame(
            rows, "fold int, good binary, bad binary, curve array<double>"
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "CompressionClassifier":
        """Load a classifier from a DataFrame produced by ``as_table``."""
        rows = sorted(model_df.select("fold", "good", "bad", "curve").collect())
        if not rows:
            raise ValueError("the table holds no classifier")
        dictionaries = tuple((bytes(row.good), bytes(row.bad)) for row in rows)
        return cls(dictionaries, tuple(tuple(row.curve) for row in rows))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dictionary_bytes: int = 2**16,
    n_folds: int = 2,
) -> CompressionClassifier:
    """Train a classifier on the documents that ``labels`` (``doc_id``, ``quality``) marks as 1 (good) or 0 (bad).

    Up to ``max_examples`` documents are sampled by id hash. A 2 KB excerpt at a pseudorandom offset in each is
    collected to train the dictionaries; calibration uses the margins of the full texts. Other label values, null ids
    and ids with conflicting labels are ignored. If an id has several texts, the first in byte order is used. With only
    one class, all scores are biased toward it; with no labels, every score is 0.5.
    """
    if n_folds < 2:
        raise ValueError(f"need at least two folds, got {n_folds}")
    with passing_tables(docs.sparkSession, "classifier") as materialize:
        examples = materialize(
            _sample_training_examples(docs, labels, max_examples, n_folds), "examples"
        )
        excerpt_start = (
            pmod(
                xxhash64("doc_id"),
                greatest(length("text") - _EXCERPT_BYTES, lit(0)) + 1,
            )
            + 1
        )
        excerpt = col("text").substr(excerpt_start.cast("int"), lit(_EXCERPT_BYTES))
        excerpts = (
            examples.withColumn("text", excerpt).toArrow().sort_by("doc_id").to_pylist()
        )

        def train_for_fold(quality: int, held_out_fold: int) -> bytes:
            samples = [
                row["text"]
                for row in excerpts
                if row["quality"] == quality and row["fold"] != held_out_fold
            ]
            return _train_dictionary(samples, dictionary_bytes)

        dictionaries = tuple(
            (train_for_fold(1, fold), train_for_fold(0, fold))
            for fold in range(n_folds)
        )
        margins = map_text_batches(
            partial(_compute_margins_by_pair, dictionaries),
            col("text"),
            "array<double>",
        ).alias("margins")
        calibration_data = examples.select(
            "doc_id", "fold", "quality", length("text").alias("length"), margins
        )
        calibration_data = sorted(calibration_data.collect())
    fold_coefs = (
        _fit_platt_scaling(
            [
                (row.margins[fold], row.length, row.quality)
                for row in calibration_data
                if row.fold == fold
            ]
        )
        for fold in range(n_folds)
    )
    return CompressionClassifier(dictionaries, tuple(fold_coefs))


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each document, based only on its text. Empty and null texts have margin 0.

    Rows are scored independently, including duplicates and rows with a null id. Long texts are not truncated, other
    columns are ignored regardless of name, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        map_text_batches(classifier.probabilities, utf8(), "double").alias("score"),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, n_folds: int
) -> DataFrame:
    """Sample labeled documents, assigning ``fold`` by text hash so that duplicates land in the same fold."""
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .filter("quality = best")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", utf8().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("text"), n_folds))
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``. Use the raw samples if they already fit or are too few to train on."""
    content = b"".join(samples)
    if len(content) <= max_bytes:
        return content
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return content[-max_bytes:]


def _compute_margins(pair: DictionaryPair, texts: list[bytes]) -> np.ndarray:
    """Return the bytes saved by the good dictionary over the bad one, as a percentage of each text's smoothed length."""
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in pair
    )

    def count_saved_bytes(text: bytes) -> int:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(
            len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
        )

    return np.array(
        [
            100 * count_saved_bytes(text) / (len(text) + _SHRINKAGE_BYTES)
            for text in texts
        ]
    )


def _compute_margins_by_pair(
    dictionaries: Sequence[DictionaryPair], texts: pa.Array
) -> pa.Array:
    return pa.array(
        np.transpose(
            [_compute_margins(pair, texts.to_pylist()) for pair in dictionaries]
        ).tolist()
    )


def _build_calibration_features(margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build intercept, margin and shrinkage features. Shrinkage matters as a margin near 0 says little for short texts."""
    return np.column_stack(
        [
            np.ones(len(margins)),
            margins,
            _SHRINKAGE_BYTES / (lengths + _SHRINKAGE_BYTES),
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    examples: list[tuple[float, int, int]],
    l2_penalty: float = 0.05,
    n_iterations: int = 100,
) -> tuple[float, ...]:
    """Fit Platt scaling to (margin, length, label) by damped Newton steps. Soft targets keep the coefficients finite."""
    margins, lengths, labels = np.array(examples, float).reshape(-1, 3).T
    features = _build_calibration_features(margins, lengths)
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    coefs = np.zeros(features.shape[1])
    for _ in range(n_iterations):
        scores = _logistic(features @ coefs)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(coefs)
        )
        coefs += 0.5 * np.linalg.solve(
            hessian, features.T @ (targets - scores) - l2_penalty * coefs
        )
    return tuple(coefs.tolist())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score every document. ``predicted`` is 1 for scores of 0.7 or higher.

    A quarter of the ids (CRC-32 mod 4 equal to 2) are flagged ``held_out`` and excluded from training.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    classifier = train_classifier(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )

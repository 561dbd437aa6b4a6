"""Rule-based quality filter that rejects text whose compression ratio is outside the range expected for prose.

The Zstandard compression ratio of prose depends mostly on its length. Much lower ratios indicate filler or repetition;
much higher ones indicate encoded data or noise. Each document is checked both in full and in fixed-size chunks, which
catches bad sections that the overall ratio would hide. Two word-level rules take precedence. No text is shuffled.

General-purpose ratio bands are wide enough to admit menus and symbol spam. Prose within a single corpus varies much
less, so ``fit_rules`` raises the lower bounds to match that corpus's distribution at each length.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, try_divide

from storetide.llm.batches import map_text_batches, split_words, segment_sums
from storetide.llm.corpus import read_documents, utf8
from storetide.llm.hashing import doubling_steps

# (length in bytes, min ratio, max ratio), where ratio is compressed size over raw size. Tuned for Latin-script prose
# at the compression level below. Bounds between entries are interpolated on log length.
PROSE_BANDS = (
    (64, 0.55, 1.25),
    (256, 0.42, 0.92),
    (1_024, 0.33, 0.73),
    (4_096, 0.27, 0.64),
    (16_384, 0.23, 0.60),
    (262_144, 0.18, 0.56),
)

# Lengths up to 2 GB are bucketed into log-scale classes (four per doubling), each subdivided into finer steps.
_NUM_LENGTH_CLASSES = 124
_STEPS_PER_CLASS = 32
_STEPS_PER_DOUBLING = 128
_STEP_WEIGHT = 10**6

# A length class with this many distinct measurements has its lower-bound adjustment shrunk by half.
_SHRINKAGE_COUNT = 10

_COMPRESSION_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, ratio double, repetitive_share double, noise_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word statistics, the full-text compression ratio, and the fraction of bytes in out-of-band chunks.

    ``lifts`` holds the amount added to the full-text lower bound for each length class; see ``fit_rules``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    lifts: tuple[float, ...] = (0.0,) * _NUM_LENGTH_CLASSES

    def band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper ratio bounds for each length. Lengths below the first band accept any ratio."""
        knots, lower_bounds, upper_bounds = np.array(self.bands).T
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(knots)
        return np.interp(log_lengths, knots, lower_bounds, left=0), np.interp(
            log_lengths, knots, upper_bounds, left=np.inf
        )


def fit_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), fence: float = 2.0
) -> QualityRules:
    """Return ``rules`` tightened to reject texts that compress far better than others of similar length in ``docs``.

    For each length class, compute the quartiles of the in-band texts' margins above the lower bound. The bound is
    raised to Q1 - ``fence`` * IQR, with a smaller adjustment for sparse classes, and is never lowered.
    Length steps are weighted equally within a class, so exact or near duplicates cannot dominate the quartiles.

    Only a histogram is shuffled, and one row per class is collected. Empty and null texts are excluded, long texts are
    not truncated, other columns are ignored regardless of name, and empty input produces no adjustments.
    """
    if fence < 0:
        raise ValueError(f"fence must not be negative, got {fence}")
    margins = map_text_batches(
        partial(_compute_compression_margins, rules),
        utf8(),
        "step bigint, margin double",
    ).alias("measured")
    step_fraction = try_divide("texts", F.sum("texts").over(Window.partitionBy("step")))
    class_stats = (
        docs.select(margins)
        .groupBy("measured.step", "measured.margin")
        .agg(count("measured.margin").alias("texts"))
        .withColumn("weight", ceil(step_fraction * _STEP_WEIGHT))
        .groupBy(floor(col("step") / _STEPS_PER_CLASS))
        .agg(
            percentile("margin", [0.25, 0.75], col("weight")).alias("quartiles"),
            count("margin"),
        )
        .where(col("quartiles").isNotNull())
    )
    adjustments = [0.0] * _NUM_LENGTH_CLASSES
    for length_class, (q1, q3), n_measurements in class_stats.collect():
        adjustments[length_class] = (
            max(0.0, q1 - fence * (q3 - q1))
            * n_measurements
            / (n_measurements + _SHRINKAGE_COUNT)
        )
    return replace(rules, lifts=tuple(adjustments))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, a ``kept`` flag, and the first failed rule, if any, as ``reason``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any n-gram repeated within the text.
    ``base_failed`` flags too few words or too many repeated words. Values equal to a threshold pass. Empty and null
    texts have zero counts and a ``ratio`` of 1, and are rejected as too short.

    Rows are evaluated independently, including duplicates and rows with a null id. Long texts are not truncated, other
    columns are ignored regardless of name, and empty input returns an empty result.
    """
    return docs.select("doc_id", _quality_result_column(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``."""
    return docs.where(_quality_result_column(rules)["kept"])


def _quality_result_column(rules: QualityRules) -> Column:
    return map_text_batches(
        partial(_evaluate_batch, rules), utf8(), _QUALITY_RESULT_SCHEMA
    )


def _evaluate_batch(rules: QualityRules, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    raw_texts = texts.to_pylist()
    n_repeat_words = segment_sums(
        _repeated_ngram_mask(word_ids, offsets, rules.repeat_window), offsets
    )
    ratios, lower, upper = _compute_ratios_and_bounds(rules, raw_texts)
    repetitive_share, noise_share = _out_of_band_fractions(rules, raw_texts)
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratios
        < lower + np.take(rules.lifts, _length_steps(texts) // _STEPS_PER_CLASS),
        "incompressible": ratios > upper,
        "repetitive_chunks": repetitive_share > rules.max_chunk_share,
        "incompressible_chunks": noise_share > rules.max_chunk_share,
    }
    failure_matrix = np.array(list(failures.values()))
    passed = ~failure_matrix.any(axis=0)
    results = {
        "n_words": n_words,
        "word_chars": segment_sums(
            pc.utf8_length(words.dictionary).to_numpy()[word_ids], offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": passed,
        "reason": pa.array(list(failures)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passed)
        ),
        "ratio": ratios,
        "repetitive_share": repetitive_share,
        "noise_share": noise_share,
    }
    return pa.record_batch(results).to_struct_array()


def _compute_compression_margins(rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return each text's length ``step`` and its ratio's ``margin`` above the lower bound (null if not in a band)."""
    ratios, lower, upper = _compute_ratios_and_bounds(rules, texts.to_pylist())
    in_band = (lower <= ratios) & (ratios <= upper) & np.isfinite(upper)
    margins = pa.array(np.round(ratios - lower, 3), mask=~in_band)
    return pa.record_batch(
        {"step": _length_steps(texts), "margin": margins}
    ).to_struct_array()


def _length_steps(texts: pa.Array) -> np.ndarray:
    lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    return (np.log2(lengths) * _STEPS_PER_DOUBLING).astype(np.int64)


def _compute_ratios_and_bounds(
    rules: QualityRules, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's compression ratio and the lower and upper bounds for its length."""
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    ratios = np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )
    return ratios, *rules.band(np.array([len(text) for text in texts]))


def _out_of_band_fractions(
    rules: QualityRules, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's bytes in chunks below the lower ratio bound and above the upper one."""
    chunk_bytes = rules.chunk_bytes
    chunks = [
        text[start : start + chunk_bytes]
        for text in texts
        for start in range(0, len(text), chunk_bytes)
    ]
    lengths = np.array([len(text) for text in texts])
    text_indices = np.repeat(np.arange(len(texts)), -(-lengths // chunk_bytes))
    chunk_sizes = np.array([len(chunk) for chunk in chunks])
    ratios, lower, upper = _compute_ratios_and_bounds(rules, chunks)
    out_of_band = ratios < lower, ratios > upper
    below, above = (
        np.bincount(text_indices, chunk_sizes * mask, len(texts))
        / np.maximum(lengths, 1)
        for mask in out_of_band
    )
    return below, above


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag each word covered by an n-gram of ``ngram_size`` words that occurs more than once in the same text.

    N-grams share an id if and only if they are equal. Ids are assigned first to single words, separately per text, and
    then to pairs of shorter n-grams. A unique n-gram cannot be the prefix of a repeated one, so it is pruned.
    """
    n_words = len(word_ids)
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts, ngram_ids = _filter_repeated_keys(
        np.arange(n_words), (text_indices << 32) | word_ids
    )
    for step in doubling_steps(ngram_size):
        id_by_position = np.full(n_words + step, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + step]
        starts, ngram_ids = _filter_repeated_keys(
            starts[next_ids >= 0], ((ngram_ids << 32) | next_ids)[next_ids >= 0]
        )
    is_repeated = np.zeros(n_words, bool)
    for shift in range(ngram_size):
        is_repeated[starts + shift] = True
    return is_repeated


def _filter_repeated_keys(
    starts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions whose key is duplicated, along with a compact integer id for each key."""
    key_ids = pd.factorize(keys)[0]
    is_repeated = np.bincount(key_ids)[key_ids] > 1
    return starts[is_repeated], key_ids[is_repeated]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail result under the word rules and corpus-fitted compression bands."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_rules(docs))

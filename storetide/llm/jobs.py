"""Job wrappers around the operators. Each turns a stored corpus into one table and takes CLI-friendly parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storetide.llm import (
    exact_dedup,
    licenses,
    mixing,
    packing,
    paragraph_dedup,
    quality_classifier,
    quality_rules,
    repeat_dedup,
    simhash,
    token_counts,
)
from storetide.llm.passages import MatchConfig

# (source name, weight) pairs for the sources to mix.
Weights = Sequence[tuple[str, float]]


def filter_quality(docs: DataFrame, fixed_bands: bool = False) -> DataFrame:
    """Filter out documents that are too short, repetitive or incompressible."""
    rules = (
        quality_rules.QualityRules() if fixed_bands else quality_rules.fit_rules(docs)
    )
    return quality_rules.drop_low_quality(docs, rules)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DataFrame:
    """Train a quality classifier on labelled documents and return it as a small table for scoring any corpus."""
    return quality_classifier.train_classifier(docs, labels, max_examples).as_table(
        docs.sparkSession
    )


def score_quality(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return quality_classifier.score_quality(
        docs, quality_classifier.CompressionClassifier.from_table(model)
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """List the licence statements in each document."""
    return licenses.scan_licenses(docs)


def drop_exact_copies(docs: DataFrame, loose: bool = False) -> DataFrame:
    """Drop exact duplicates, keeping the document with the smallest id in each group."""
    normalise = exact_dedup.fold_case_and_space if loose else exact_dedup.unchanged
    return exact_dedup.drop_exact_duplicates(docs, normalise=normalise)


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words, radius)


def cut_passages(
    docs: DataFrame, similarity: float = MatchConfig.similarity
) -> DataFrame:
    """Remove paragraphs and passages that also appear in an earlier document."""
    return paragraph_dedup.remove_repeated_passages(
        docs, MatchConfig(similarity=similarity)
    )


def cut_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove all occurrences of long byte sequences that appear more than once."""
    return repeat_dedup.remove_repeats(docs, min_bytes)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    return token_counts.count_tokens(docs, token_counts.load_piece_scores(vocabulary))


def mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample the listed sources to match their target weights."""
    weights_df = _weights_to_df(docs, weights)
    return mixing.mix_documents(
        docs, weights_df, budget_share=budget_share, max_epochs=max_epochs, seed=seed
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, padded with the end-of-document token."""
    chunks = packing.tokenize_and_chunk(docs, tokenizer, capacity, end_id)
    return packing.assemble_sequences(
        packing.pack_chunks(chunks, capacity), capacity, pad_id=end_id
    )


def check_sources(docs: DataFrame, weights: Weights) -> None:
    """Raise ``ValueError`` if a weighted source is not in ``docs``, since a typo would silently drop that source."""
    unknown_sources = _weights_to_df(docs, weights).join(
        docs.select("source").distinct(), "source", "left_anti"
    )
    if names := sorted(row.source for row in unknown_sources.collect()):
        raise ValueError(f"the corpus has no source named {', '.join(names)}")


def _weights_to_df(docs: DataFrame, weights: Weights) -> DataFrame:
    rows = [(source, float(weight)) for source, weight in weights]
    return docs.sparkSession.createDataFrame(rows, "source string, weight double")

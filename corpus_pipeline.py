"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return rows of ``docs`` unchanged, including any extra columns, and every stage accepts empty input. The cheapest
stage runs first to reduce the amount of text that later stages shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from storetide.llm import exact_dedup, mixing, packing, quality_rules, simhash
from storetide.llm.corpus import read_documents, resolve_tokenizer_path
from storetide.sources.scratch import new_scratch_path, own_scratch
from storetide.sources.tables import write_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or incompressible texts, including empty and null ones. Does not deduplicate."""
    return quality_rules.drop_low_quality(docs, quality_rules.fit_rules(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, treating null as empty. Keeps the row with the largest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash. Keeps the row with the smallest id (nulls last) in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with round-robin weights of 5, 2 and 1 (null source last).

    Each row is sampled at most three times. Texts with no words are dropped.
    """
    return mixing.mix_documents(docs, mixing.assign_round_robin_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 4096-token sequences. An empty text is one token."""
    return packing.build_packing_manifest(
        docs, resolve_tokenizer_path(packing.TOKENIZER)
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the packing manifest.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back for the next stage.
    The stage's temporary tables are removed as soon as the write completes.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with own_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs

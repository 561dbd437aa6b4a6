"""Corpus table schemas and readers, and row keys for joining narrow results back to their documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64

from storetide.sources.tables import get_table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

# The key type after a Parquet round trip. Any other type would add a cast to the join and shuffle the texts again.
_ROW_KEY_TYPE = "struct<unnamed boolean, doc_id bigint, content bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS).parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``data_dir``."""
    return spark.read.schema(LABELS).parquet(get_table_path(data_dir, "labels"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_key() -> Column:
    """Build a compact surrogate key that distinguishes rows even when ids are null or duplicated.

    Keys sort by id, nulls last, and are never null themselves, so joins do not need null-safe equality.
    """
    return struct(
        isnull("doc_id"), "doc_id", xxhash64("text", struct("*").cast("string"))
    ).cast(_ROW_KEY_TYPE)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per row of ``keys``, matching its ``key`` column against ``row_key``."""
    unique_docs = docs.select(
        row_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.join(keys.select("key"), "key").select("row.*")

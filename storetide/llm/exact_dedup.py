"""Sort-based exact deduplication.

Texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent, and each text is
compared in full with the previous one. A hash match alone never makes two texts duplicates.

Range boundaries are sent to every task, so they represent a text by its prefix and digest, regardless of its length.
They also include the id, so a very large duplicate group can span many partitions. The first and last texts of the
partitions are then compared, again in full, to merge such groups.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    max_by,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    unhex,
)
from pyspark.sql.types import StructType

from storetide.llm.corpus import read_documents, row_key, utf8
from storetide.llm.working_tables import materialize_result_table
from storetide.operators.joins import join_skew_aware

Normaliser = Callable[[Column], Column]

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_SPLITTER_BYTES = 16
_KEEP_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return ``text`` without normalisation, so only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Normalise ``text`` by collapsing whitespace, trimming and lowercasing."""
    return lower(trim(regexp_replace(text, r"(?U)\s+", " ")))


def find_exact_copies(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return each row's duplicate group (``keep_id``, ``group_size``), ``kept`` flag and text SHA-256.

    Exactly one row per group is kept: the one with the "smallest" or "largest" id, depending on ``keep``. Null ids
    sort last, and ties are broken by a row hash. Null and empty texts form one group.

    Long texts are not truncated, other columns are ignored regardless of name, and empty input gives an empty result.
    """
    payload = struct("key.doc_id", "digest")
    rows = _assign_duplicate_groups(
        docs.select("doc_id", "text"), payload, keep, normalise
    ).select("carried.*", "group", "kept")
    group_stats = rows.groupBy("group").agg(
        max_by("doc_id", "kept").alias("keep_id"), count("*").alias("group_size")
    )
    return join_skew_aware(
        rows, group_stats.filter("group_size > 1"), "group", "left"
    ).select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return the rows that ``find_exact_copies`` keeps. Full rows are sorted, making that the only large shuffle."""
    return (
        _assign_duplicate_groups(docs, col("row"), keep, normalise)
        .filter("kept")
        .select("carried.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, payload: Column, keep: str, normalise: Normaliser
) -> DataFrame:
    """Return each row's ``payload`` (as ``carried``), duplicate ``group`` id and ``kept`` flag."""
    if keep not in _KEEP_SORT_ORDERS:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_SORT_ORDERS)}, got {keep!r}"
        )
    content = utf8(normalise(col("row.text")))
    range_keys = [
        substring(content, 1, _SPLITTER_BYTES).alias("head"),
        unhex(sha2(content, 256)).alias("digest"),
    ]
    keep_order = [_KEEP_SORT_ORDERS[keep]("key.doc_id"), "key.content"]
    sorted_docs = (
        docs.select(
            struct("*").alias("row"),
            row_key().alias("key"),
            spark_partition_id().alias("origin"),
        )
        .select("*", *range_keys)
        .repartitionByRange("head", "digest", *keep_order, "origin")
        .sortWithinPartitions("head", "digest", content, *keep_order)
        .select(payload.alias("carried"), content.alias("content"))
    )
    run_schema = (
        StructType([sorted_docs.schema["carried"]])
        .add("run", "long")
        .add("leads", "boolean")
        .add("edge", "binary")
    )
    rows = materialize_result_table(
        sorted_docs.mapInArrow(_number_duplicate_runs, run_schema), "sorted-texts"
    )

    # Merge runs that span partitions. The broadcast is small: at most two rows per partition, without their texts.
    boundary_rows = rows.filter(col("edge").isNotNull()).select("edge", "run")
    boundary_groups = join_skew_aware(
        boundary_rows,
        boundary_rows.groupBy("edge").agg(F.min("run").alias("group")),
        "edge",
    )
    run_to_group = (
        boundary_groups.filter("run > group").select("run", "group").distinct()
    )
    return rows.join(broadcast(run_to_group), "run", "left").select(
        "carried",
        coalesce("group", "run").alias("group"),
        (col("leads") & col("group").isNull()).alias("kept"),
    )


def _number_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number the duplicate runs in a sorted partition. Its first and last rows retain their content as ``edge``."""
    last_run_id = TaskContext.get().partitionId() << 36
    last_content = None
    for batch, next_batch in pairwise(chain(batches, [None])):
        content = batch["content"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[content[0].as_py() != last_content], content_changed]
        )
        run_ids = last_run_id + np.cumsum(is_run_start)
        is_interior = np.ones(len(content), bool)
        is_interior[0] &= last_content is not None
        is_interior[-1] &= next_batch is not None
        boundary_content = content.take(
            pa.array(np.arange(len(content)), mask=is_interior)
        )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "run": run_ids,
                "leads": is_run_start,
                "edge": boundary_content,
            }
        )
        last_run_id = run_ids[-1]
        last_content = content[-1].as_py()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_copies(read_documents(spark, data_dir), keep="largest")

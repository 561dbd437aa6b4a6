"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its documents in seeded random order, repeated for several epochs. An entry's virtual finish
time is the source's cumulative word count through that entry, divided by the source's target. Sorting by finish time
interleaves the sources at their target rates, so the mix stays proportional when truncated at or before the budget.

The text is scanned once. All sorts are range-partitioned and exclude the text, which spreads a skewed source over many
tasks. No step assumes that the number of sources is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from storetide.llm.corpus import select_rows_by_key, read_documents, row_key
from storetide.llm.running_totals import with_running_totals
from storetide.llm.working_tables import materialize_result_table, passing_tables

WEIGHT_CYCLE = (5.0, 2.0, 1.0)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    numbered_sources = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], number=lit(1)
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered_sources.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def build_fair_queue(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a queue with one entry per input row and ``epoch``, for a budget of ``budget_share`` times the corpus's words.

    ``weights`` has ``source`` and ``weight`` columns. A source's ``target`` is its share of the budget, capped at
    ``max_epochs`` times its ``source_size``; any shortfall is redistributed to the other sources by weight. An entry is
    ``admitted`` if it ends within the budget, and ``position`` is its word offset in the mix. Documents are not split,
    so a source misses its target by about one document. ``place`` numbers the input rows and ``key`` joins back to them.

    Null is treated as a regular source. Sources without a positive weight get no budget, and a source listed twice uses
    the larger weight. Documents without words are never admitted. Duplicate rows are queued separately. Ties are broken
    by a hash of the id, so the queue does not depend on how the input is partitioned.

    Null ids are queued normally. Long texts are not truncated, other columns only distinguish rows, and empty input
    returns an empty queue.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            f"need max_epochs >= 1 and budget_share >= 0, got {max_epochs} and {budget_share}"
        )
    with passing_tables(docs.sparkSession, "mix") as materialize:
        word_count = (
            zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
            .cast("bigint")
            .alias("size")
        )
        sort_hash = xxhash64(lit(seed), "doc_id").alias("draw")
        doc_sizes = materialize(
            docs.select(row_key().alias("key"), "source", word_count, sort_hash),
            "sizes",
        )
        targets = materialize_result_table(
            _compute_source_targets(doc_sizes, weights, budget_share, max_epochs),
            "targets",
        )
        shuffled = with_running_totals(
            doc_sizes, ["source", "draw", "size", "key"], place=lit(1), end=col("size")
        )

    cumulative_words = (
        col("epoch") * col("source_size") + col("end") - col("source_start")
    )
    entries = (
        shuffled.join(
            targets.withColumnRenamed("source", "of"),
            col("source").eqNullSafe(col("of")),
        )
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn(
            "finish", when(col("size") > 0, try_divide(cumulative_words, "target"))
        )
        .select(
            "key",
            "place",
            "source",
            "size",
            "source_size",
            "target",
            "budget",
            "epoch",
            "finish",
        )
    )
    queue = with_running_totals(
        entries, [asc_nulls_last("finish"), "place", "epoch"], end=col("size")
    )
    return queue.select(
        "key.doc_id",
        *(name for name in entries.columns if name != "budget"),
        (col("end") - col("size")).alias("position"),
        (col("finish").isNotNull() & (col("end") <= col("budget"))).alias("admitted"),
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs`` as many times as ``build_fair_queue`` admits it with ``options``, in no particular order."""
    return select_rows_by_key(
        docs, build_fair_queue(docs, weights, **options).filter("admitted")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's word count, starting word offset and target, along with the total budget.

    Sources are exhausted in order of supply per unit weight. For each source, assuming all earlier ones are exhausted
    gives a rate of words per unit weight for the rest. At the highest of these rates, the targets sum to the budget.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(col("source").alias("of"))
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_offsets = with_running_totals(
        source_sizes, ["source"], source_end=col("source_size")
    )
    sources = source_offsets.join(
        positive_weights, col("source").eqNullSafe(col("of")), "left"
    )

    weight = zeroifnull("weight").cast("double")
    supply = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    reverse_exhaustion_order = [try_divide(supply, weight).desc(), "source"]
    ranked = with_running_totals(
        sources, reverse_exhaustion_order, open_weight=weight, open_supply=supply
    )
    budget = ranked.agg(F.sum("source_size") * float(budget_share)).scalar()
    exhausted_supply = ranked.agg(F.sum(supply)).scalar() - col("open_supply")
    rate = (
        ranked.select(
            try_divide(budget - exhausted_supply, "open_weight").alias("rate")
        )
        .agg(F.max("rate"))
        .scalar()
    )
    return ranked.select(
        "source",
        "source_size",
        (col("source_end") - col("source_size")).alias("source_start"),
        least(supply.cast("double"), rate * weight).alias("target"),
        budget.alias("budget"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution in words to a corpus-sized mix with round-robin source weights 5, 2, 1.

    ``size`` is the document's word count, and ``taken`` is the total across its ``copies`` in the mix (at most three).
    ``source_size`` and ``target`` are its source's available and target word counts.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    doc_columns = ["doc_id", "size", "source_size", "target"]
    return (
        build_fair_queue(docs, assign_round_robin_weights(docs))
        .groupBy("place", "source", *doc_columns)
        .agg(count_if("admitted").alias("copies"))
        .select(
            *doc_columns,
            (col("copies") * col("size")).alias("taken"),
            "source",
            "copies",
        )
    )

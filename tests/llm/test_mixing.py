"""Tests for mixing sources with weighted fair queueing."""

from collections import Counter
from itertools import accumulate, cycle

from pyspark.sql.functions import col, desc

from storetide.llm.mixing import build_fair_queue, mix_documents, source_mix
from storetide.llm.running_totals import with_running_totals
from tests.builders import make_df
from tests.llm.brute_force import allocate_source_budgets, split_words
from tests.llm.corpora import make_corpus, read_corpus_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_weights_df(*rows):
    return make_df("source string, weight double", rows)


def make_ten_word_documents(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_corpus(
        [(doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)]
    )


def test_targets_follow_weights_and_are_met_within_one_document(spark, any_corpus):
    corpus_rows = read_corpus_rows(any_corpus, "doc_id", "text", "source")
    rows = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in corpus_rows
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_source_budgets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), sizes.total()
    )

    mixed = source_mix(spark, any_corpus).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in rows
    ]
    assert_same_rows([row[:4] for row in mixed], expected)
    assert all(
        row.taken == row.copies * row.size and row.copies <= (3 if row.size else 0)
        for row in mixed
    )
    assert sum(row.taken for row in mixed) <= sizes.total()
    for source, target in targets.items():
        assert abs(
            sum(row.taken for row in mixed if row.source == source) - target
        ) <= max(row.size for row in mixed)


def test_every_queue_prefix_follows_weights_regardless_of_partitioning(
    unmerged_partitions,
):
    docs = make_ten_word_documents(a=100, b=100)
    weights = make_weights_df(("a", 3), ("b", 1))
    columns = "position", "source", "doc_id", "epoch"
    queue = collect_sorted_rows(
        build_fair_queue(docs, weights).filter("admitted"), *columns
    )
    assert [position for position, *_ in queue] == list(range(0, 2000, 10))
    running_a_counts = accumulate(source == "a" for _, source, *_ in queue)
    assert all(
        abs(a_count - 0.75 * prefix_length) <= 1
        for prefix_length, a_count in enumerate(running_a_counts, 1)
    )
    assert [epoch for _, source, _, epoch in queue if source == "a"] == [0] * 100 + [
        1
    ] * 50
    assert {doc_id for _, source, doc_id, _ in queue if source == "b"} != set(
        range(100, 150)
    )
    assert (
        collect_sorted_rows(
            build_fair_queue(docs.repartition(3), weights).filter("admitted"), *columns
        )
        == queue
    )


def test_unused_budget_is_redistributed_to_other_weighted_sources():
    docs = with_conflicting_columns(
        make_ten_word_documents(tiny=1, small=5, large=50, unlisted=2, zero=2)
    )
    noop_weights = ("small", 1), ("zero", 0), ("absent", 9), ("large", None)
    weights = make_weights_df(("tiny", 10), ("small", 5), ("large", 5), *noop_weights)
    mixed = mix_documents(docs, weights)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.source for row in mixed.collect()) == {
        "tiny": 3,
        "small": 15,
        "large": 42,
    }


def test_duplicate_rows_are_queued_separately_and_oversized_budget_uses_all_epochs():
    rows = [(None, "one two", "en", None)] * 2 + [
        (None, "one two", "de", None),
        (1, None, "en", None),
    ]
    mixed = mix_documents(
        make_corpus(rows), make_weights_df((None, 1)), budget_share=9, max_epochs=2
    )
    assert Counter(row.lang for row in mixed.collect()) == {"en": 4, "de": 2}


def test_running_totals_accumulate_across_range_partitions(spark, unmerged_partitions):
    totals = with_running_totals(spark.range(1000), [desc("id")], total=col("id"))
    assert collect_sorted_rows(totals) == sorted(
        zip(range(999, -1, -1), accumulate(range(999, -1, -1)))
    )

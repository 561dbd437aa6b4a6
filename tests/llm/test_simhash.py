"""Tests for SimHash fingerprints, tiled comparison and connected components in oversized buckets."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from storetide.llm.linking import find_bucketed_components
from storetide.llm.simhash import (
    drop_near_duplicates,
    find_near_copies,
    link_in_tiles,
    simhash_groups,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    prose,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def generate_nearby_fingerprints(seed, count):
    """Generate distinct signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted({fingerprint - 2**63 for fingerprint in fingerprints})


def within_hamming_distance(radius):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def test_groups_match_brute_force(spark, any_corpus):
    assert_same_rows(
        simhash_groups(spark, any_corpus).collect(),
        brute_force.group_by_simhash(read_corpus_rows(any_corpus)),
    )


@pytest.mark.parametrize("radius, tile", [(0, 16), (1, 1), (2, 7), (3, 128)])
def test_tile_pruning_preserves_components(radius, tile):
    fingerprints = generate_nearby_fingerprints(radius, 400)
    assert link_in_tiles(
        fingerprints, radius, tile
    ).tolist() == brute_force.find_components(
        fingerprints, within_hamming_distance(radius)
    )


@pytest.mark.parametrize("radius", [2, 4])
def test_small_overflowing_shards_preserve_components(radius):
    rows = [
        (n, replace_words(prose(n % 3, 150), n % 150, word=f"edit{n}"))
        for n in range(240)
    ]
    components_df = find_near_copies(make_corpus(rows), radius=radius, shard_size=4)
    expected = [
        (doc_id, component)
        for doc_id, _, component in brute_force.group_by_simhash(rows, radius)
    ]
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == expected
    assert 3 < len({component for _, component in expected}) < 200


def test_split_bucket_components_match_brute_force():
    fingerprints = generate_nearby_fingerprints(7, 300)
    members_df = make_df("node bigint", zip(fingerprints)).withColumns(
        {"bucket": lit(1), "item": col("node")}
    )
    labels = brute_force.find_components(fingerprints, within_hamming_distance(2))
    expected = [
        (fingerprint, fingerprints[label])
        for fingerprint, label in zip(fingerprints, labels)
        if labels.count(label) > 1
    ]
    assert (
        collect_sorted_rows(
            find_bucketed_components(members_df, partial(link_in_tiles, radius=2), 20),
            "node",
            "root",
        )
        == expected
    )


def test_keeps_one_complete_row_per_group():
    long_text = prose(1, 2000)
    rows = [
        (None, long_text),
        (5, long_text.upper()),
        (4, replace_words(long_text, 0)),
        (7, prose(2)),
        (7, prose(2)),
        (7, prose(3)),
    ]
    docs_df = with_conflicting_columns(make_corpus([*rows, (None, None), (None, " ")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(4,), (7,), (7,), (None,)]

"""Test sessionization of timestamps and intervals into visits."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from storetide.operators.sessions import (
    to_point_intervals,
    preaggregate_intervals,
    merge_intervals,
    sessionize,
    sessionize_until_next,
)
from storetide.rules import DAY
from tests.brute_force import group_by_key, merged, compute_expected_visits
from tests.builders import make_df, sightings
from tests.support import assert_same_rows, collect_sorted_rows

TIMES = {
    "a": [100, 200, 300, 900, 1000, 2000],
    "b": [500],
    "c": [100, 1000],
    "d": [100, 400, 500],
    "e": [100, 100],
}

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)
device_histories = st.lists(
    st.lists(st.integers(-20, 40), max_size=10), min_size=20, max_size=20
).map(lambda histories: {f"mac{n}": times for n, times in enumerate(histories)})


def test_sessionize_splits_only_when_inactivity_exceeds_gap():
    assert collect_sorted_rows(sessionize(sightings(**TIMES))) == [
        *[("a", 100, 300, 200), ("a", 900, 1000, 100), ("a", 2000, 2000, 0)],
        *[
            ("b", 500, 500, 0),
            ("c", 100, 100, 0),
            ("c", 1000, 1000, 0),
            ("d", 100, 500, 400),
            ("e", 100, 100, 0),
        ],
    ]


def test_legacy_visit_ends_at_first_sighting_after_gap():
    assert collect_sorted_rows(sessionize_until_next(sightings(**TIMES))) == [
        *[("a", 100, 900, 800), ("a", 900, 2000, 1100)],
        *[("c", 100, 1000, 900), ("d", 100, 500, 400), ("e", 100, 100, 0)],
    ]


@fast_settings
@given(device_histories, st.integers(0, 7))
def test_sessionize_matches_reference_implementation(times_by_mac, gap):
    assert_same_rows(
        sessionize(sightings(**times_by_mac), gap=gap).collect(),
        compute_expected_visits(times_by_mac, gap),
    )


@fast_settings
@given(device_histories, st.integers(0, 7))
def test_legacy_visits_are_contiguous_from_first_to_last_sighting(times_by_mac, gap):
    expected = []
    for mac, times in times_by_mac.items():
        starts = [
            visit[1]
            for visit in compute_expected_visits({mac: sorted(times)[:-1]}, gap)
        ]
        ends = [*starts[1:], max(times, default=None)]
        expected += [(mac, start, end, end - start) for start, end in zip(starts, ends)]
    assert_same_rows(
        sessionize_until_next(sightings(**times_by_mac), gap=gap).collect(), expected
    )


@pytest.mark.parametrize("gap", [0, 5])
def test_merges_nested_and_overlapping_intervals_and_sums_totals(gap):
    rng = random.Random(gap)
    starts = [(rng.randrange(30), rng.randrange(400)) for _ in range(600)]
    rows = [
        (key, start, start + rng.choice([0, 1, 6, 90]), 1, None)
        for key, start in starts
    ]
    intervals = make_df(
        "key int, in_time bigint, out_time bigint, n bigint, unknown bigint", rows
    )
    by_key = group_by_key((row[0], row[1:3]) for row in rows)
    expected = [
        (key, start, end, end - start, n, 0)
        for key in by_key
        for start, end, n in merged(by_key[key], gap)
    ]
    assert_same_rows(
        merge_intervals(intervals, ["key"], gap, ["n", "unknown"]).collect(), expected
    )


def test_hot_key_is_preaggregated_to_one_row_per_time_bucket(spark):
    skewed_sightings = spark.range(500_000).select(
        lit("flood").alias("mac"), (col("id") % DAY).alias("t")
    )
    assert (
        preaggregate_intervals(
            to_point_intervals(skewed_sightings), ["mac"], 300
        ).count()
        == 288
    )
    assert collect_sorted_rows(sessionize(skewed_sightings)) == [
        ("flood", 0, DAY - 1, DAY - 1)
    ]


def test_sessionize_rejects_negative_gap():
    with pytest.raises(ValueError, match="gap"):
        sessionize(sightings(a=[1]), gap=-1)

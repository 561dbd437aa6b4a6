"""Test time bucketing, gap filling, adjacent-row lookups and occupancy."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from storetide.functions.clock import floor_div
from storetide.operators.buckets import count_per_bucket, with_time_bucket
from storetide.operators.neighbours import with_overlapping_blocks, with_previous
from storetide.operators.presence import compute_occupancy_changes
from storetide.operators.series import fill_gaps
from storetide.rules import DAY
from tests.brute_force import group_by_key
from tests.builders import make_df, make_visit_record, sightings, make_input_df
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("closed, counts", [(False, [1, 2, 1]), (True, [2, 3, 1])])
def test_boundary_row_counts_twice_only_in_closed_buckets(closed, counts):
    buckets = count_per_bucket(
        sightings(a=[7, 67, 68, 127, None]), "t", 60, {"n": lit(True)}, closed
    )
    assert collect_sorted_rows(buckets) == list(zip([7, 67, 127], counts))


def test_time_bucket_rejects_zero_width():
    with pytest.raises(ValueError, match="width"):
        with_time_bucket(sightings(a=[1]), "t", 0, lit(0))


def test_fill_gaps_starts_at_first_period_of_each_key():
    series = make_df(
        "key string, week bigint, n bigint", [("a", 0, 5), ("a", 14, 6), ("b", 7, 1)]
    )
    expected = [("a", 0, 5), ("a", 7, 0), ("a", 14, 6), ("b", 7, 1)]
    assert collect_sorted_rows(fill_gaps(series, ["key"], "week", 7)) == expected
    assert collect_sorted_rows(
        fill_gaps(series, ["key"], "week", 7, through=lit(14))
    ) == [*expected, ("b", 14, 0)]


def test_overlapping_block_includes_look_back_and_look_ahead_rows():
    blocks = with_overlapping_blocks(
        sightings(a=range(40)), look_back=2, look_ahead=3, width=10
    ).filter("block = 1")
    assert collect_sorted_rows(blocks, "t", "owned") == [
        (t, 10 <= t < 20) for t in range(8, 23)
    ]


def test_finds_previous_row_across_empty_blocks():
    rng = random.Random(3)
    rows = sorted({(rng.randrange(6), int(rng.expovariate(0.01))) for _ in range(500)})
    actual = with_previous(
        make_df("key int, t bigint", rows), ["key"], ["t"], floor_div("t", 10)
    )
    expected = [
        (key, t, prev_t)
        for key, times in group_by_key(rows).items()
        for prev_t, t in pairwise([None, *times])
    ]
    assert_same_rows(actual.select("key", "t", "previous.t").collect(), expected)


def test_occupancy_counts_each_device_once_and_ends_each_day_at_zero():
    visits = [
        make_visit_record("a", DAY - 20, 30),
        make_visit_record("a", DAY - 15, 5),
        make_visit_record("b", DAY + 10, 5),
        make_visit_record("c", 50, 0),
    ]
    changes = compute_occupancy_changes(make_input_df("visit_records", visits))
    assert collect_sorted_rows(changes, "day", "time", "present") == [
        *[(0, DAY - 20, 1), (0, DAY, 0)],
        *[(1, DAY, 1), (1, DAY + 10, 1), (1, DAY + 15, 0)],
    ]


def test_occupancy_rejects_resolution_that_does_not_divide_a_day():
    with pytest.raises(ValueError, match="resolution"):
        compute_occupancy_changes(make_input_df("visit_records", []), 7)

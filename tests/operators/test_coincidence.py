"""Test recurring pair detection against a brute-force pairwise comparison of visits."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, when

from storetide.operators.coincidence import find_recurring_pairs
from storetide.rules import DAY
from tests.brute_force import group_by_key
from tests.builders import make_df
from tests.support import assert_same_rows, collect_sorted_rows

SHOP_VISIT_SCHEMA = "mac string, shop_id bigint, in_time bigint, out_time bigint"


def find_pairs_brute_force(visits, tolerance, min_days):
    days_by_pair = group_by_key(
        ((a[0], b[0]), min(a[2], b[2]) // DAY)
        for a, b in combinations(sorted(visits), 2)
        if a[0] != b[0]
        and a[1] == b[1]
        and max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= tolerance
    )
    return [
        (*pair, len(set(days)), len(days))
        for pair, days in days_by_pair.items()
        if len(set(days)) >= min_days
    ]


@pytest.mark.parametrize("crowd_size, min_days", [(1000, 3), (2, 3), (3, 1)])
def test_pairs_around_midnight_are_independent_of_crowd_size(crowd_size, min_days):
    rng = random.Random(8)
    macs = [f"mac{n}" for n in range(24)] + ["everywhere"] * 12
    times = [day * DAY + offset for day in range(6) for offset in range(-180, 181, 20)]
    starts = sorted(
        {(rng.choice(macs), rng.randrange(2), rng.choice(times)) for _ in range(500)}
    )
    visits = [
        (*start, start[2] + rng.choice([1, 60, 61, 120, 121, 400])) for start in starts
    ]
    expected = find_pairs_brute_force(visits, 60, min_days)
    assert len(expected) > 50
    assert_same_rows(
        find_recurring_pairs(
            make_df(SHOP_VISIT_SCHEMA, visits), 60, min_days, crowd_size
        ).collect(),
        expected,
    )


def test_large_group_below_min_days_avoids_pair_explosion(spark):
    """A naive self-join of this group would produce ten billion co-occurrences."""
    device = col("id") % 100_000
    day = floor(col("id") / 100_000)
    shop_id = when((day < 2) | (device < 2), 0).otherwise(device)
    visits = spark.range(300_000).select(
        device.cast("string"), shop_id, day * DAY + 1000, day * DAY + 2000
    )
    assert collect_sorted_rows(
        find_recurring_pairs(
            visits.toDF("mac", "shop_id", "in_time", "out_time"), 60, 3
        )
    ) == [("0", "1", 3, 3)]

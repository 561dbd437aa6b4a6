"""Compare sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from storetide.plans.estimates import sketches
from storetide.rules import DAY, HOUR
from tests.brute_force import group_by_key
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    make_visit_record,
    write_data_folder,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def crowded(odd_rows):
    """Extend the edge-case tables with enough devices that the sketches are no longer exact."""
    rng = random.Random(9)
    events = [
        (f"mac{rng.randrange(30_000)}", rng.randrange(3 * HOUR), rng.randrange(9) * DAY)
        for _ in range(40_000)
    ]
    log = [
        ("00000001", mac, str(MONDAY + t), "", "", to_naive_timestamp(0))
        for mac, t, _ in events
    ]
    records = [
        make_visit_record(mac, MONDAY + day + t, int(rng.expovariate(0.002)))
        for mac, t, day in events
    ]
    return odd_rows | {
        "probe_log": odd_rows["probe_log"] + log,
        "visit_records": odd_rows["visit_records"] + records,
    }


@pytest.fixture(scope="module")
def crowded_dir(crowded, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("crowded"), **crowded)


def assert_close(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_approx_hourly_footfall_per_city_is_within_tolerance(
    spark, crowded, crowded_dir
):
    city_by_shop = {shop[0]: shop[3] for shop in crowded["shops"]}
    city_by_probe = {
        probe[0]: city_by_shop.get(probe[1]) for probe in crowded["probes"]
    }
    macs_by_city_hour = group_by_key(
        ((city_by_probe[probe_id], int(time) // HOUR * HOUR), mac)
        for probe_id, mac, time, *_ in crowded["probe_log"]
        if city_by_probe.get(probe_id)
        and mac
        and time
        and time.isascii()
        and time.isdigit()
        and len(time) <= 10
    )
    rows = collect_sorted_rows(sketches.approx_hourly_footfall(spark, crowded_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(macs) for key, macs in macs_by_city_hour.items()
    }
    assert_close([(row[3], len(set(macs_by_city_hour[row[:2]]))) for row in rows])


def test_approx_customer_reach_is_within_tolerance(spark, crowded, crowded_dir):
    entries = group_by_key(
        (shop_id, (to_naive_timestamp(in_time).date(), mac))
        for mac, in_time, _, stay, shop_id, _ in crowded["visit_records"]
        if mac is not None and in_time and stay and stay > 0
    )
    rows = collect_sorted_rows(sketches.approx_customer_reach(spark, crowded_dir))
    assert [row[:2] for row in rows] == sorted(
        {(shop_id, date) for shop_id in entries for date, _ in entries[shop_id]}
    )
    assert_close(
        [
            (
                estimate,
                len(
                    {
                        mac
                        for date, mac in entries[shop_id]
                        if 0 <= (report_date - date).days < window_days
                    }
                ),
            )
            for shop_id, report_date, *estimates in rows
            for estimate, window_days in zip(estimates, (1, 7, 1000))
        ]
    )


def test_approx_stay_quantiles_are_within_rank_tolerance(spark, crowded, crowded_dir):
    stays_by_date = group_by_key(
        (to_naive_timestamp(row[1]).date(), row[3])
        for row in crowded["visit_records"]
        if row[1] and (row[3] or 0) > 0
    )
    rows = collect_sorted_rows(sketches.approx_stay_quantiles(spark, crowded_dir))
    assert {row[0]: row[1] for row in rows} == {
        date: len(values) for date, values in stays_by_date.items()
    }
    for date, count, *estimates in rows:
        sorted_stays = sorted(stays_by_date[date])
        tolerance = 0.005 * count + 1
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert estimate in sorted_stays
            assert (
                bisect_left(sorted_stays, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(sorted_stays, estimate) + tolerance
            )

"""Test position estimates (against an exhaustive grid search), routes and shop ranking."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.plans.movement import between_shops, heatmap, in_shop
from storetide.rules import DAY
from tests.brute_force import compute_exact_pagerank
from tests.builders import (
    to_naive_timestamp,
    make_df,
    make_visit_record,
    make_input_df,
    write_data_folder,
)
from tests.support import collect_sorted_rows

RANGED_SIGHTING_SCHEMA = "probe_id string, mac string, t bigint, range_m int"


def estimate_layout_positions(layouts):
    """Estimate one position per layout, treating each list of (x, y, radius) tuples as a separate shop."""
    circles = [
        (f"{shop}-{n}", shop, *circle)
        for shop, layout in enumerate(layouts)
        for n, circle in enumerate(layout)
    ]
    probes = make_input_df(
        "probes", [(probe_id, shop, None, x, y) for probe_id, shop, x, y, _ in circles]
    )
    ranged_sightings = make_df(
        RANGED_SIGHTING_SCHEMA, [(circle[0], "a", 0, circle[-1]) for circle in circles]
    )
    return (
        in_shop.estimate_positions(ranged_sightings, probes)
        .orderBy("shop_id")
        .collect()
    )


def compute_range_rmse(x, y, layout):
    return np.sqrt(
        np.mean(
            [(np.hypot(x - cx, y - cy) - radius) ** 2 for cx, cy, radius in layout],
            axis=0,
        )
    )


def test_position_rmse_is_no_worse_than_grid_search():
    rng = random.Random(12)
    layouts = [
        [
            (rng.uniform(0, 20), rng.uniform(0, 20), rng.randrange(20))
            for _ in range(rng.randrange(3, 7))
        ]
        for _ in range(150)
    ]
    layouts += [
        [(0, 0, 5), (4, 0, 3), (8, 0, 5)],
        [(2, 2, 4)] * 3,
        [(1, 1, 0)] * 3,
        [(0, 0, 0), (9, 0, 0), (0, 9, 0)],
    ]
    grid = np.meshgrid(*[np.arange(-20, 40, 0.2)] * 2)
    for row, layout in zip(estimate_layout_positions(layouts), layouts, strict=True):
        assert row.misfit_m == pytest.approx(
            compute_range_rmse(row.x_m, row.y_m, layout), abs=1e-6
        )
        assert row.misfit_m <= compute_range_rmse(*grid, layout).min() + 0.1


def test_exact_ranges_recover_position_near_and_far_from_origin():
    near, far = estimate_layout_positions(
        [
            [(x + offset, y, 5) for x, y in ((0, 0), (6, 0), (0, 8))]
            for offset in (0, 1e7)
        ]
    )
    assert (near.x_m, near.y_m, far.x_m - 1e7, far.y_m) == pytest.approx(
        (3, 4, 3, 4), abs=1e-3
    )


def test_position_requires_three_probes_with_valid_coordinates_and_uses_min_range_per_probe():
    coordinates = [
        (0.0, 0.0),
        (6.0, 0.0),
        (0.0, 8.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, float("-inf")),
    ]
    probes = make_input_df(
        "probes", [(str(n), 1, None, *point) for n, point in enumerate(coordinates)]
    )
    sightings = (
        [(str(n), "a", 0, 5) for n in range(6)]
        + [("0", "a", 0, 40)]
        + [(str(n), "a", 1, 5) for n in range(1, 7)]
    )
    (row,) = in_shop.estimate_positions(
        make_df(RANGED_SIGHTING_SCHEMA, sightings), probes
    ).collect()
    assert (row.t, row.n_probes, row.misfit_m) == (0, 3, pytest.approx(0, abs=1e-3))


def test_heatmap_includes_all_cells_and_counts_rejected_fixes_separately():
    probes = make_input_df(
        "probes",
        [
            (str(n), 1, None, x, y)
            for n, (x, y) in enumerate([(0.5, 0.5), (4.5, 0.5), (0.5, 2.5)])
        ],
    )
    fixes = [("a", 0.0, 0.0, 3.0), ("a", 1.9, 1.9, 0.0), ("b", 5.9, 2.0, 0.0)]
    fixes += [("b", 1.0, 1.0, 3.1), ("b", -0.1, 1.0, 0.0)]
    positions = make_df(
        "shop_id bigint, mac string, x_m double, y_m double, misfit_m double",
        [(1, *fix) for fix in fixes],
    )
    expected_cells = {
        (0, 0): (2, 1),
        (0, 1): (0, 0),
        (1, 0): (0, 0),
        (1, 1): (0, 0),
        (2, 0): (0, 0),
        (2, 1): (1, 1),
    }
    assert collect_sorted_rows(
        heatmap.build_heatmap(positions, probes, margin_m=1)
    ) == [(1, *cell, *counts, 1, 1) for cell, counts in expected_cells.items()]


def test_heatmap_counts_only_customers(spark, tmp_path):
    probes = [
        (str(n), 1, None, x, y)
        for n, (x, y) in enumerate([(0.0, 1.0), (6.0, 1.0), (0.0, 9.0)])
    ]
    log = [
        (probe[0], mac, "7", "70", "5", to_naive_timestamp(7))
        for probe in probes
        for mac in ("guest", "till", PLACEHOLDER_MAC)
    ]
    records = [make_visit_record("till", day * DAY, 20_000) for day in range(5)]
    data_dir = write_data_folder(
        tmp_path, probes=probes, probe_log=log, visit_records=records
    )
    cells = heatmap.floor_heatmap(spark, data_dir)
    assert cells.count() == 6 * 7
    assert collect_sorted_rows(cells.filter("fixes > 0")) == [(1, 1, 2, 1, 1, 0, 0)]


def test_trips_split_on_gaps_over_30_minutes_and_exclude_non_customers():
    shops = make_input_df("shops", [(1, "", 10), (2, "", 10), (3, "", None)])
    customer_visits = [
        make_visit_record("a", 0, 100),
        make_visit_record("a", 1900, 100, 2),
        make_visit_record("a", 3801, 400),
        make_visit_record("a", 3000, 60, 3),
    ]
    non_customer_visits = [
        make_visit_record("till", day * DAY, 20_000) for day in range(5)
    ]
    non_customer_visits += [
        make_visit_record("till", 50, 60, 2),
        make_visit_record(PLACEHOLDER_MAC, 0, 3 * DAY),
    ]
    customer_only_result = collect_sorted_rows(
        between_shops.compute_mall_trips(
            make_input_df("visit_records", customer_visits), shops
        )
    )
    combined_result = collect_sorted_rows(
        between_shops.compute_mall_trips(
            make_input_df("visit_records", customer_visits + non_customer_visits), shops
        )
    )
    assert customer_only_result == [
        (10, to_naive_timestamp(0).date(), 2, 1, 1.5, 1200, 0)
    ]
    assert combined_result[:2] == [
        (10, to_naive_timestamp(0).date(), 2, 1, 1.5, 1200, 3),
        (10, to_naive_timestamp(DAY).date(), 0, 0, None, None, 1),
    ]


def test_multi_day_route_is_not_split():
    zones = [random.Random(t).choice("abc") for t in range(1000)]
    rows = [(1, "a", n * 300, zone) for n, zone in enumerate(zones)]
    track = make_df("shop_id bigint, mac string, t bigint, zone_name string", rows)
    expected_route = ">".join(
        zone for prev_zone, zone in pairwise([None, *zones]) if zone != prev_zone
    )
    assert collect_sorted_rows(in_shop.build_visit_routes(track), "route") == [
        (expected_route,)
    ]


@pytest.mark.parametrize("run_length", [1, 3])
def test_customer_overlap_is_independent_of_shop_chunk_size(run_length):
    rng = random.Random(run_length)
    customers = {shop: {"everywhere", *rng.sample("abcdefgh", 3)} for shop in range(10)}
    records = make_input_df(
        "visit_records",
        [
            make_visit_record(mac, 0, 60, shop)
            for shop in customers
            for mac in customers[shop]
        ],
    )
    overlap = between_shops.compute_customer_overlap(
        records,
        make_input_df("shops", [(shop, "", 1) for shop in customers]),
        run_length,
    )
    expected = [
        (a, b, 4, len(customers[a] & customers[b]))
        for a, b in combinations(customers, 2)
    ]
    assert (
        collect_sorted_rows(overlap, "shop_a", "shop_b", "customers_b", "shared")
        == expected
    )


def test_shop_flow_rank_matches_exact_pagerank_on_edge_case_tables(
    spark, odd_rows, odd_dir
):
    valid_records = [
        row
        for row in odd_rows["visit_records"]
        if row[0] is not None and row[1] and (row[3] or 0) > 0
    ]
    entries = sorted(
        {
            (mac, in_time // DAY, in_time, shop_id)
            for mac, in_time, _, _, shop_id, _ in valid_records
        }
    )
    transitions = [
        (a[3], b[3], 1) for a, b in pairwise(entries) if a[:2] == b[:2] and a[3] != b[3]
    ]
    outgoing, incoming = (
        Counter(transition[endpoint] for transition in transitions)
        for endpoint in (0, 1)
    )
    scores = compute_exact_pagerank(
        sorted({entry[3] for entry in entries}), transitions
    )
    expected = [
        (shop, incoming[shop], outgoing[shop], pytest.approx(score, abs=1e-9))
        for shop, score in scores.items()
    ]
    assert collect_sorted_rows(between_shops.shop_flow_rank(spark, odd_dir)) == expected

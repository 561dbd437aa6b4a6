"""Test shop metrics against hand-computed results."""

from storetide.rules import DAY, HOUR
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    date_for_day,
    make_log_row,
    make_visit_record,
    make_visit_on_day,
)


def make_daily_entries(counts_by_day, shop_id=1):
    return [
        make_visit_on_day(day, f"mac{n}", shop_id=shop_id)
        for day, count in counts_by_day.items()
        for n in range(count)
    ]


def test_funnel_stage_thresholds_are_0_180_and_1200_seconds(answer):
    times_by_mac = {
        "once": [0, 0, 301],
        "brief": [0, 180],
        "stays": [0, 181],
        "deep": range(0, 1201, 300),
        "": [0, 9],
    }
    log = [
        make_log_row(mac, MONDAY + t) for mac in times_by_mac for t in times_by_mac[mac]
    ] + [make_log_row("lost", MONDAY, "p2")]
    assert answer("shop_funnel", probe_log=log, probes=[("p1", 1), ("p2",)]) == [
        (1, date_for_day(0), 4, 3, 2, 1, 0.75, 0.25)
    ]


def test_stay_quantiles_are_not_interpolated(answer):
    visits = [
        make_visit_record(str(stay), 0, stay) for stay in (0, 180, 181, 1199, 1200)
    ] + [make_visit_record("180", 0, 7)]
    assert answer("stay_duration_profile", visit_records=visits) == [
        (1, 4, 1, 2, 1, 690.0, 181, 1200)
    ]


def test_entry_rate_ranking_requires_flow_and_city_and_breaks_ties_by_lowest_id(answer):
    shops = [
        (n, "", None, city) for n, city in enumerate(["Oslo"] * 5 + ["oslo", None], 1)
    ]
    counts = {1: [2, 4, None], 2: [8], 3: [1], 4: [9], 5: [0], 6: [5], 7: [1]}
    flow = [
        (MONDAY + 6 * DAY, count, shop) for shop in counts for count in counts[shop]
    ]
    visits = [
        visit
        for shop, n in {1: 1, 2: 2, 3: 1, 5: 9, 7: 9}.items()
        for visit in make_daily_entries({0: n}, shop)
    ]
    assert answer(
        "shop_entry_rate_ranking", visit_records=visits, people_flow=flow, shops=shops
    ) == [
        *(
            ("Oslo", date_for_day(0), 1, 3, 1, 1, 1.0),
            ("Oslo", date_for_day(0), 2, 1, 1, 4, 0.25),
            ("Oslo", date_for_day(0), 3, 2, 2, 8, 0.25),
        ),
        ("oslo", date_for_day(0), 1, 6, 0, 5, 0.0),
    ]


def test_rollup_counts_distinct_customers_per_location_and_period(answer):
    visits = [
        make_visit_on_day(28, "a"),
        make_visit_on_day(29, "a", shop_id=2),
        make_visit_on_day(29, "b", shop_id=9),
    ]
    rows = answer(
        "customer_rollup",
        visit_records=visits,
        shops=[(1, "", 10, "Oslo"), (2, "", 10, None)],
    )
    assert len(rows) == 22
    assert [row[1:2] + row[3:] for row in rows if row[2] == "week"] == [
        *(
            ("all", date_for_day(28), 3, 2),
            ("Oslo", date_for_day(28), 1, 1),
            ("10", date_for_day(28), 2, 1),
        ),
        *(
            ("1", date_for_day(28), 1, 1),
            ("2", date_for_day(28), 1, 1),
            ("9", date_for_day(28), 1, 1),
        ),
    ]
    assert [row[3:] for row in rows if row[1:3] == ("all", "month")] == [
        (date_for_day(-2), 1, 1),
        (date_for_day(29), 2, 2),
    ]


def test_scorecard_counts_distinct_customers_per_week(answer):
    visits = [
        make_visit_on_day(0, "a", 180),
        make_visit_on_day(2, "a", 1200),
        make_visit_on_day(7, "a", 300),
        make_visit_on_day(8, "b", 100),
    ]
    assert answer(
        "shop_scorecard",
        visit_records=visits,
        people_flow=[(MONDAY, 3, 1), (MONDAY, 8, 1)],
    ) == [
        (1, date_for_day(0), 8, 2, 0.25, 1, 0, 2.0, 2.0, 0.5, 0.5, 690.0),
        (1, date_for_day(7), None, 2, None, 1, 1, 1.0, 5.0, 0.5, 0.0, 200.0),
    ]


def test_weekly_profile_includes_every_hour_from_monday_to_sunday(answer):
    visits = [
        make_visit_on_day(0, "a", 180),
        make_visit_on_day(7, "a", 181, second=HOUR - 1),
    ]
    rows = answer(
        "weekday_hour_profile",
        visit_records=visits
        + [make_visit_on_day(6, mac, second=DAY - 1) for mac in "abb"],
    )
    assert len(rows) == 168
    assert [rows[0], rows[1], rows[-1]] == [
        (1, 1, 0, 2, 0.5, 0.5),
        (1, 1, 1, 0, 0.0, None),
        (1, 7, 23, 2, 0.5, 1.0),
    ]


def test_ratios_are_null_for_zero_baseline_and_moving_average_uses_partial_windows(
    answer,
):
    rows = answer(
        "week_over_week", visit_records=make_daily_entries({0: 2, 1: 4, 7: 3})
    )
    assert [row[1] for row in rows] == [date_for_day(n) for n in range(8)]
    assert [rows[n][2:] for n in (0, 1, 2, 3, 7)] == [
        *((2, None, None, 2.0), (4, 2.0, None, 3.0), (0, 0.0, None, 2.0)),
        *((0, None, None, 1.5), (3, None, 1.5, 1.0)),
    ]


def test_day_is_outlier_only_beyond_three_deviations_from_median(answer):
    at_threshold = make_daily_entries({0: 1, 7: 2, 14: 4, 21: 50, 28: 9})
    above_threshold = make_daily_entries({0: 1, 7: 2, 14: 4, 21: 50, 28: 10}, shop_id=2)
    closed_shop = make_daily_entries(dict.fromkeys([0, 7, 14, 21], 10), shop_id=3)
    insufficient_history = make_daily_entries({1: 1, 28: 40}, shop_id=4)
    rows = answer(
        "unusual_shop_days",
        visit_records=at_threshold
        + above_threshold
        + closed_shop
        + insufficient_history,
    )
    assert rows == [
        (2, date_for_day(28), 10, 3.0, "high"),
        (3, date_for_day(28), 0, 10.0, "low"),
    ]


def test_occupancy_includes_arrival_time_and_excludes_departure_time(answer):
    visits = [
        make_visit_record("a", 0, 600),
        make_visit_record("a", 200, 200),
        make_visit_record("a", 300, 1, 2),
        make_visit_record("b", 299, 2),
    ]
    visits += [
        make_visit_record("between", 601, 299),
        make_visit_record(None, 0, 900),
        ("open", 0, None, 900, 1, to_naive_timestamp(0)),
    ]
    assert answer("occupancy_per_5min", visit_records=visits) == [
        (0, 1, 1),
        (300, 3, 2),
    ]


def test_peak_occupancy_reports_earliest_maximum_including_midnight(answer):
    visits = [
        make_visit_on_day(0, "a", 10),
        make_visit_on_day(0, "b", 10, second=10),
        make_visit_on_day(0, "b", 9, second=11),
    ]
    visits += [
        make_visit_on_day(0, "night", DAY, second=15),
        make_visit_on_day(0, "c", 5, second=50),
    ]
    expected = [
        (1, date_for_day(0), 2, MONDAY + 15),
        (1, date_for_day(1), 1, MONDAY + DAY),
    ]
    assert answer("shop_peak_occupancy", visit_records=visits) == expected


def test_transitions_link_consecutive_entries_on_same_date(answer):
    route = [(0, 0, 2), (0, 0, 1), (0, 100, 2), (0, 400, 1), (1, 0, 3)]
    visits = [
        make_visit_on_day(day, "a", 900, shop, second) for day, second, shop in route
    ]
    visits += [
        make_visit_on_day(0, mac, 60, shop, 50 * (shop > 1))
        for mac, to_shop in zip("bcd", (2, 2, 3))
        for shop in (1, to_shop)
    ]
    expected = [
        (1, 2, 3, 3, 100 / 3, 0.75),
        (1, 3, 1, 1, 50.0, 0.25),
        (2, 1, 1, 1, 300.0, 1.0),
    ]
    assert answer("shop_transitions", visit_records=visits) == expected


def test_dwell_time_is_attributed_to_nearest_probe_zone_until_next_sighting(answer):
    probes = [("p1", 1, "door"), ("p2", 1, "till"), ("p3", 1, None)]
    log = [
        make_log_row("a", 0, "p1", "10"),
        make_log_row("a", 0, "p2", "9"),
        make_log_row("a", 0, "p3", "1"),
        make_log_row("a", 100, "p1", "-1"),
    ]
    log += [
        make_log_row("a", 300, "p2"),
        make_log_row("a", 300, "p1"),
        make_log_row("a", 601, "p1"),
        make_log_row("a", 608, "p2"),
        make_log_row("b", 0),
    ]
    assert answer("zone_dwell", probe_log=log, probes=probes) == [
        (1, "door", 7, 2),
        (1, "till", 300, 1),
    ]


def test_entry_is_attended_if_it_overlaps_any_staff_shift(answer):
    labels = [
        ("anna", "staff"),
        ("anna", "shopper"),
        ("ben", "staff"),
        ("till", "fixture"),
    ]
    shifts = [
        make_visit_on_day(0, "anna", 1800, second=100),
        make_visit_on_day(0, "anna", 900, second=1000),
    ]
    shifts += [
        make_visit_on_day(0, "ben", 1800, second=1000),
        make_visit_on_day(2, "ben", 7200, second=DAY - HOUR),
        make_visit_on_day(5, "till"),
    ]
    customer_visits = [
        make_visit_on_day(0, "before", 100),
        make_visit_on_day(0, "just", 101),
        make_visit_on_day(0, "after", 60, second=2800),
    ]
    customer_visits += [
        make_visit_on_day(1, "stays on", 2 * DAY),
        make_visit_on_day(0, "elsewhere", 500, shop_id=2),
    ]
    assert answer(
        "staff_cover", visit_records=shifts + customer_visits, device_labels=labels
    ) == [
        *(
            (1, date_for_day(0), 3600, 2700, 3, 2, 3.0),
            (1, date_for_day(1), 0, 0, 1, 0, None),
        ),
        *(
            (1, date_for_day(2), 3600, 3600, 0, 0, 0.0),
            (1, date_for_day(3), 3600, 3600, 0, 0, 0.0),
            (2, date_for_day(0), 0, 0, 1, 1, None),
        ),
    ]

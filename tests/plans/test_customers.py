"""Test customer metrics against hand-computed results."""

from storetide.rules import DAY
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    date_for_day,
    make_visit_record,
    make_visit_on_day,
)

# Records that do not count as entries: a single sighting (zero stay), a null MAC and a null start time.
IGNORED_RECORDS = [
    make_visit_on_day(99, "passer", stay=0),
    make_visit_on_day(99, None),
    ("timeless", None, 9, 9, 1, to_naive_timestamp(0)),
]

# "staff" stays three hours on each of five days, split over two visits, and also visits another shop.
# "keen" falls one second short of the resident threshold on the fifth day.
STAFF_RECORDS = [
    make_visit_on_day(n, "staff", 5400, second=second)
    for n in range(5)
    for second in (0, 9000)
]
STAFF_RECORDS += [make_visit_on_day(n, "keen", 10_800 - (n == 4)) for n in range(5)] + [
    make_visit_on_day(0, "staff", 180, shop_id=2)
]


def test_visit_cycle_starts_at_latest_end_of_previous_visit_and_is_non_negative(answer):
    same_start_visits = [
        make_visit_record("a", 0, 100),
        make_visit_record("a", 0, 400, shop_id=2),
    ]
    visits = [
        *same_start_visits,
        make_visit_record("a", 1000, 500),
        make_visit_record("a", 1200, 10),
        make_visit_record("once", 5, 1),
    ]
    rows = answer(
        "visit_cycle",
        visit_records=[
            *visits,
            ("open", 5, None, 9, 1, to_naive_timestamp(0)),
            *IGNORED_RECORDS,
        ],
    )
    assert rows == [("a", 3, 300.0, 0, 600), ("once", 1, None, None, None)]


def test_activity_counts_distinct_entries_and_measures_recency_from_latest_entry_overall(
    answer,
):
    visits = [make_visit_on_day(0, "one", second=DAY - 1)] * 2 + [
        make_visit_on_day(1, "two"),
        make_visit_on_day(1, "two", shop_id=2),
    ]
    visits += [make_visit_on_day(n, "five") for n in range(5)] + [
        make_visit_on_day(n // 2, "six", second=n) for n in range(6)
    ]
    assert answer("customer_activity", visit_records=visits + IGNORED_RECORDS) == [
        ("five", 5, 5, MONDAY + 4 * DAY, 0, "medium"),
        ("one", 1, 1, MONDAY + DAY - 1, 4, "low"),
        ("six", 6, 3, MONDAY + 2 * DAY + 5, 2, "high"),
        ("two", 2, 1, MONDAY + DAY, 3, "medium"),
    ]


def test_top_customers_are_ranked_by_days_then_stay_then_mac_code_point(answer):
    visits = [
        make_visit_on_day(0, "often", 1),
        make_visit_on_day(1, "often", 1),
        make_visit_on_day(0, "long", 5),
        make_visit_on_day(0, "long", 900),
    ]
    visits += [make_visit_on_day(0, mac) for mac in "éhgfedcbaZ"] + [
        make_visit_on_day(0, "a", shop_id=2)
    ]
    tied_rows = [(1, rank, mac, 1, 1, 60) for rank, mac in enumerate("Zabcdefg", 3)]
    expected = [
        (1, 1, "often", 2, 2, 2),
        (1, 2, "long", 1, 1, 900),
        *tied_rows,
        (2, 1, "a", 1, 1, 60),
    ]
    assert (
        answer("top_customers_per_shop", visit_records=visits + IGNORED_RECORDS)
        == expected
    )


def test_cohorts_start_on_monday_and_include_empty_weeks(answer):
    visits = [
        make_visit_on_day(0, "a"),
        make_visit_on_day(6, "b", second=DAY - 1),
        make_visit_on_day(7, "c"),
        make_visit_on_day(20, "a", shop_id=2),
    ]
    assert answer("cohort_retention", visit_records=visits + IGNORED_RECORDS) == [
        *(
            (date_for_day(0), 0, 2, 2, 1.0),
            (date_for_day(0), 1, 2, 0, 0.0),
            (date_for_day(0), 2, 2, 1, 0.5),
        ),
        *((date_for_day(7), 0, 1, 1, 1.0), (date_for_day(7), 1, 1, 0, 0.0)),
    ]


def test_rolling_active_windows_span_exactly_7_and_30_days(answer):
    visits = [
        make_visit_on_day(0, "a"),
        make_visit_on_day(1, "b"),
        make_visit_on_day(32, "a"),
    ]
    rows = answer("rolling_active_customers", visit_records=visits + IGNORED_RECORDS)
    assert [row[0] for row in rows] == [date_for_day(n) for n in range(33)]
    assert [rows[n][1:] for n in (0, 1, 6, 7, 8, 29, 30, 31, 32)] == [
        *(
            (1, 1, 1, 1.0),
            (1, 2, 2, 0.5),
            (0, 2, 2, 0.0),
            (0, 1, 2, 0.0),
            (0, 0, 2, 0.0),
        ),
        *((0, 0, 2, 0.0), (0, 0, 1, 0.0), (0, 0, 0, None), (1, 1, 1, 1.0)),
    ]


def test_lifecycle_counts_new_retained_lapsed_and_reactivated_customers_per_shop(
    answer,
):
    visits = [
        make_visit_on_day(0, "a"),
        make_visit_on_day(13, "a"),
        make_visit_on_day(6, "b"),
        make_visit_on_day(21, "b"),
        make_visit_on_day(14, "a", shop_id=2),
    ]
    assert answer(
        "customer_lifecycle_weekly", visit_records=visits + IGNORED_RECORDS
    ) == [
        *(
            (1, date_for_day(0), 2, 0, 0, 0),
            (1, date_for_day(7), 0, 1, 0, 1),
            (1, date_for_day(14), 0, 0, 0, 1),
            (1, date_for_day(21), 0, 0, 1, 0),
        ),
        *((2, date_for_day(14), 1, 0, 0, 0), (2, date_for_day(21), 0, 0, 0, 1)),
    ]


def test_resident_requires_three_hours_on_five_days_in_one_shop(answer):
    visits = [
        *STAFF_RECORDS,
        make_visit_on_day(9, "staff", 1000),
        make_visit_on_day(9, "guest", 1001),
    ]
    assert answer("resident_devices", visit_records=visits * 2 + IGNORED_RECORDS) == [
        (1, "staff", 5, 55_000, 0.5)
    ]


def test_entries_are_excluded_only_in_shop_where_device_is_resident(answer):
    rows = answer(
        "daily_kpis_without_residents",
        visit_records=[*STAFF_RECORDS, make_visit_on_day(9, "staff"), *IGNORED_RECORDS],
    )
    assert rows[0] == (date_for_day(0), 2, 2, 2, 0.5, 0.5, 5490.0)
    assert rows[4:] == [
        (date_for_day(4), 2, 1, 1, 0.0, 1.0, 10_799.0),
        (date_for_day(9), 1, 0, 0, None, None, None),
    ]

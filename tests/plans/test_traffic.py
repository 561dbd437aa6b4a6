"""Test footfall metrics against hand-computed results."""

import pytest

from storetide.operators.sessions import sessionize
from storetide.plans.records import load_sightings
from storetide.plans.traffic import daily, intraday
from storetide.rules import DAY
from storetide.sources import schemas
from tests.builders import make_df, make_visit_record, sightings, make_input_df
from tests.support import assert_same_rows, collect_sorted_rows

VISITS = [
    make_visit_record("x", 0, 100),
    make_visit_record("y", 10, 0),
    make_visit_record("x", 172_900, 1300),
    make_visit_record("z", 172_901, 60),
]


def test_daily_report_counts_passers_by_only_as_visits_and_has_null_rates_on_empty_days():
    assert collect_sorted_rows(
        daily.format_daily_report(
            daily.compute_daily_metrics(make_input_df("visit_records", VISITS))
        )
    ) == [
        (0, 1.0, 0.0, 50.0, 1, 0, 2),
        (DAY, None, None, None, 0, 0, 0),
        (2 * DAY, 0.5, 0.5, 680.0, 1, 1, 2),
    ]


def test_cumulative_customer_count_carries_forward_over_empty_day():
    growth_df = daily.compute_customer_growth(make_input_df("visit_records", VISITS))
    assert collect_sorted_rows(growth_df) == [
        (0, 1, 1, 1),
        (DAY, 0, 0, 1),
        (2 * DAY, 2, 1, 2),
    ]


def test_first_visit_on_inclusive_day_boundary_counts_as_new_then_returning():
    metrics_df = daily.compute_daily_metrics(
        make_input_df(
            "visit_records",
            [make_visit_record("x", 0, 0), make_visit_record("y", DAY, 9)],
        ),
        closed=True,
    )
    assert collect_sorted_rows(
        metrics_df, "time", "visit_num", "new_num", "old_num"
    ) == [(0, 2, 1, 0), (DAY, 1, 0, 1)]


def test_entry_rate_keeps_minutes_with_zero_or_missing_flow():
    entries_df = make_df(schemas.FLOW_SCHEMA, [(0, 2), (60, 1), (120, 1)])
    shop_flow_df = make_df(
        schemas.SHOP_FLOW_SCHEMA,
        [(0, 3, 1), (0, 5, 1), (0, None, 1), (0, 3, 2), (60, 0, 1)],
    )
    rates_df = intraday.compute_entry_rate(
        entries_df, intraday.sum_flow_across_shops(shop_flow_df)
    )
    assert collect_sorted_rows(rates_df) == [
        (0, 2, 8, 0.25),
        (60, 1, 0, None),
        (120, 1, None, None),
    ]


@pytest.mark.parametrize("width, gap", [(60, 59), (120, 300)])
def test_entry_rate_from_log_matches_join_of_entries_and_footfall(
    spark, odd_dir, width, gap
):
    sightings_df = load_sightings(spark, odd_dir)
    entries_df = intraday.count_entries(sessionize(sightings_df, gap=gap), width)
    expected_df = intraday.compute_entry_rate(
        entries_df, intraday.compute_footfall(sightings_df, width)
    )
    assert_same_rows(
        intraday.compute_entry_rate_from_log(sightings_df, width, gap).collect(),
        expected_df.collect(),
    )


def test_entry_rate_from_log_rejects_buckets_wide_enough_for_multiple_visits():
    with pytest.raises(ValueError, match="several visits"):
        intraday.compute_entry_rate_from_log(sightings(a=[1]), width=600)

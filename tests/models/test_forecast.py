"""Backtests for the week-ahead forecast."""

import pytest

from storetide.models.forecast import forecast_shop_entries, forecast_next_week
from storetide.rules import DAY
from tests.builders import MONDAY, to_naive_timestamp, make_visit_record, make_input_df
from tests.support import collect_sorted_rows

WEEKLY_PATTERN = [10, 10, 12, 14, 30, 60, 0]


def make_entries(daily_counts, shop_id=1, first_day=0):
    days = enumerate(daily_counts, first_day)
    return [
        make_visit_record(f"mac{n}", MONDAY + day * DAY, 60, shop_id)
        for day, count in days
        for n in range(count)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    backtest = forecast_shop_entries(spark, sample_dir).toPandas()
    assert (backtest.forecast >= 0).all()
    assert (backtest.forecast - backtest.actual).abs().sum() <= 0.95 * (
        backtest.naive - backtest.actual
    ).abs().sum()


def test_forecast_follows_weekly_seasonality_despite_promotion_and_outage():
    history = WEEKLY_PATTERN * 6 + [10, 300, 12, 0, 30, 60]
    forecast_rows = collect_sorted_rows(
        forecast_next_week(make_input_df("visit_records", make_entries(history) * 2)),
        "visit_date",
        "forecast",
    )
    assert forecast_rows[0][0] == to_naive_timestamp(MONDAY + 48 * DAY).date()
    assert [forecast for _, forecast in forecast_rows] == pytest.approx(
        WEEKLY_PATTERN[-1:] + WEEKLY_PATTERN[:-1], abs=2
    )


def test_training_excludes_holdout_week():
    history = (
        make_entries(WEEKLY_PATTERN * 3)
        + make_entries([1], shop_id=2, first_day=20)
        + [make_visit_record(None, MONDAY, 9), make_visit_record("a", 0, 0)]
    )

    def forecast_with_holdout(holdout_counts):
        holdout_visits = make_entries(holdout_counts, first_day=21) + make_entries(
            [5], shop_id=3, first_day=22
        )
        forecast_df = forecast_next_week(
            make_input_df("visit_records", history + holdout_visits), holdout_days=7
        )
        return collect_sorted_rows(
            forecast_df, "shop_id", "visit_date", "naive", "forecast"
        )

    low_traffic_rows = forecast_with_holdout([1] * 7)
    assert low_traffic_rows == forecast_with_holdout([90] * 7)
    assert [row[2] for row in low_traffic_rows] == WEEKLY_PATTERN + [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]

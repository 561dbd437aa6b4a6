"""Test date and time arithmetic against Python's datetime, in a non-UTC session time zone."""

from datetime import datetime, timedelta

from storetide.functions import clock
from tests.builders import MONDAY, to_naive_timestamp, make_df

# In the session time zone, this hour is skipped when daylight saving starts.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def test_day_and_week_functions_handle_dates_before_1970_and_after_2038():
    times = make_df(
        "t bigint",
        [(t,) for t in (-86401, -1, 0, MONDAY - 1, MONDAY, 2**31, 9_999_999_999)],
    )
    day = clock.epoch_day("t")
    columns = (
        clock.day_to_date(day),
        clock.weekday_index(day),
        clock.day_to_date(clock.week_start_day(day)),
    )
    for t, date, weekday, week_start in times.select("t", *columns).collect():
        assert (date, weekday, week_start) == (
            to_naive_timestamp(t).date(),
            date.weekday(),
            date - timedelta(date.weekday()),
        )


def test_floor_and_ceil_round_to_multiple():
    times = make_df("t bigint", [(t,) for t in range(-61, 62)])
    for t, floor, ceil in times.select(
        "t", clock.floor_to("t", 60), clock.ceil_to("t", 60)
    ).collect():
        assert (floor, ceil) == (t - t % 60, t + -t % 60)


def test_epoch_seconds_floors_timestamps_as_utc():
    timestamps = make_df(
        "ts timestamp_ntz",
        [
            (to_naive_timestamp(-0.5),),
            (to_naive_timestamp(MONDAY + 0.999999),),
            (DST_GAP_TIME,),
        ],
    )
    assert [
        row[0] for row in timestamps.select(clock.epoch_seconds("ts")).collect()
    ] == [-1, MONDAY, 1_741_487_400]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    assert (
        spark.range(1).select(clock.timestamp_ntz_literal(DST_GAP_TIME)).first()[0]
        == DST_GAP_TIME
    )


def test_within_seconds_after_has_microsecond_precision():
    timestamps = make_df(
        "ts timestamp_ntz, t bigint",
        [(to_naive_timestamp(100 + delay), 100) for delay in (-1e-6, 0, 60, 60.000001)],
    )
    result = timestamps.select(clock.within_seconds_after("ts", "t", 60))
    assert [row[0] for row in result.collect()] == [False, True, True, False]

"""Test the output tables of running streaming queries. The invalid lines are synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from storetide.catalog import load_reference_sql
from storetide.operators import joins
from storetide.sources import schemas
from storetide.sources.log_files import watch_log
from storetide.sources.tables import read_table_stream_at
from storetide.streaming import ingest, live_footfall, live_visits, replay
from storetide.streaming.sinks import start_append_stream, await_all
from tests.builders import (
    to_naive_timestamp,
    make_df,
    make_log_line,
    probe_log,
    make_input_df,
    write_lines,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_visit_is_emitted_once_no_on_time_sighting_can_extend_it(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"

    def process_batch(received_at, **times_by_mac):
        rows = [
            ("p1", mac, str(t), "", "", to_naive_timestamp(received_at))
            for mac in times_by_mac
            for t in times_by_mac[mac]
        ]
        make_input_df("probe_log", rows).write.mode("append").parquet(input_dir)
        await_all(
            live_visits.start_visits(
                read_table_stream_at(spark, input_dir, "probe_log"), output_dir
            )
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/live_visits").drop("batch")
        )

    assert process_batch(10_600, a=[10_000, 10_600]) == []
    assert process_batch(13_900, a=[10_300], late=[10_299]) == []
    assert process_batch(20_000, b=[20_000]) == [("a", 10_000, 10_600, 600)]
    all_visits_df = live_visits.read_live_visits(spark, output_dir)
    assert collect_sorted_rows(all_visits_df) == [
        ("a", 10_000, 10_600, 600),
        ("b", 20_000, 20_000, 0),
    ]
    late_df = spark.read.parquet(f"{output_dir}/untimely").drop("batch")
    assert collect_sorted_rows(late_df) == [
        ("p1", "late", "10299", "", "", to_naive_timestamp(13_900))
    ]


@pytest.mark.parametrize(
    "start, read, aside",
    [
        (
            ingest.start_deduplication,
            ingest.read_unique_sightings,
            "untimely_sightings",
        ),
        (live_visits.start_visits, live_visits.read_live_visits, "untimely"),
        (
            live_footfall.start_minute_footfall,
            lambda *args: live_footfall.get_minute_footfall_table(*args).read(),
            "minutes_untimely",
        ),
    ],
)
def test_on_time_sighting_behind_watermark_goes_to_side_output(
    spark, tmp_path, start, read, aside
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    for batch_df in (
        probe_log(a=[50_000]),
        probe_log(b=[60_000], early=[1000]),
        probe_log(stray=[2000], c=[59_000]),
    ):
        batch_df.write.mode("append").parquet(input_dir)
        await_all(
            start(read_table_stream_at(spark, input_dir, "probe_log"), output_dir)
        )
    side_output_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{aside}"), "mac"
    )
    assert ("stray",) in side_output_rows
    assert read(spark, output_dir).count() + len(side_output_rows) == 5


def test_running_ingest_picks_up_new_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    input_dir = write_lines(tmp_path / "inbox" / "1.log", [make_log_line("a", 1)])
    output_dir = f"{tmp_path}/output"
    (query,) = ingest.start_ingest(
        watch_log(spark, input_dir), output_dir, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        write_lines(tmp_path / "2.log", [make_log_line("a", 1), " ", "probe restarted"])
        (tmp_path / "2.log").rename(f"{input_dir}/2.log")
        query.processAllAvailable()
        assert (
            collect_sorted_rows(ingest.read_ingested(spark, output_dir), "mac", "t")
            == [("a", 1)] * 2
        )
        assert collect_sorted_rows(ingest.read_quarantined(spark, output_dir)) == [
            ("2.log", "malformed", "probe restarted")
        ]
    finally:
        query.stop()


def test_replay_without_atomic_rename_restarts_job_for_each_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "scheme_of", lambda spark, path: "s3a")
    log_df = probe_log(a=[60, 61, 130], b=[119])
    original_conf = spark.conf.getAll
    feed = replay.ReplayFeed(log_df, col("seen_time").cast("bigint"), log_df.columns)
    replay.replay(
        partial(live_footfall.start_minute_footfall, output_dir=str(tmp_path)),
        feed,
        deliveries=70,
    )
    assert collect_sorted_rows(
        live_footfall.get_minute_footfall_table(spark, str(tmp_path)).read()
    ) == [(60, 2), (120, 1)]
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_stream_fails_instead_of_dropping_batches_when_table_is_ahead_of_checkpoint(
    spark, tmp_path
):
    live_footfall.get_minute_footfall_table(spark, str(tmp_path)).commit(
        5, make_df(schemas.FLOW_SCHEMA, [(0, 1)])
    )
    probe_log(a=[60]).write.parquet(f"{tmp_path}/inbox")
    log_stream = read_table_stream_at(spark, f"{tmp_path}/inbox", "probe_log")
    with pytest.raises(StreamingQueryException, match="checkpoint is at 0"):
        await_all(live_footfall.start_minute_footfall(log_stream, str(tmp_path)))


@pytest.mark.parametrize(
    "query",
    [live_footfall.stream_shop_footfall_sliding, live_footfall.stream_last_seen],
)
def test_result_is_unchanged_when_lookup_table_is_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), load_reference_sql(query), odd_dir)


def test_await_all_stops_other_queries_when_one_fails(spark, tmp_path):
    lines_stream = watch_log(
        spark, write_lines(tmp_path / "inbox" / "1.log", [make_log_line("a", 1)])
    )
    healthy_query = start_append_stream(lines_stream, f"{tmp_path}/sound", "1 second")
    failing_query = start_append_stream(
        lines_stream.select(raise_error("made to fail").cast("int")),
        f"{tmp_path}/failing",
        "1 second",
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive

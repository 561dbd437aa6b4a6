"""Test the archive job with late rows, replays and interruptions. The malformed values are synthetic."""

import pytest
from pyspark.sql.functions import lit

from storetide.jobs import archive
from storetide.jobs.archive import read_archive, run_archive
from storetide.rules import DAY
from storetide.session import persisted
from tests.brute_force import group_by_key
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    make_log_row,
    probe_log,
    make_input_df,
)
from tests.support import (
    get_file_mtimes,
    max_shuffle_records_read,
    collect_sorted_rows,
    total_input_records,
)


def test_late_row_is_merged_without_rewriting_other_partitions(spark, tmp_path):
    run_archive(probe_log(a=[MONDAY, MONDAY, MONDAY + DAY], b=[-5]), str(tmp_path))
    tuesday_mtimes = get_file_mtimes(tmp_path / "archive" / "seen_date=2025-03-04")
    summary = run_archive(
        probe_log(a=[MONDAY + DAY, MONDAY + 2 * DAY], b=[MONDAY + 5, -6]), str(tmp_path)
    )
    expected = [(MONDAY, 2, 1), (MONDAY + DAY, 1, 0), (MONDAY + 2 * DAY, 1, 0)]
    assert collect_sorted_rows(summary, "first_t", "kept", "dropped") == expected
    assert (
        tuesday_mtimes
        and get_file_mtimes(tmp_path / "archive" / "seen_date=2025-03-04")
        == tuesday_mtimes
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/archive_quarantine"), "seen_time"
    ) == [("-5",), ("-6",)]


def test_daily_loads_in_any_order_match_full_load(spark, odd_rows, tmp_path):
    def read_outputs(folder):
        return collect_sorted_rows(read_archive(spark, folder)), collect_sorted_rows(
            spark.read.parquet(f"{folder}/archive_quarantine")
        )

    log = make_input_df("probe_log", odd_rows["probe_log"])
    for batch in group_by_key(
        (row[-1].date(), row) for row in odd_rows["probe_log"]
    ).values():
        run_archive(make_input_df("probe_log", batch), f"{tmp_path}/daily")
    run_archive(log, f"{tmp_path}/whole")
    assert read_outputs(f"{tmp_path}/daily") == read_outputs(f"{tmp_path}/whole")

    mtimes_before = get_file_mtimes(tmp_path)
    run_archive(log, f"{tmp_path}/daily")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_partition_overwrite_loses_no_data(spark, tmp_path, monkeypatch):
    def fail_during_publish(*_):
        for file in (tmp_path / "archive").glob("*/part-*"):
            file.unlink()
        raise InterruptedError

    run_archive(probe_log(a=[MONDAY]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "_publish", fail_during_publish)
        run_archive(probe_log(b=[MONDAY]), str(tmp_path))
    run_archive(probe_log(c=[MONDAY + DAY]), str(tmp_path))
    assert collect_sorted_rows(read_archive(spark, str(tmp_path)), "mac") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_read_archive_prunes_partitions_outside_date_range(spark, tmp_path):
    run_archive(probe_log(a=[MONDAY, MONDAY + DAY]), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 2
    next((tmp_path / "archive" / "seen_date=2025-03-03").glob("part-*")).write_text(
        "unreadable"
    )
    assert collect_sorted_rows(
        read_archive(
            spark, str(tmp_path), first=to_naive_timestamp(MONDAY + DAY).date()
        ),
        "t",
    ) == [(MONDAY + DAY,)]


def test_input_is_shuffled_twice_and_storage_overhead_is_small(
    spark, tmp_path, metrics_of
):
    rows = [
        make_log_row(f"mac{n % 500}", MONDAY + n, received=MONDAY + n)
        for n in range(40_000)
    ]
    rows += [(*row[:-1], to_naive_timestamp(MONDAY + DAY)) for row in rows[::50]]
    make_input_df("probe_log", rows).write.parquet(f"{tmp_path}/log")
    tasks = metrics_of(
        lambda: run_archive(spark.read.parquet(f"{tmp_path}/log"), str(tmp_path))
    )
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 2.6 * len(rows)
    log_bytes, archive_bytes = (
        sum(file.stat().st_size for file in get_file_mtimes(tmp_path / name))
        for name in ("log", "archive")
    )
    assert archive_bytes < 1.2 * log_bytes


def test_input_is_scanned_twice_with_or_without_existing_archive(
    spark, tmp_path, metrics_of
):
    def measure_read_amplification(start):
        rows = [make_log_row(f"mac{n % 20}", start + n) for n in range(5000)] + [
            make_log_row("mac0", start),
            make_log_row("", start),
        ]
        make_input_df("probe_log", rows).write.parquet(f"{tmp_path}/log{start}")
        log = spark.read.parquet(f"{tmp_path}/log{start}")
        return total_input_records(
            metrics_of(lambda: run_archive(log, str(tmp_path)))
        ) / len(rows)

    # Reading the journal adds up to three scans, because the file is too small for data skipping.
    assert measure_read_amplification(MONDAY) < 5.1
    assert measure_read_amplification(MONDAY + DAY) < 5.1


def test_partition_is_rewritten_for_new_duplicate_but_not_for_replay(tmp_path):
    run_archive(probe_log(a=[MONDAY, MONDAY + DAY]), str(tmp_path))
    tuesday_mtimes = get_file_mtimes(tmp_path / "archive" / "seen_date=2025-03-04")
    summary = run_archive(
        probe_log(a=[MONDAY, MONDAY, MONDAY + DAY, MONDAY + 2 * DAY]), str(tmp_path)
    )
    assert [
        row[1:] for row in collect_sorted_rows(summary, "seen_date", "kept", "dropped")
    ] == [(1, 1), (1, 0), (1, 0)]
    assert (
        tuesday_mtimes
        and get_file_mtimes(tmp_path / "archive" / "seen_date=2025-03-04")
        == tuesday_mtimes
    )


def test_archive_reads_are_unpersisted_before_partition_overwrite(
    tmp_path, monkeypatch
):
    archive_dfs, cached_at_publish = [], []

    def persisted_spy(df):
        if any("/archive/" in file for file in df.inputFiles()):
            archive_dfs.append(df)
        return persisted(df)

    run_archive(probe_log(a=[MONDAY]), str(tmp_path))
    monkeypatch.setattr(archive, "persisted", persisted_spy)
    monkeypatch.setattr(
        archive,
        "_publish",
        lambda *_: cached_at_publish.extend(df.is_cached for df in archive_dfs),
    )
    run_archive(probe_log(b=[MONDAY]), str(tmp_path))
    assert cached_at_publish == [False]


def test_quarantine_keeps_max_occurrences_of_invalid_rows_across_loads(spark, tmp_path):
    invalid_rows = [
        make_log_row(None, MONDAY),
        make_log_row("", MONDAY),
        make_log_row("a", "9" * 18),
        make_log_row("a", " 7"),
        (*[None] * 5, to_naive_timestamp(0)),
    ]
    for batch in ([], invalid_rows, 3 * invalid_rows, 2 * invalid_rows):
        assert (
            collect_sorted_rows(
                run_archive(make_input_df("probe_log", batch), str(tmp_path))
            )
            == []
        )
    quarantined = spark.read.parquet(f"{tmp_path}/archive_quarantine").drop(
        "received_date"
    )
    assert collect_sorted_rows(quarantined) == collect_sorted_rows(
        make_input_df("probe_log", 3 * invalid_rows)
    )


def test_hot_key_duplicates_are_counted_exactly_without_task_skew(
    wide, tmp_path, metrics_of
):
    rows = [make_log_row("a", MONDAY, received=n % 2 * n) for n in range(40_000)]
    rows += [make_log_row("a", MONDAY + 1), make_log_row("b", MONDAY)]
    make_input_df("probe_log", rows).write.parquet(f"{tmp_path}/log")
    tasks = metrics_of(
        lambda: run_archive(wide.read.parquet(f"{tmp_path}/log"), str(tmp_path))
    )
    assert (
        max_shuffle_records_read(
            task for task in tasks if not task["Output Metrics"]["Records Written"]
        )
        < len(rows) / 10
    )
    assert collect_sorted_rows(read_archive(wide, str(tmp_path)), "mac", "copies") == [
        ("a", 1),
        ("a", 40_000),
        ("b", 1),
    ]
    assert wide.read.parquet(f"{tmp_path}/archive_receipts").count() == 20_001


def test_duplicates_match_on_raw_text_and_count_once_regardless_of_received_at(
    spark, tmp_path
):
    raw_ranges = ["3", "03", "0", "-0", "n/a", "", None]
    rows = [
        make_log_row("a", MONDAY, None, text, received)
        for text in raw_ranges
        for received in (9, 5, 5)
    ]
    rows += [
        make_log_row("b", 7),
        make_log_row("b", "07"),
        make_log_row("c", 7),
        make_log_row("c", 7)[:-1],
        *[make_log_row("d", 7)[:-1]] * 2,
    ]
    expected = [
        *[("a", to_naive_timestamp(5), 3)] * 7,
        *[("b", to_naive_timestamp(0), 1)] * 2,
        ("c", to_naive_timestamp(0), 2),
        ("d", None, 2),
    ]
    for batch in (rows, rows[::2], rows[1::2]):
        run_archive(make_input_df("probe_log", batch), str(tmp_path))
        assert (
            collect_sorted_rows(
                read_archive(spark, str(tmp_path)), "mac", "received_at", "copies"
            )
            == expected
        )


def test_deduplicates_against_archive_with_digest_in_every_row(spark, tmp_path):
    existing = make_input_df(
        "probe_log",
        [make_log_row("a", MONDAY), make_log_row("a", MONDAY, range_m="03")],
    ).selectExpr(
        "probe_id",
        "mac",
        "bigint(seen_time) AS t",
        "int(rssi)",
        "int(range_m)",
        "substr(unhex(sha2(to_json(struct(probe_id, mac, seen_time, rssi, range_m)), 256)), 1, 16) AS digest",
        "received_at",
    )
    existing.withColumn("copies", lit(1).cast("bigint")).write.parquet(
        f"{tmp_path}/archive/seen_date=2025-03-03"
    )
    duplicates = [
        make_log_row("a", MONDAY, range_m=text, received=9) for text in ("3", "03")
    ]
    assert collect_sorted_rows(
        run_archive(make_input_df("probe_log", duplicates), str(tmp_path)),
        "kept",
        "dropped",
    ) == [(2, 2)]

"""End-to-end tests from log files to report files. The malformed lines are synthetic."""

import pytest

from storetide.jobs import reports
from storetide.jobs.extraction import run_extraction
from storetide.jobs.full_run import run_all_reports
from storetide.rules import DAY
from storetide.sources.json_lines import publish_report, read_visits
from tests.builders import make_log_line, make_visit_record, make_input_df, write_lines
from tests.support import (
    get_file_mtimes,
    collect_sorted_rows,
    read_output_lines,
    read_output_json,
)

TIMES = {
    "a": [1000, 1200, 1400],
    "b": [1010],
    "c": [1020, 1080],
    "d": [1000 + 2 * DAY + 5],
}
LINES = [make_log_line(mac, t) for mac in TIMES for t in TIMES[mac]] + [
    "",
    "probe restarted",
    "probe restarted",
    "{}",
]


@pytest.fixture
def log_path(tmp_path):
    return write_lines(tmp_path / "log" / "first.log", LINES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_extraction_writes_numeric_times_and_quarantines_non_blank_rejects(
    spark, log_path, output
):
    run_extraction(spark, log_path, str(output))
    assert (
        min(read_output_lines(output / "visits"))
        == '{"mac":"a","in_time":1000,"out_time":1400,"stay_time":400}'
    )
    assert sorted(
        tuple(row.values()) for row in read_output_json(output / "quarantine")
    ) == [
        ("first.log", "malformed", "probe restarted", 2),
        ("first.log", "no_mac", "{}", 1),
    ]


def test_rerun_overwrites_only_its_own_output(spark, log_path, output):
    write_lines(output / "notes.txt", ["keep me"])
    assert run_extraction(spark, log_path, str(output), gap=100).count() == 6
    run_extraction(spark, log_path, str(output), legacy=True)
    assert sorted(visit["mac"] for visit in read_output_json(output / "visits")) == [
        "a",
        "c",
    ]
    assert (output / "notes.txt").exists()


def test_downstream_jobs_read_upstream_output(spark, log_path, output):
    visits_path = f"{output}/visits"
    flow_path = f"{output}/flow"
    output_dir = str(output)
    run_extraction(spark, log_path, output_dir)
    reports.run_flow_report(spark, log_path, output_dir)
    reports.run_entry_rate_report(spark, visits_path, flow_path, output_dir)
    for run_report in (
        reports.run_day_report,
        reports.run_bounce_report,
        reports.run_departure_report,
    ):
        run_report(spark, visits_path, output_dir)
    assert read_output_lines(output / "entry") == [
        '{"time":1000,"num":2,"in_rate":0.67}'
    ]
    assert read_output_lines(output / "bounce") == [
        '{"time":1000,"jump_rate":0.67,"jump_num":2,"visit_num":3}',
        '{"time":173800,"jump_rate":1.00,"jump_num":1,"visit_num":1}',
    ]
    assert [tuple(row.values()) for row in read_output_json(output / "departure")] == [
        (1010, 2),
        (1310, 1),
        (173510, 1),
    ]
    assert [tuple(row.values()) for row in read_output_json(output / "day")] == [
        (1000, 0.67, 0, pytest.approx(460 / 3), 2, 0, 3),
        (1000 + DAY, None, None, None, 0, 0, 0),
        (1000 + 2 * DAY, 1, 0, 0, 0, 0, 1),
    ]


def test_json_visit_table_accepts_quoted_numbers(spark, tmp_path, output):
    lines = [
        '{"mac":"a","in_time":"5","out_time":"9","stay_time":"4"}',
        '{"in_time":6,"stay_time":"long"}',
        "{cut",
    ]
    report = reports.run_bounce_report(
        spark, write_lines(tmp_path / "visits" / "v.json", lines), str(output)
    )
    assert collect_sorted_rows(report) == [(5, 0.5, 1, 2)]
    assert read_output_json(output / "bounce_quarantine") == [{"line_text": "{cut"}]


@pytest.mark.parametrize(
    "split, visits_format",
    [([], "auto"), (["shop_id", "mac"], "auto"), (["mac"], "parquet")],
)
def test_parquet_visit_table_supports_partitioning(
    spark, tmp_path, output, split, visits_format
):
    visits = make_input_df(
        "visit_records",
        [make_visit_record("a", 0, 60), make_visit_record("b", 5, 1200, shop_id=2)],
    )
    visits.write.parquet(f"{tmp_path}/visits", partitionBy=split)
    report = reports.run_day_report(
        spark, f"{tmp_path}/visits", str(output), visits_format=visits_format
    )
    assert collect_sorted_rows(report) == [(0, 0.5, 0.5, 630, 2, 0, 2)]


def test_unreadable_input_fails_before_overwriting_existing_report(
    spark, log_path, tmp_path, output
):
    reports.run_day_report(
        spark, write_lines(tmp_path / "good" / "v.json", ['{"in_time":5}']), str(output)
    )
    mtimes_before = get_file_mtimes(output)
    spark.range(3).write.parquet(f"{tmp_path}/other")
    for path in (
        log_path,
        write_lines(tmp_path / "csv" / "v.csv", ["a,5,9,4"]),
        f"{tmp_path}/other",
    ):
        with pytest.raises(ValueError, match="in_time"):
            reports.run_day_report(spark, path, str(output))
    assert get_file_mtimes(output) == mtimes_before


def test_json_visit_table_is_parsed_once(spark, tmp_path):
    path = write_lines(
        tmp_path / "visits" / "v.json", ['{"in_time":5}', '{"in_time":null}']
    )
    visits = read_visits(spark, path, ["in_time"], f"{tmp_path}/quarantine")
    assert collect_sorted_rows(visits) == [(5,), (None,)]
    assert not any(path in file for file in visits.inputFiles())


def test_report_is_sorted_by_time_across_part_files(spark, output, unmerged_partitions):
    publish_report(spark.range(1000).selectExpr("id * 7 % 1000 AS time"), str(output))
    assert len(list(output.glob("part-*"))) > 1
    assert [row["time"] for row in read_output_json(output)] == list(range(1000))


def test_resumed_full_run_rewrites_only_incomplete_outputs(
    spark, log_path, tmp_path, output
):
    expected = collect_sorted_rows(run_all_reports(spark, log_path, str(output)))
    partial_file = next((output / "bounce").glob("part-*"))
    partial_file.write_text('{"time":')
    (output / "bounce" / "_SUCCESS").unlink()
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if path.parent.name != "bounce"
    }
    write_lines(tmp_path / "log" / "later.log", [make_log_line("late", 1)])

    assert (
        collect_sorted_rows(run_all_reports(spark, log_path, str(output))) == expected
    )
    assert completed_mtimes.items() <= get_file_mtimes(output).items()
    assert not partial_file.exists()


def test_full_run_rejects_existing_output_from_another_job(spark, log_path, output):
    write_lines(output / "day" / "_SUCCESS", [])
    with pytest.raises(FileExistsError):
        run_all_reports(spark, log_path, str(output))


def test_full_run_rejects_resume_with_different_gap_or_log_path(
    spark, log_path, tmp_path, output
):
    expected = collect_sorted_rows(run_all_reports(spark, log_path, str(output)))
    for overrides in (
        {"gap": 3600},
        {"log_path": write_lines(tmp_path / "other" / "first.log", LINES)},
    ):
        with pytest.raises(ValueError, match="choose another folder"):
            run_all_reports(
                spark, **{"log_path": log_path, "output_dir": str(output), **overrides}
            )
    assert (
        collect_sorted_rows(run_all_reports(spark, f"{log_path}/", str(output)))
        == expected
    )

"""Test the CLI using the shared test SparkSession."""

import os

import pytest

from storetide import cli
from storetide.catalog import QUERIES
from storetide.streaming.ingest import read_ingested
from storetide.streaming.live_footfall import get_last_seen_table
from tests.builders import MONDAY, make_log_line, probe_log, write_lines
from tests.support import (
    get_file_mtimes,
    collect_sorted_rows,
    read_output_lines,
    read_output_json,
)


@pytest.fixture
def storetide(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS, "query", "sql", "export"])
def test_every_command_prints_help(storetide, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        storetide(command, "--help")
    assert f"storetide {command}" in capsys.readouterr().out


def test_list_prints_one_line_per_query(storetide, capsys):
    storetide("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_describe_includes_query_columns(storetide, capsys):
    storetide("describe", "base_day")
    assert "customer_num" in capsys.readouterr().out


def test_query_writes_requested_output_format(storetide, odd_dir, tmp_path):
    storetide(
        "query",
        "gap_sensitivity",
        odd_dir,
        "--output",
        tmp_path / "gaps",
        "--format",
        "json",
    )
    assert len(read_output_json(tmp_path / "gaps")) == 7


def test_sql_exposes_visits_view_when_only_probe_log_exists(storetide, tmp_path):
    probe_log(a=[0, 100, 900]).write.parquet(f"{tmp_path}/probe_log.parquet")
    statement = "SELECT count(*) AS visits, max(stay_time) AS longest FROM visits"
    storetide(
        "sql", statement, tmp_path, "--output", tmp_path / "answer", "--format", "csv"
    )
    assert read_output_lines(tmp_path / "answer") == ["visits,longest", "2,100"]


@pytest.mark.parametrize("visit_format", [[], ["--parquet"]])
def test_options_are_passed_to_jobs(storetide, tmp_path, visit_format):
    log_path = write_lines(
        tmp_path / "log" / "a.log", [make_log_line("a", t) for t in (0, 100)]
    )
    storetide("extract", log_path, tmp_path, "--gap", 99, *visit_format)
    storetide(
        "departure-report", tmp_path / "visits", tmp_path, "--width", 100, "--no-closed"
    )
    assert read_output_json(tmp_path / "departure") == [
        {"time": 0, "num": 1},
        {"time": 100, "num": 1},
    ]


def test_job_reads_input_tables_from_paths(storetide, odd_dir, tmp_path):
    storetide("archive", f"{odd_dir}/probe_log.parquet", tmp_path)
    assert (tmp_path / "archive" / "seen_date=2025-04-21").is_dir()


def test_backlog_is_processed_in_micro_batches_of_configured_size(
    spark, storetide, tmp_path
):
    for index in range(3):
        input_dir = write_lines(
            tmp_path / "files" / f"{index}.log", [make_log_line("a", index)]
        )
    storetide("live-ingest", input_dir, tmp_path, "--batch-bytes", 100)
    assert len(list((tmp_path / "lines.checkpoint" / "commits").glob("[0-9]"))) == 3
    assert collect_sorted_rows(read_ingested(spark, str(tmp_path)), "t") == [
        (0,),
        (1,),
        (2,),
    ]


def test_stream_processes_available_data(spark, storetide, odd_dir, tmp_path):
    storetide(
        "live-ingest",
        write_lines(tmp_path / "files" / "a.log", [make_log_line("a", 7)]),
        tmp_path,
    )
    assert collect_sorted_rows(read_ingested(spark, str(tmp_path)), "mac", "t") == [
        ("a", 7)
    ]
    probe_log("00000005", a=[7]).write.parquet(f"{tmp_path}/log")
    storetide("live-last-seen", tmp_path / "log", f"{odd_dir}/probes.parquet", tmp_path)
    assert collect_sorted_rows(get_last_seen_table(spark, str(tmp_path)).read()) == [
        ("a", 7, "00000005", 2)
    ]


def test_log_file_stream_uses_file_mtime_as_arrival_time(storetide, tmp_path):
    input_dir = write_lines(
        tmp_path / "files" / "a.log",
        [make_log_line("timely", MONDAY), make_log_line("late", MONDAY - 1), ""],
    )
    os.utime(f"{input_dir}/a.log", (MONDAY + 60, MONDAY + 60))
    storetide(
        "live-visits", input_dir, tmp_path / "live", "--json-log", "--max-delay", 60
    )
    storetide(
        "export",
        "live-visits",
        tmp_path / "live",
        "--output",
        tmp_path / "timely",
        "--format",
        "csv",
    )
    assert read_output_lines(tmp_path / "timely")[-1] == f"timely,{MONDAY},{MONDAY},0"

    storetide("repair", tmp_path / "live" / "untimely", tmp_path / "repaired", 1)
    storetide(
        "export",
        "repair",
        tmp_path / "repaired",
        "--output",
        tmp_path / "late",
        "--format",
        "json",
    )
    assert [visit["mac"] for visit in read_output_json(tmp_path / "late")] == ["late"]


@pytest.mark.parametrize(
    "command",
    ["merge", "registry", "shop-days", "live-days", "live-crowds", "live-entry-rate"],
)
def test_export_of_table_without_commits_is_empty(spark, storetide, tmp_path, command):
    storetide("export", command, tmp_path, "--output", tmp_path / "copy")
    assert spark.read.parquet(f"{tmp_path}/copy").isEmpty()


def test_jobs_sharing_output_dir_do_not_modify_each_others_tables(
    storetide, odd_dir, tmp_path
):
    log_path, lines_path, uploads_path, records_path, probes_path = (
        f"{odd_dir}/{name}.parquet"
        for name in (
            "probe_log",
            "log_lines",
            "probe_uploads",
            "visit_records",
            "probes",
        )
    )
    output_dir, mtimes_by_table = tmp_path / "shared", {}
    for command in (
        ("merge", records_path, log_path, probes_path, output_dir),
        ("repair", log_path, output_dir, 1),
        ("shop-days", records_path, output_dir),
        ("archive", log_path, output_dir),
        ("validate", lines_path, probes_path, output_dir),
        ("audit", records_path, output_dir),
        ("compact", records_path, output_dir),
        ("clean-uploads", uploads_path, output_dir),
        ("extract", output_dir / "log", output_dir),
        ("day-report", output_dir / "clean_visits", output_dir),
    ):
        storetide(*command)
        assert all(
            get_file_mtimes(table_dir) == mtimes
            for table_dir, mtimes in mtimes_by_table.items()
        ), command[0]
        assert set(output_dir.iterdir()) > set(mtimes_by_table), command[0]
        mtimes_by_table = {
            table_dir: get_file_mtimes(table_dir) for table_dir in output_dir.iterdir()
        }

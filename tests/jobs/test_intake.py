"""Tests for the output of the cleaning and validation jobs. The corrupted values are synthetic."""

from storetide.jobs.audit import find_invalid_records, run_audit
from storetide.jobs.compaction import run_compaction
from storetide.jobs.intake import run_upload_cleaning, run_validation
from storetide.plans.records import load_records
from storetide.rules import DAY
from tests.builders import (
    to_naive_timestamp,
    make_log_line,
    make_visit_record,
    make_input_df,
)
from tests.support import collect_sorted_rows, read_output_json

MAC = "a4:00:00:00:00:0f"


def test_upload_cleaning_writes_log_lines_and_quarantines_rejects_with_reason(tmp_path):
    valid_readings = [("A4-00-00-00-00-0F", "7", "-60", "3m"), (MAC, "007", "-60", "")]
    invalid_readings = [("a4", "7", "", ""), (MAC, "", "", ""), None]
    first = (1, "p1", to_naive_timestamp(0), None, valid_readings + invalid_readings)
    retry = (1, "p1", to_naive_timestamp(9), None, [(MAC, "8", "", "")])
    run_upload_cleaning(
        make_input_df(
            "probe_uploads", [retry, first, (2, "p1", to_naive_timestamp(0))]
        ),
        str(tmp_path),
    )
    (line,) = read_output_json(tmp_path / "log")
    assert line == {
        "tanzhen_id": "p1",
        "mac": MAC,
        "time": "7",
        "rssi": "-60",
        "range": None,
    }
    rejects = sorted(
        (row["upload_id"], row["reason"])
        for row in read_output_json(tmp_path / "upload_quarantine")
    )
    assert rejects == [(1, "bad_mac"), (1, "bad_time"), (1, "no_reading")]


def test_validation_writes_a_finding_for_each_invalid_line(spark, tmp_path):
    texts = [
        make_log_line(MAC, 7, "p1"),
        "",
        "",
        make_log_line(MAC.upper(), 7, "p9"),
        make_log_line(MAC, 7, "p9"),
    ]
    lines = [(line_no, "first.log", text) for line_no, text in enumerate(texts)]
    run_validation(
        make_input_df("log_lines", lines),
        make_input_df("probes", [("p1",)]),
        str(tmp_path),
    )
    expected_statuses = ["blank", "blank", "odd_mac", "unknown_probe"]
    findings = spark.read.parquet(f"{tmp_path}/line_findings")
    assert collect_sorted_rows(findings) == [
        (*line, status) for line, status in zip(lines[1:], expected_statuses)
    ]


def test_audit_flags_failed_checks_for_each_invalid_record(spark, tmp_path):
    records = [
        *(
            make_visit_record("sound", 0, 10),
            make_visit_record("sound", 311, 10),
            make_visit_record(None, 0, 10),
            make_visit_record("backwards", 9, -1),
        ),
        *(
            make_visit_record("repeated", 0, 10),
            make_visit_record("repeated", 0, 10, loaded=5),
            ("wrong_stay", 0, 10, 3, 1, to_naive_timestamp(0)),
        ),
        *(
            make_visit_record("conflicting", 0, 10),
            make_visit_record("conflicting", 0, 20),
        ),
        *(
            make_visit_record("too_close", 0, 3 * DAY),
            make_visit_record("too_close", 3 * DAY + 300, 1),
            make_visit_record("too_close", 5, 1, shop_id=2),
        ),
    ]
    run_audit(make_input_df("visit_records", records), str(tmp_path))
    findings = spark.read.parquet(f"{tmp_path}/visit_findings").collect()
    assert len(findings) == 7
    for row in findings:
        assert [name for name, value in row.asDict().items() if value is True] == [
            row.mac or "incomplete"
        ]


def test_compacted_table_passes_audit_and_row_counts_reconcile(
    spark, odd_dir, tmp_path
):
    records = load_records(spark, odd_dir)
    visits = run_compaction(records, str(tmp_path))
    assert find_invalid_records(visits).isEmpty()
    quarantined_count = spark.read.parquet(f"{tmp_path}/visit_quarantine").count()
    assert (
        0
        < quarantined_count
        == records.count() - sum(visit.n_rows for visit in visits.collect())
    )

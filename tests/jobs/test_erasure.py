"""Tests for the device erasure job. The MAC addresses and malformed lines are synthetic."""

import re
from collections import defaultdict

import pytest

from storetide.jobs import erasure
from storetide.sources.tables import read_table
from tests.builders import (
    to_naive_timestamp,
    make_df,
    make_log_line,
    make_visit_record,
    write_data_folder,
)
from tests.support import collect_sorted_rows

ANNA = "a4:00:00:00:00:0a"
BEN = "a4:00:00:00:00:0b"
GUEST = "a4:00:00:00:00:0c"


@pytest.fixture
def devices():
    return make_df(
        "mac string", zip([ANNA.upper(), ANNA, BEN.replace(":", "-"), "a4:00", None])
    )


@pytest.fixture
def data_dir(tmp_path_factory):
    readings = [(GUEST, "1"), (ANNA, "2"), None, (None, "3"), (BEN, "4"), (GUEST, "0")]
    readings = [reading and (*reading, "", "") for reading in readings]
    uploads = [(1, "p", to_naive_timestamp(0), None, readings)] * 2 + [
        (2, "p", to_naive_timestamp(0), None, readings[1:2]),
        (3, "p", to_naive_timestamp(10**6)),
    ]
    lines = [
        make_log_line(GUEST, 7),
        f"lost {ANNA} and ff{BEN.replace(':', '：')}ff",
        make_log_line(ANNA.replace(":", "."), 7),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("stores"),
        probe_uploads=uploads,
        log_lines=[(line_no, "first.log", line) for line_no, line in enumerate(lines)],
        probe_log=[
            ("p", mac, "7", "", "", to_naive_timestamp(0))
            for mac in (" A4 00-00:00:00:0A", None, GUEST, GUEST)
        ],
        visit_records=[make_visit_record(BEN, 0, 5)],
    )


def test_erases_all_mac_formats_and_preserves_other_records_in_order(
    spark, devices, data_dir, tmp_path
):
    assert collect_sorted_rows(
        erasure.run_erasure(devices, data_dir, f"{tmp_path}/once")
    ) == [
        ("log_lines", "first.log", 2, 1, 2),
        ("probe_log", "1970-01-01", 3, 1, 1),
        ("probe_uploads", "1970-01-01", 8, 5, 2),
        ("visit_records", "1970-01-01", 0, 1, 1),
    ]
    uploads = spark.read.parquet(f"{tmp_path}/once/probe_uploads.parquet")
    assert uploads.dtypes == read_table(spark, data_dir, "probe_uploads").dtypes
    expected = [(1, ["1", None, "3", "0"])] * 2 + [(2, []), (3, None)]
    assert collect_sorted_rows(uploads, "upload_id", "readings.seen_time") == expected
    rerun_receipt = erasure.run_erasure(
        devices, f"{tmp_path}/once", f"{tmp_path}/twice"
    )
    assert collect_sorted_rows(rerun_receipt, "kept", "erased") == [
        (2, 0),
        (3, 0),
        (8, 0),
    ]


def test_line_with_multiple_device_matches_is_counted_once(
    devices, tmp_path_factory, tmp_path
):
    lines = [f"{ANNA} is {ANNA.upper()}, not {BEN}"] * 2 + [GUEST]
    log_lines = [(line_no, "first.log", line) for line_no, line in enumerate(lines)]
    input_dir = write_data_folder(
        tmp_path_factory.mktemp("stores"),
        log_lines=log_lines,
        probe_uploads=[],
        probe_log=[],
        visit_records=[],
    )
    assert collect_sorted_rows(
        erasure.run_erasure(devices, input_dir, str(tmp_path))
    ) == [("log_lines", "first.log", 1, 2, 2)]


def test_incomplete_erasure_invalidates_previous_receipt(
    spark, devices, data_dir, tmp_path, monkeypatch
):
    expected = collect_sorted_rows(
        erasure.run_erasure(devices, data_dir, str(tmp_path))
    )
    assert collect_sorted_rows(erasure.read_receipt(spark, str(tmp_path))) == expected
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="still names"
    ):
        patch.setattr(erasure, "_without", lambda df, *_: df)
        erasure.run_erasure(devices, data_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        erasure.read_receipt(spark, str(tmp_path))
    assert (
        collect_sorted_rows(erasure.run_erasure(devices, data_dir, str(tmp_path)))
        == expected
    )


def test_rejects_output_path_that_resolves_to_input(devices, data_dir, tmp_path):
    (tmp_path / "link").symlink_to(data_dir)
    with pytest.raises(ValueError, match="folder of their own"):
        erasure.run_erasure(devices, data_dir, f"file://{tmp_path}/link/")


def test_receipt_matches_reference_on_edge_case_tables(spark, odd_rows, odd_dir):
    def normalize(text):
        return re.sub("[ :：-]", "", text or "").lower()

    staff_macs = {
        normalize(mac) for mac, kind in odd_rows["device_labels"] if kind == "staff"
    }
    records = [("log_lines", row[1], row[2]) for row in odd_rows["log_lines"]]
    records += [("probe_log", row[5].date(), row[1]) for row in odd_rows["probe_log"]]
    records += [
        ("visit_records", row[5].date(), row[0]) for row in odd_rows["visit_records"]
    ]
    records += [
        ("probe_uploads", row[2].date(), r and r[0])
        for row in odd_rows["probe_uploads"]
        for r in row[4] or ()
    ]
    matches_by_partition = defaultdict(list)
    for table, partition, text in records:
        matches_by_partition[table, str(partition)].append(
            {mac for mac in staff_macs if mac in normalize(text)}
        )
    expected = [
        (
            *key,
            matches.count(set()),
            sum(map(bool, matches)),
            len(set().union(*matches)),
        )
        for key, matches in matches_by_partition.items()
    ]
    assert collect_sorted_rows(erasure.erase_devices(spark, odd_dir)) == sorted(
        expected
    )

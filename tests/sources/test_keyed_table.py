"""Test atomic, idempotent upserts into keyed tables."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from storetide.session import default_settings
from storetide.sources.keyed_table import CounterTable, KeyedTable
from tests.builders import make_df
from tests.support import get_file_mtimes, collect_sorted_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def stored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=3)
    table.commit(0, make_df(SCHEMA, [("a", 1), ("b", 2)]))
    return table


@pytest.mark.parametrize("split", [False, True])
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, split
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        F.ascii("key") % 2 if split else None,
        merge_every=2,
    )
    table.commit(0, make_df(SCHEMA, [("a", 1), ("b", 2)]))
    rng, expected, history = random.Random(1), {"a": 1, "b": 2}, {}
    for version in range(10, 80, 10):
        history[version] = dict(expected)
        rows = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([*"abcde", None], 3)
        ]
        table.commit(version, make_df(f"{SCHEMA}, deleted boolean", rows))
        expected |= {key: None if deleted else n for key, n, deleted in rows}
        expected = {key: n for key, n in expected.items() if n}
        assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(table.read(before=70))) == history[70]
    assert (
        len(
            {
                file.split(str(tmp_path))[1].split("/")[1]
                for file in table.read().inputFiles()
            }
        )
        <= 4
    )


def test_compacted_directories_are_deleted_at_next_compaction_only_by_their_writer(
    spark, stored, tmp_path
):
    second_writer = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=3)
    for version in range(1, 7):
        second_writer.commit(version, make_df(SCHEMA, [("a", version)]))
    assert sorted(int(folder.name[:20]) for folder in tmp_path.glob("*-changes-*")) == [
        0,
        3,
        4,
        5,
        6,
    ]
    assert collect_sorted_rows(stored.read()) == [("a", 6), ("b", 2)]


def test_partitioned_table_reads_only_matching_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], split_by=length("key"))
    table.commit(0, make_df(SCHEMA, [("a", 1), ("bb", 2), ("ccc", 3)]))
    next(tmp_path.glob("*/part=2/part-*")).write_text("unreadable")
    table.add(1, make_df(SCHEMA, [("a", 5), ("dddd", 7)]))
    assert collect_sorted_rows(
        table.read(matching=make_df("key string", [("a",), ("ccc",)]))
    ) == [("a", 6), ("ccc", 3)]
    assert collect_sorted_rows(table.read(matching=make_df("key string", []))) == []


def test_replayed_version_is_not_written(stored, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    assert not stored.commit(0, make_df(SCHEMA, [("a", 9)]))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_commit_without_success_marker_is_ignored(stored, tmp_path):
    stored.commit(1, make_df(SCHEMA, [("a", 8), ("c", 8)]))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert (stored.version(), collect_sorted_rows(stored.read())) == (
        0,
        [("a", 1), ("b", 2)],
    )
    with pytest.raises(LookupError):
        stored.changes(1)
    assert stored.commit(1, make_df(SCHEMA, [("a", 9)]))
    assert collect_sorted_rows(stored.read()) == [("a", 9), ("b", 2)]


def test_commit_succeeds_when_cluster_disables_success_markers(spark, stored):
    with default_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        stored.commit(1, make_df(SCHEMA, [("a", 9)]))
    assert stored.version() == 1


def test_filtered_read_returns_latest_rows(stored):
    stored.commit(1, make_df(SCHEMA, [("a", 9)]))
    assert collect_sorted_rows(stored.read(where=col("key") == "a")) == [("a", 9)]
    assert collect_sorted_rows(
        stored.read(matching=make_df("key string", [("a",), ("a",), ("z",)]))
    ) == [("a", 9)]


def test_add_writes_only_affected_keys(stored):
    stored.add(1, make_df(SCHEMA, [("a", 5), ("c", 7)]))
    assert collect_sorted_rows(stored.changes(1), "key", "n") == [("a", 6), ("c", 7)]


def test_counter_increments_apply_exactly_once_across_compactions(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=2)
    for version in (0, 1, 2, 2, 3):
        counters.commit(version, make_df(SCHEMA, [("a", 1)]))
    assert collect_sorted_rows(counters.read()) == [("a", 4)]

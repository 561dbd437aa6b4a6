"""Tests for incrementally loaded tables, including replays and recovery from interrupted commits."""

import random

import pytest
from pyspark.sql.functions import col

from storetide.catalog import load_reference_sql
from storetide.functions.clock import timestamp_ntz_literal
from storetide.jobs import nightly
from storetide.jobs.visit_upkeep import PooledVisitTable, run_merge, run_repair
from storetide.plans.records import load_records
from storetide.rules import DAY
from tests.brute_force import group_by_key, compute_expected_visits
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    probe_log,
    make_visit_record,
    sightings,
    make_input_df,
    write_data_folder,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    total_input_records,
)


def undo_last_commit(table_dir):
    """Remove the last commit's _SUCCESS marker to simulate a failure just before it completed."""
    (max(table_dir.iterdir()) / "_SUCCESS").unlink()


@pytest.mark.parametrize(
    "run, query, last_written",
    [
        (nightly.run_registry, nightly.customer_registry_upsert, "customers"),
        (nightly.run_shop_days, nightly.shop_day_report_incremental, "shop_days"),
    ],
)
def test_nightly_loads_recover_from_interruption_and_are_idempotent(
    spark, odd_dir, tmp_path, run, query, last_written
):
    records = load_records(spark, odd_dir)
    run(
        records.filter(
            col("loaded_at")
            <= timestamp_ntz_literal(to_naive_timestamp(MONDAY + 20 * DAY))
        ),
        str(tmp_path),
        batches=2,
    )
    undo_last_commit(tmp_path / last_written)
    assert_matches_sql(
        run(records, str(tmp_path), batches=2), load_reference_sql(query), odd_dir
    )
    mtimes_before = get_file_mtimes(tmp_path)
    run(records, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("run", [nightly.run_registry, nightly.run_shop_days])
def test_split_load_and_backfill_match_single_run(tmp_path, run):
    first_half = [
        make_visit_record("a", 0, 60, loaded=5),
        make_visit_record("a", DAY, 60, loaded=9),
    ]
    second_half = [
        make_visit_record("a", DAY, 500, loaded=9),
        make_visit_record("b", DAY, 60, shop_id=2, loaded=9),
    ]
    backfill_records = [make_visit_record("c", 0, 60, loaded=5)]

    def run_and_collect(records, subdir, **options):
        return collect_sorted_rows(
            run(
                make_input_df("visit_records", records),
                f"{tmp_path}/{subdir}",
                **options,
            )
        )

    run_and_collect(first_half, "split")
    assert run_and_collect(second_half, "split") == run_and_collect(
        first_half + second_half, "whole"
    )
    all_records = first_half + second_half + backfill_records
    assert run_and_collect(all_records, "split", backfill=True) == run_and_collect(
        all_records, "everything"
    )


def test_late_arriving_visit_reclassifies_new_customer_as_returning(tmp_path):
    records = [
        make_visit_record("a", DAY, 60, loaded=1),
        make_visit_record("a", 0, 60, loaded=2),
        make_visit_record("a", 0, 0, loaded=3),
    ]

    def count_new_and_returning(n_loads):
        report = nightly.run_shop_days(
            make_input_df("visit_records", records[:n_loads]), str(tmp_path)
        )
        return [
            row[1:]
            for row in collect_sorted_rows(report, "visit_date", "new_num", "old_num")
        ]

    assert [count_new_and_returning(n_loads) for n_loads in (1, 2, 3)] == [
        [(1, 0)],
        [(1, 0), (0, 1)],
        [(0, 0), (1, 0)],
    ]


def test_shop_day_report_does_not_reread_newly_committed_visits(
    spark, tmp_path, metrics_of
):
    records = [
        make_visit_record(f"mac{n % 50}", 100 * n, 60, loaded=100 * n // DAY)
        for n in range(4 * DAY // 100)
    ]
    data_dir = write_data_folder(tmp_path, visit_records=records)
    task_metrics = metrics_of(
        lambda: nightly.shop_day_report_incremental(spark, data_dir)
    )
    assert total_input_records(task_metrics) < 4.2 * len(records)


@pytest.mark.parametrize("unfinished", [[], ["shop_days", "shop_customers"]])
def test_report_handles_updated_duplicate_and_incomplete_visits_with_or_without_interruption(
    spark, tmp_path, unfinished
):
    initial = [
        make_visit_record("a", 0, 60),
        make_visit_record("a", 900, 1200),
        make_visit_record("b", 0, 60),
        make_visit_record("c", 0, 300),
        make_visit_record("d", 0, 0),
    ]
    updated = [
        make_visit_record("a", 0, 0, loaded=1),
        make_visit_record("b", 0, -20, loaded=1),
        make_visit_record("d", 0, 20, loaded=1),
    ]
    stale = [
        make_visit_record("c", 0, 9000, loaded=-1),
        make_visit_record("d", 0, 10, loaded=1),
    ]
    incomplete = [
        make_visit_record(None, 0, 60),
        ("e", None, 9, 9, 1, to_naive_timestamp(1)),
        ("e", 0, 9, None, 1, to_naive_timestamp(1)),
    ]
    null_shop = [make_visit_record("f", 0, 60, shop_id=None)]
    report = nightly.ShopDayReport(spark, str(tmp_path))
    report.apply(make_input_df("visit_records", initial + null_shop))
    report.apply(
        make_input_df("visit_records", 2 * (updated + stale + incomplete + null_shop))
    )
    for table_name in unfinished:
        undo_last_commit(tmp_path / table_name)
    report.apply(make_input_df("visit_records", []))
    expected = [(1, 0.6, 0.2, 300.0, 3, 0, 5), (None, 1.0, 0.0, 60.0, 1, 0, 1)]
    assert collect_sorted_rows(report.read().drop("visit_date")) == expected
    assert report.visits.version() == 2
    assert collect_sorted_rows(report.visits.changes(2), "mac", "stay_time") == [
        ("a", 0),
        ("b", -20),
        ("d", 20),
        ("f", 60),
    ]
    assert collect_sorted_rows(report.customers.changes(2), "mac") == [
        ("b",),
        ("d",),
        ("f",),
    ]


def test_merge_extends_combines_and_inserts_visits_idempotently(tmp_path):
    existing_visits = [
        make_visit_record("joined", 0, 100),
        make_visit_record("joined", 700, 100),
        make_visit_record("kept", 0, 100),
        make_visit_record("longer", 500, 0),
    ]
    log = probe_log(joined=[400], kept=[50], longer=[200], new=[9])

    def merge(log_batch):
        return collect_sorted_rows(
            run_merge(
                make_input_df("visit_records", existing_visits),
                log_batch,
                make_input_df("probes", [("p1", 1)]),
                str(tmp_path),
            )
        )

    expected = [
        (1, "joined", 0, 800, 800, "updated"),
        (1, "kept", 0, 100, 100, "kept"),
        (1, "longer", 200, 500, 300, "updated"),
        (1, "new", 9, 9, 0, "inserted"),
    ]
    assert merge(log) == expected
    undo_last_commit(tmp_path / "shop_visits")
    assert merge(log) == merge(log) == expected
    assert merge(probe_log(joined=[1100])) == [
        (1, "joined", 0, 1100, 1100, "updated"),
        *expected[1:],
    ]


def test_out_of_order_loads_and_their_change_sets_match_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    table = PooledVisitTable(spark, str(tmp_path))
    replica = {}
    events = [(f"mac{rng.randrange(8)}", rng.randrange(8000)) for _ in range(240)]
    for load_index in range(3):
        for mac, in_time, _, old_out_time, new_out_time in table.apply_load(
            load_index + 1, sightings(**group_by_key(events[load_index::3]))
        ).collect():
            assert replica.get((mac, in_time)) == old_out_time
            replica[mac, in_time] = new_out_time
    expected = compute_expected_visits(group_by_key(events))
    assert_same_rows(table.visits.read().collect(), expected)
    assert {
        key: out_time for key, out_time in replica.items() if out_time is not None
    } == {visit[:2]: visit[2] for visit in expected}


def test_repair_is_idempotent_and_rejects_skipped_loads(tmp_path):
    changes = collect_sorted_rows(
        run_repair(probe_log(a=[1, 2]), str(tmp_path), load_no=1)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(run_repair(probe_log(a=[1, 2]), str(tmp_path), load_no=1))
        == changes
    )
    assert changes == [("a", 1, "insert", None, 2)]
    with pytest.raises(ValueError, match="next load is 2"):
        run_repair(probe_log(a=[3]), str(tmp_path), load_no=3)
    assert get_file_mtimes(tmp_path) == mtimes_before

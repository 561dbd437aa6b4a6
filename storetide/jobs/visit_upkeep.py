"""Incrementally update a visit table with new and late-arriving sightings, without reprocessing the old log.

A stored visit can substitute for its source sightings, since consecutive sightings were at most one gap
apart. New sightings are therefore merged with the stored intervals, filtered to the same devices and to visits
ending no earlier than one gap before the earliest new sighting. This lets the scan skip the files of older visits.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from storetide.functions.clock import timestamp_ntz_literal
from storetide.functions.fields import is_filled
from storetide.operators.buckets import earliest
from storetide.operators.changes import diff_visits
from storetide.operators.sessions import (
    to_point_intervals,
    merge_intervals,
    sessionize,
    stay_time,
)
from storetide.plans.records import join_shop_probes, extract_sightings
from storetide.rules import VISIT_GAP
from storetide.sources import schemas
from storetide.sources.keyed_table import KeyedTable
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table, write_table_once


class ShopVisitTable:
    """Visits per shop and MAC address. ``change_kind`` records the last change applied to each row."""

    _DEVICE = ["shop_id", "mac"]

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: int = VISIT_GAP
    ) -> None:
        schema = f"shop_id bigint, {schemas.VISIT_SCHEMA}, change_kind string"
        self.visits = KeyedTable(
            spark, f"{output_dir}/shop_visits", schema, [*self._DEVICE, "in_time"]
        )
        self.gap = gap

    def start_from(self, records: DataFrame) -> None:
        """Bootstrap a table with no commits from the valid stored visits, keeping the latest ``out_time`` per key."""
        initial_visits = (
            records.filter(is_filled("mac") & (col("in_time") <= col("out_time")))
            .groupBy(*self.visits.keys)
            .agg(F.max("out_time").alias("out_time"))
        )
        self.visits.commit(
            0, initial_visits.select("*", stay_time(), lit("kept").alias("change_kind"))
        )

    def merge(self, shop_sightings: DataFrame) -> None:
        """In one commit, insert new visits, update extended ones and delete those merged into another visit.

        The first merge scans the full table, because imported visits may overlap each other.
        """
        version = self.visits.version() or 0
        existing = (
            _find_candidate_visits(self.visits, shop_sightings, self._DEVICE, self.gap)
            if version
            else self.visits.read()
        )
        changes = _compute_merge_changes(
            existing, shop_sightings, self._DEVICE, self.gap
        )
        change_kind = when(col("stored") > 0, "updated").otherwise("inserted")
        self.visits.commit(
            version + 1,
            _changes_to_upserts(changes).withColumn("change_kind", change_kind),
        )


class PooledVisitTable:
    """Visits per MAC address across all probes, with a change set per load for downstream replicas."""

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: int = VISIT_GAP
    ) -> None:
        self.visits = KeyedTable(
            spark,
            f"{output_dir}/pooled_visits",
            schemas.VISIT_SCHEMA,
            ["mac", "in_time"],
        )
        self.output_dir = output_dir
        self.gap = gap

    def start_from(self, sightings: DataFrame) -> None:
        """Bootstrap a table with no commits by sessionizing ``sightings``."""
        self.visits.commit(0, sessionize(sightings, gap=self.gap))

    def apply_load(self, load_no: int, sightings: DataFrame) -> DataFrame:
        """Write the load's change set to ``changes/<load_no>``, apply it, and return it.

        Loads are numbered consecutively from 1. Reapplying a load returns its stored change set.
        """
        last_load_no = self.visits.version() or 0
        if not 1 <= load_no <= last_load_no + 1:
            raise ValueError(f"the next load is {last_load_no + 1}, got {load_no}")
        existing = _find_candidate_visits(self.visits, sightings, ["mac"], self.gap)
        merge_changes = _compute_merge_changes(existing, sightings, ["mac"], self.gap)
        change_set = merge_changes.select(
            "mac", "in_time", "change_kind", "old_out_time", "new_out_time"
        )
        written_changes = write_table_once(
            change_set, f"{self.output_dir}/changes/{load_no}"
        )
        self.visits.commit(load_no, _changes_to_upserts(written_changes))
        return written_changes


def build_visit_upserts(
    visits: KeyedTable, sightings: DataFrame, keys: list[str], gap: int
) -> DataFrame:
    """Build the upsert rows that merge ``sightings`` into a visit table, each with its ``old_out_time``."""
    return _changes_to_upserts(
        _compute_merge_changes(
            _find_candidate_visits(visits, sightings, keys, gap), sightings, keys, gap
        )
    )


def _find_candidate_visits(
    visits: KeyedTable, sightings: DataFrame, keys: list[str], gap: int
) -> DataFrame:
    """Read the visits that ``sightings`` may affect. Filtering on ``out_time`` is safe because it never decreases."""
    is_recent = col("out_time") >= earliest(sightings, col("t") - gap)
    return visits.read(where=is_recent, matching=sightings.select(*keys).distinct())


def _compute_merge_changes(
    existing: DataFrame, sightings: DataFrame, keys: list[str], gap: int
) -> DataFrame:
    """Merge ``sightings`` into ``existing`` and return the diff; ``stored`` counts the old visits in a merged row."""
    interval_cols = [*keys, "in_time", "out_time"]
    existing_intervals = existing.select(*interval_cols, lit(1).alias("stored"))
    incoming_intervals = to_point_intervals(sightings).select(
        *interval_cols, lit(0).alias("stored")
    )
    return diff_visits(
        existing,
        merge_intervals(
            existing_intervals.unionByName(incoming_intervals),
            keys,
            gap,
            totals=["stored"],
        ),
        keys,
    )


def _changes_to_upserts(changes: DataFrame) -> DataFrame:
    """Convert a change set to upserts and tombstones.

    A tombstone keeps the deleted visit's ``out_time``, so a filter on that column selects both together.
    """
    upserts = changes.withColumn("out_time", coalesce("new_out_time", "old_out_time"))
    return upserts.withColumns(
        {"stay_time": stay_time(), "deleted": col("change_kind") == "delete"}
    )


def run_merge(
    records: DataFrame,
    log: DataFrame,
    probes: DataFrame,
    output_dir: str,
    gap: int = VISIT_GAP,
) -> DataFrame:
    """Merge a batch of log records into ``shop_visits``, bootstrapping it from ``records`` on the first run."""
    table = ShopVisitTable(log.sparkSession, output_dir, gap)
    table.start_from(records)
    table.merge(join_shop_probes(extract_sightings(log), probes))
    return table.visits.read()


def run_repair(
    log: DataFrame, output_dir: str, load_no: int, gap: int = VISIT_GAP
) -> DataFrame:
    """Apply one load of the log to ``pooled_visits``, and write its change set to ``changes``."""
    return PooledVisitTable(log.sparkSession, output_dir, gap).apply_load(
        load_no, extract_sightings(log)
    )


def merge_log_into_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the probe log into the stored visits and return the updated table.

    One row per visit of a mac to a shop_id, with in_time, out_time and stay_time. change_kind is 'kept',
    'updated' or 'inserted'. A visit spanning the log cutoff is merged into a single row.
    """
    records, log, probes = (
        read_table(spark, data_dir, name)
        for name in ("visit_records", "probe_log", "probes")
    )
    return run_merge(records, log, probes, new_scratch_path(spark, "merge"))


def repair_visits_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit inserts, updates and deletes from the last 24 hours of received data, including late sightings.

    One row per changed visit, keyed by mac and in_time, with change_kind, old_out_time and new_out_time.
    Downstream replicas need only these rows to stay in sync.
    """
    log = read_table(spark, data_dir, "probe_log")
    output_dir = new_scratch_path(spark, "repair")
    max_received_at = log.agg(F.max("received_at")).first()[0]
    is_recent = (
        col("received_at")
        > timestamp_ntz_literal(max_received_at - timedelta(hours=24))
        if max_received_at
        else lit(True)
    )
    PooledVisitTable(spark, output_dir).start_from(
        extract_sightings(log.filter(~is_recent))
    )
    return run_repair(log.filter(is_recent), output_dir, load_no=1)

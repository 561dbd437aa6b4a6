"""Stream raw probe uploads into hourly metrics per shop.

A probe that was offline delivers its backlog hours later, and all of it must be counted, so no watermark is used.
Instead, each batch upserts into the cleaned log and the visits table, and the resulting deltas are applied to the
report. Each table uses the batch ID as its version and is computed from what the upstream tables committed under that
version, so a restart between any two commits neither loses nor duplicates data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.clock import epoch_day, epoch_seconds, floor_to
from storetide.functions.stays import is_bounce, is_deep_visit, is_entry
from storetide.jobs.intake import normalise_valid_readings, validate_readings
from storetide.jobs.visit_upkeep import build_visit_upserts
from storetide.operators.sessions import stay_time
from storetide.rules import HOUR, VISIT_GAP
from storetide.session import persisted
from storetide.sources import schemas
from storetide.sources.keyed_table import KeyedTable
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table
from storetide.streaming.live_log import deduplicate_stream
from storetide.streaming.replay import ReplayFeed, replay
from storetide.streaming.sinks import make_batch_folder_writer, start_table_updates

_DEVICE = ["shop_id", "mac"]
_COUNTERS = (
    "flow",
    "visit_num",
    "entries",
    "jump_num",
    "deep_num",
    "new_num",
    "leave_num",
)


class HourlyTables:
    """The cleaned log, visits, customer first-entry and hourly report tables, in commit order."""

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: int = VISIT_GAP
    ) -> None:
        def make_table(
            name: str, columns: str, *keys: str, time_col: str | None = None
        ) -> KeyedTable:
            partition = epoch_day(time_col) if time_col else None
            return KeyedTable(
                spark,
                f"{output_dir}/{name}",
                f"shop_id bigint, {columns}",
                ["shop_id", *keys],
                partition,
            )

        reading_keys = "hour_start", "probe_id", "mac", "t", "rssi", "range_m"
        report_ddl = ", ".join(f"{name} bigint" for name in ("hour_start", *_COUNTERS))
        self.log = make_table(
            "readings",
            f"hour_start bigint, {schemas.SIGHTING_SCHEMA}",
            *reading_keys,
            time_col="hour_start",
        )
        self.visits = make_table(
            "upload_visits",
            f"{schemas.VISIT_SCHEMA}, old_out_time bigint",
            "mac",
            "in_time",
        )
        self.customers = make_table(
            "first_entries",
            "mac string, first_in bigint, former_first_in bigint",
            "mac",
        )
        self.report = make_table(
            "shop_hours",
            f"{report_ddl}, in_rate double",
            "hour_start",
            time_col="hour_start",
        )
        self.gap = gap

    def apply(self, version: int, readings: DataFrame) -> None:
        """Apply one batch of cleaned readings, which must include shop_id, to all four tables."""
        incoming = readings.withColumn("hour_start", floor_to("t", HOUR)).select(
            *self.log.keys
        )
        device_hour_keys = [*_DEVICE, "hour_start"]
        existing = self.log.read(
            before=version, matching=incoming.select(*device_hour_keys).distinct()
        )
        self.log.commit(version, incoming.distinct().subtract(existing))
        new_readings = self.log.changes(version)
        self.visits.commit(
            version, build_visit_upserts(self.visits, new_readings, _DEVICE, self.gap)
        )
        visit_changes = self.visits.changes(version)
        self.customers.commit(version, self._earlier_first_entries(visit_changes))

        deltas = (
            new_readings.select(*device_hour_keys)
            .subtract(existing.select(*device_hour_keys))
            .withColumn("flow", lit(1))
        )
        delta_dfs = [
            _compute_visit_deltas(visit_changes),
            _compute_first_entry_deltas(self.customers.changes(version)),
        ]
        for delta_df in delta_dfs:
            deltas = deltas.unionByName(
                delta_df.withColumn("hour_start", floor_to("t", HOUR)), True
            )
        increments = (
            deltas.groupBy(*self.report.keys)
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS))
            .filter(greatest(*(F.abs(name) for name in _COUNTERS)) > 0)
        )
        self.report.add(
            version, increments, [try_divide("entries", "flow").alias("in_rate")]
        )

    def _earlier_first_entries(self, visit_changes: DataFrame) -> DataFrame:
        """Return customers with a new or earlier first entry. Visits only grow, so a first entry never gets later."""
        entries = visit_changes.filter(is_entry() & ~col("deleted"))
        first_entries = entries.groupBy(*_DEVICE).agg(
            F.min("in_time").alias("first_in")
        )
        existing = self.customers.read(matching=first_entries.select(*_DEVICE))
        existing = existing.selectExpr(*_DEVICE, "first_in AS former_first_in")
        return first_entries.join(existing, _DEVICE, "left").filter(
            "former_first_in IS NULL OR first_in < former_first_in"
        )


def _compute_visit_deltas(visit_changes: DataFrame) -> DataFrame:
    """Return signed counts at times ``t`` that retract each changed visit's old version and add its new one."""
    arrival_sign = when(col("arrives"), col("sign"))
    return (
        visit_changes.selectExpr(
            "shop_id",
            "in_time",
            "stack(2, old_out_time, -1, if(deleted, null, out_time), 1) AS (out_time, sign)",
        )
        .filter(col("out_time").isNotNull())
        .select(
            "shop_id",
            "sign",
            stay_time(),
            expr("stack(2, in_time, true, out_time, false) AS (t, arrives)"),
        )
        .select(
            "shop_id",
            "t",
            arrival_sign.alias("visit_num"),
            when(is_entry(), arrival_sign).alias("entries"),
            when(is_bounce(), arrival_sign).alias("jump_num"),
            when(is_deep_visit(), arrival_sign).alias("deep_num"),
            when(~col("arrives"), col("sign")).alias("leave_num"),
        )
    )


def _compute_first_entry_deltas(customer_changes: DataFrame) -> DataFrame:
    return customer_changes.selectExpr(
        "shop_id", "stack(2, former_first_in, -1, first_in, 1) AS (t, new_num)"
    ).dropna()


def start_hourly_reports(
    uploads: DataFrame,
    probes: DataFrame,
    output_dir: str,
    every: str | None = None,
    gap: int = VISIT_GAP,
) -> list[StreamingQuery]:
    """Start a stream that updates ``readings``, ``upload_visits`` and the ``shop_hours`` report from raw uploads.

    Upload IDs are tracked in the streaming state, so only the first delivery of an upload is processed. Readings that
    are invalid or come from a probe without a shop go to ``reading_quarantine``, with their upload_id and reason.
    """
    tables = HourlyTables(uploads.sparkSession, output_dir, gap)
    write_quarantine = make_batch_folder_writer(
        uploads.sparkSession, f"{output_dir}/reading_quarantine"
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        new_uploads = batch.filter("is_unseen IS NULL").join(
            batch.filter("is_unseen"), "upload_id", "left_semi"
        )
        readings = validate_readings(new_uploads).join(
            probes.select("probe_id", "shop_id"), "probe_id", "left"
        )
        readings = readings.withColumn(
            "reason", coalesce("reason", when(isnull("shop_id"), "no_shop"))
        )
        with persisted(batch), persisted(readings):
            write_quarantine(
                batch_id,
                readings.filter(col("reason").isNotNull()).drop("digits", "shop_id"),
            )
            tables.apply(batch_id, normalise_valid_readings(readings))

    unseen_ids = deduplicate_stream(uploads, ["upload_id"]).withColumn(
        "is_unseen", lit(True)
    )
    payloads = uploads.select("upload_id", "probe_id", "received_at", "readings")
    return [
        start_table_updates(
            tables.report,
            payloads.unionByName(unseen_ids, allowMissingColumns=True),
            process_batch,
            every,
        )
    ]


def stream_reports_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per shop by replaying the raw uploads, including late backlogs.

    Returns one row per shop_id and hour_start with a reading: devices detected (flow); visits started (visit_num),
    including entries, bounces (jump_num), deep visits (deep_num) and customers' first entries (new_num); visits ended
    (leave_num); and in_rate.
    """
    output_dir = new_scratch_path(spark, "live-hours")
    uploads = read_table(spark, data_dir, "probe_uploads")
    feed = ReplayFeed(
        uploads, epoch_seconds("received_at"), uploads.drop("geo").columns
    )
    replay(
        partial(
            start_hourly_reports,
            probes=read_table(spark, data_dir, "probes"),
            output_dir=output_dir,
        ),
        feed,
    )
    return HourlyTables(spark, output_dir).report.read()

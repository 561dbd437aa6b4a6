"""Real-time footfall: exact device counts per time window, and each device's latest sighting.

Counts are updated in every micro-batch without waiting for the window to close. Sightings that arrive too
late to be counted go to a folder named after the table, with the suffix ``_untimely``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from storetide.operators.joins import join_dimension
from storetide.plans.records import extract_sightings
from storetide.rules import MAX_DELAY
from storetide.sources import schemas
from storetide.sources.keyed_table import CounterTable, KeyedTable
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table
from storetide.streaming.live_log import (
    LiveLog,
    deduplicate_stream,
    load_probe_log_feed,
)
from storetide.streaming.replay import replay
from storetide.streaming.sinks import start_table_updates, make_idempotent_writer


def get_minute_footfall_table(spark: SparkSession, output_dir: str) -> CounterTable:
    """Return the output table of ``start_minute_footfall``."""
    return CounterTable(spark, f"{output_dir}/minutes", schemas.FLOW_SCHEMA, ["time"])


def start_minute_footfall(
    log: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Maintain distinct MAC counts in one-minute tumbling windows."""
    table = get_minute_footfall_table(log.sparkSession, output_dir)
    window = F.window("heard_at", "1 minute")
    live_log = LiveLog(log, f"{table.path}_untimely", max_delay)
    return [
        _start_device_counter(live_log, live_log.sightings, window, table, "num", every)
    ]


def get_crowd_table(spark: SparkSession, output_dir: str) -> CounterTable:
    """Return the output table of ``start_crowd_gauge``."""
    schema = "shop_id bigint, window_start bigint, devices bigint"
    return CounterTable(
        spark, f"{output_dir}/crowds", schema, ["shop_id", "window_start"]
    )


def start_crowd_gauge(
    log: DataFrame,
    probes: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Maintain distinct MAC counts per shop in 15-minute windows that slide every five minutes."""
    table = get_crowd_table(log.sparkSession, output_dir)
    window = F.window("heard_at", "15 minutes", "5 minutes")
    live_log = LiveLog(log, f"{table.path}_untimely", max_delay)
    shop_sightings_df = join_dimension(
        live_log.sightings, _get_probe_shop_lookup(probes), "probe_id"
    )
    return [
        _start_device_counter(
            live_log, shop_sightings_df, window, table, "devices", every
        )
    ]


def _get_probe_shop_lookup(probes: DataFrame) -> DataFrame:
    return probes.select("probe_id", "shop_id").dropna()


def _start_device_counter(
    live_log: LiveLog,
    sightings: DataFrame,
    window: Column,
    table: CounterTable,
    counter_col: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that increments each window's counter by the number of MACs new to it in each micro-batch."""
    *group_cols, window_start_col = table.keys
    new_devices_df = deduplicate_stream(sightings, [window, *group_cols, "mac"]).select(
        *group_cols, unix_seconds("window.start").alias(window_start_col)
    )

    def increment_counts(batch_id: int, batch_df: DataFrame) -> None:
        table.commit(
            batch_id, batch_df.groupBy(*table.keys).agg(count("*").alias(counter_col))
        )

    return live_log.start(
        new_devices_df,
        make_idempotent_writer(table, increment_counts),
        table.path,
        every,
        "update",
    )


def get_last_seen_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_last_seen``."""
    schema = "mac string, last_seen bigint, probe_id string, shop_id bigint"
    return KeyedTable(spark, f"{output_dir}/last_seen", schema, ["mac"])


def start_last_seen(
    log: DataFrame, probes: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the latest sighting per MAC regardless of lateness, breaking ties by the smallest non-null probe_id."""
    table = get_last_seen_table(log.sparkSession, output_dir)
    sort_key = struct(
        (-col("t")).alias("age"), isnull("probe_id").alias("unnamed"), "probe_id"
    )
    latest_df = (
        extract_sightings(log)
        .groupBy("mac")
        .agg(F.min(sort_key).alias("best"))
        .select("mac", (-col("best.age")).alias("last_seen"), "best.probe_id")
    )

    def upsert(batch_id: int, batch_df: DataFrame) -> None:
        table.commit(
            batch_id,
            join_dimension(
                batch_df, _get_probe_shop_lookup(probes), "probe_id", "left"
            ),
        )

    return [start_table_updates(table, latest_df, upsert, every)]


def stream_footfall_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact device count for each clock minute of the probe log stream.

    Returns one row per minute with an on-time sighting: its start time and num.
    """
    output_dir = new_scratch_path(spark, "live-footfall")
    replay(
        partial(start_minute_footfall, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return get_minute_footfall_table(spark, output_dir).read()


def stream_shop_footfall_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices per shop in 15-minute windows that slide every five minutes.

    Returns one row per shop_id and window_start with an on-time sighting, with the exact number of devices.
    """
    output_dir = new_scratch_path(spark, "crowd-gauge")
    probes_df = read_table(spark, data_dir, "probes")
    replay(
        partial(start_crowd_gauge, probes=probes_df, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return get_crowd_table(spark, output_dir).read()


def stream_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when each device was last seen.

    Returns one row per mac: last_seen, the probe_id of that sighting, and the probe's shop_id.
    """
    output_dir = new_scratch_path(spark, "last-seen")
    probes_df = read_table(spark, data_dir, "probes")
    replay(
        partial(start_last_seen, probes=probes_df, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return get_last_seen_table(spark, output_dir).read()

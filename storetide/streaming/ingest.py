"""Streaming ingestion of log files and deduplication of re-sent sightings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, when, window
from pyspark.sql.streaming import StreamingQuery

from storetide.plans.records import SIGHTING_COLUMNS, cast_log_columns
from storetide.rules import MAX_DELAY
from storetide.sources.log_files import watch_log
from storetide.sources.schemas import SIGHTING_SCHEMA
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table
from storetide.streaming.live_log import (
    LiveLog,
    deduplicate_stream,
    load_probe_log_feed,
)
from storetide.streaming.replay import ReplayFeed, replay
from storetide.streaming.sinks import start_append_stream, make_batch_folder_writer

_UNIQUE_SIGHTING_SCHEMA = "probe_id string, mac string, t bigint"
_LINE_SCHEMA = f"{SIGHTING_SCHEMA}, file_name string, fault string, line_text string, status string"


def start_ingest(
    log_files: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append incoming log files to ``lines``, storing sightings as typed rows and other non-blank lines with raw text.

    ``log_files`` comes from ``watch_log``. Accepted and quarantined lines are two partitions of one table,
    so that each line is parsed once and a single commit covers both.
    """
    is_valid = col("fault").isNull()
    lines_df = cast_log_columns(log_files.filter(trim("line_text") != "")).select(
        *SIGHTING_COLUMNS,
        "file_name",
        "fault",
        when(~is_valid, col("line_text")).alias("line_text"),
        when(is_valid, "accepted").otherwise("quarantined").alias("status"),
    )
    return [
        start_append_stream(
            lines_df, f"{output_dir}/lines", every, partition_by=["status"]
        )
    ]


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sightings accepted by ``start_ingest``."""
    return _read_lines_by_status(spark, output_dir, "accepted").select(
        *SIGHTING_COLUMNS
    )


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined by ``start_ingest``."""
    return _read_lines_by_status(spark, output_dir, "quarantined").select(
        "file_name", "fault", "line_text"
    )


def _read_lines_by_status(
    spark: SparkSession, output_dir: str, status: str
) -> DataFrame:
    return (
        spark.read.schema(_LINE_SCHEMA)
        .parquet(f"{output_dir}/lines")
        .filter(col("status") == status)
    )


def start_deduplication(
    log: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Deduplicate on-time sightings by (probe_id, mac, t) and append them to ``sightings``.

    A null probe_id is written as ''. Sightings that are not on time go to ``untimely_sightings``.
    """
    live_log = LiveLog(log, f"{output_dir}/untimely_sightings", max_delay)
    path = f"{output_dir}/sightings"
    sightings_df = live_log.sightings.withColumn(
        "probe_id", coalesce("probe_id", lit(""))
    )
    # The window is redundant in the deduplication key, but lets the watermark evict state.
    deduped_df = deduplicate_stream(
        sightings_df, [window("heard_at", "1 minute"), "probe_id", "mac", "t"]
    ).drop("window")
    return [
        live_log.start(
            deduped_df,
            make_batch_folder_writer(log.sparkSession, path),
            path,
            every,
            "update",
        )
    ]


def read_unique_sightings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated sightings written by ``start_deduplication``."""
    return spark.read.schema(_UNIQUE_SIGHTING_SCHEMA).parquet(
        f"{output_dir}/sightings", recursiveFileLookup=True
    )


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of log files into a typed table, processing each line exactly once.

    Returns one row per accepted line, including duplicates: probe_id, mac, t, rssi and range_m.
    """
    output_dir = new_scratch_path(spark, "ingest")
    feed = ReplayFeed(
        read_table(spark, data_dir, "log_lines"),
        col("line_id"),
        ["line_text"],
        partial(watch_log, spark),
    )
    replay(partial(start_ingest, output_dir=output_dir), feed)
    return read_ingested(spark, output_dir)


def stream_dedup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the on-time sightings in the probe log stream.

    Returns one row per distinct probe_id, mac and t. Sightings outside the allowed delay go to a side output.
    """
    output_dir = new_scratch_path(spark, "deduplication")
    replay(
        partial(start_deduplication, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return read_unique_sightings(spark, output_dir)

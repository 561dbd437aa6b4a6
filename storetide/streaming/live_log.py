"""Shared helpers for probe log streaming jobs: late data handling, event time and deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.clock import epoch_seconds, within_seconds_after
from storetide.functions.fields import is_sighting
from storetide.plans.records import extract_sightings
from storetide.session import persisted
from storetide.sources.tables import read_table
from storetide.streaming.replay import ReplayFeed
from storetide.streaming.sinks import (
    BatchWriter,
    make_batch_folder_writer,
    read_watermark,
    start_foreach_batch,
)


def extract_on_time_sightings(log: DataFrame, max_delay: int) -> DataFrame:
    """Return the sightings received 0 to ``max_delay`` seconds after their event time, which is added as ``heard_at``.

    Lateness is based on each row's ``received_at``, so results don't depend on micro-batch boundaries.
    The watermark delay is one second longer, so it evicts state without dropping any rows, provided
    the log arrives in ``received_at`` order.
    """
    return (
        extract_sightings(log)
        .filter(within_seconds_after("received_at", "t", max_delay))
        .withColumn("heard_at", timestamp_seconds("t"))
        .withWatermark("heard_at", f"{max_delay + 1} seconds")
    )


@dataclass(frozen=True)
class LiveLog:
    """A probe ``log`` stream with a side output for the sightings that a job cannot count.

    The side output receives sightings outside the allowed delay, and on-time sightings that are behind the watermark
    because their file arrived out of order. They are stored unchanged so that batch jobs can process them.
    """

    log: DataFrame
    aside_path: str
    max_delay: int

    @property
    def sightings(self) -> DataFrame:
        """The watermarked stream of on-time sightings from which a job should derive its results."""
        return extract_on_time_sightings(self.log, self.max_delay)

    def start(
        self,
        results: DataFrame,
        writer: BatchWriter,
        path: str,
        every: str | None,
        mode: str,
    ) -> StreamingQuery:
        """Like ``start_foreach_batch``, but union ``results`` with the raw log to share micro-batches and watermark."""
        spark = self.log.sparkSession
        event_time = col("raw.seen_time").try_cast("bigint")
        side_output_writer = make_batch_folder_writer(spark, self.aside_path)

        def write_outputs(batch_id: int, batch_df: DataFrame) -> None:
            is_result = col("result").isNotNull()
            is_on_time = within_seconds_after(
                "raw.received_at", event_time, self.max_delay
            )
            is_behind_watermark = event_time < read_watermark(spark, path, batch_id - 1)
            with persisted(
                batch_df.filter(is_result | ~is_on_time | is_behind_watermark)
            ) as output_df:
                writer(batch_id, output_df.filter(is_result).select("result.*"))
                side_output_writer(
                    batch_id, output_df.filter(~is_result).select("raw.*")
                )

        raw_df = self.log.filter(is_sighting()).select(struct("*").alias("raw"))
        combined_df = results.select(struct("*").alias("result")).unionByName(
            raw_df, allowMissingColumns=True
        )
        return start_foreach_batch(combined_df, write_outputs, path, every, mode)


def deduplicate_stream(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a hot key to one task, whereas an aggregation combines
    them before the shuffle. The state holds each key's minimum and maximum batch timestamp, which Spark
    fixes per micro-batch and reuses on replay. They are equal only while the key has appeared in a single batch.
    """
    is_first = (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(*keys).agg(is_first).filter("is_first").drop("is_first")
    )


def load_probe_log_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    """Load the probe log as a replay feed ordered by ``received_at``, with the columns that the streaming jobs use."""
    log_df = read_table(spark, data_dir, "probe_log")
    return ReplayFeed(
        log_df,
        epoch_seconds("received_at"),
        ["probe_id", "mac", "seen_time", "received_at"],
    )

"""Alerts for probes that stop uploading, so that outages can be fixed promptly rather than found in a later report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import session_window, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.clock import epoch_seconds
from storetide.rules import MAX_SILENCE
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table
from storetide.streaming.replay import ReplayFeed, replay
from storetide.streaming.sinks import start_append_stream


def start_silence_alerts(
    uploads: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_silence: int = MAX_SILENCE,
) -> list[StreamingQuery]:
    """Append a row to ``alerts`` when a previously active probe has not uploaded for over ``max_silence`` seconds.

    Each probe's uploads are grouped into session windows, and an alert is emitted when a session closes. The
    watermark follows the latest upload from any probe, so a replay produces the same alerts, and no alert is
    emitted while all probes are inactive.
    """
    sessions_df = (
        uploads.select(
            "probe_id", timestamp_seconds(epoch_seconds("received_at")).alias("contact")
        )
        .withWatermark("contact", "1 second")
        .groupBy("probe_id", session_window("contact", f"{max_silence} seconds"))
        .agg(
            unix_seconds(F.min("contact")).alias("up_since"),
            unix_seconds(F.max("contact")).alias("silent_from"),
        )
    )
    return [
        start_append_stream(
            sessions_df.drop("session_window"), f"{output_dir}/alerts", every
        )
    ]


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by ``start_silence_alerts``."""
    return spark.read.schema(
        "probe_id string, up_since bigint, silent_from bigint"
    ).parquet(f"{output_dir}/alerts")


def stream_probe_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a probe in the upload stream sends nothing for more than two hours.

    Returns one row per alert: probe_id, silent_from (its last upload) and up_since (its first upload after
    the previous outage).
    """
    output_dir = new_scratch_path(spark, "silences")
    uploads_df = read_table(spark, data_dir, "probe_uploads")
    feed = ReplayFeed(
        uploads_df, epoch_seconds("received_at"), ["probe_id", "received_at"]
    )
    replay(partial(start_silence_alerts, output_dir=output_dir), feed)
    return read_alerts(spark, output_dir)

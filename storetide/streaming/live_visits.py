"""Streaming sessionization and daily visit metrics from the live log.

A visit is written once the watermark shows that no on-time sighting can extend it. Until then it stays in
the state store, where the ``read_*`` functions read it. Their results are therefore complete up to the
last batch without force-closing any visit, and the stream can continue afterwards.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window
from pyspark.sql.streaming import StreamingQuery

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, epoch_day
from storetide.functions.stays import STAY_TOTALS, stay_rates, stay_totals
from storetide.operators.sessions import stay_time
from storetide.rules import MAX_DELAY, VISIT_GAP
from storetide.sources import schemas
from storetide.sources.keyed_table import KeyedTable
from storetide.sources.scratch import new_scratch_path, materialize
from storetide.sources.tables import create_empty_table
from storetide.streaming.live_log import LiveLog, load_probe_log_feed
from storetide.streaming.replay import replay
from storetide.streaming.sinks import (
    get_checkpoint_path,
    make_batch_folder_writer,
    get_last_batch_id,
    make_idempotent_writer,
)


def start_visits(
    log: DataFrame,
    output_dir: str,
    every: str | None = None,
    gap: int = VISIT_GAP,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Start a stream that appends closed visits to ``live_visits`` and late sightings to ``untimely``."""
    live_log = LiveLog(log, f"{output_dir}/untimely", max_delay)
    path = f"{output_dir}/live_visits"
    closed_visits = _sessionize_stream(live_log.sightings, gap)
    return [
        live_log.start(
            closed_visits,
            make_batch_folder_writer(log.sparkSession, path),
            path,
            every,
            "append",
        )
    ]


def read_live_visits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the closed and open visits of ``start_visits`` as of its last completed batch."""
    path = f"{output_dir}/live_visits"
    batch_id = get_last_batch_id(spark, path)
    closed_visits = (
        spark.read.schema(f"{schemas.VISIT_SCHEMA}, batch bigint")
        .parquet(path)
        .filter(col("batch") <= batch_id)
    )
    return closed_visits.drop("batch").unionByName(
        _read_open_visits(spark, path, batch_id)
    )


def start_day_figures(
    log: DataFrame,
    output_dir: str,
    every: str | None = None,
    gap: int = VISIT_GAP,
    max_delay: int = MAX_DELAY,
) -> list[StreamingQuery]:
    """Start a stream that aggregates closed visits into ``days`` by their start date.

    Late sightings are written to ``days_untimely``.
    """
    daily_table = _get_daily_table(log.sparkSession, output_dir)
    live_log = LiveLog(log, f"{output_dir}/days_untimely", max_delay)

    def add_visits(batch_id: int, visits: DataFrame) -> None:
        daily_table.add(batch_id, _compute_daily_totals(visits), stay_rates())

    closed_visits = _sessionize_stream(live_log.sightings, gap)
    return [
        live_log.start(
            closed_visits,
            make_idempotent_writer(daily_table, add_visits),
            daily_table.path,
            every,
            "append",
        )
    ]


def read_day_figures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily metrics of ``start_day_figures``, including open visits with their duration so far."""
    daily_table = _get_daily_table(spark, output_dir)
    batch_id = get_last_batch_id(spark, daily_table.path)
    return (
        daily_table.read(before=batch_id + 1)
        .unionByName(
            _compute_daily_totals(_read_open_visits(spark, daily_table.path, batch_id)),
            allowMissingColumns=True,
        )
        .groupBy("visit_date")
        .agg(*sum_columns(*STAY_TOTALS))
        .select("visit_date", col("visit_num").alias("customer_num"), *stay_rates())
    )


def _sessionize_stream(sightings: DataFrame, gap: int) -> DataFrame:
    if gap < 1:
        raise ValueError(f"a stream needs a gap of at least a second, got {gap}")
    return (
        sightings.groupBy("mac", session_window("heard_at", f"{gap} seconds"))
        .agg(F.min("t").alias("in_time"), F.max("t").alias("out_time"))
        .select("mac", "in_time", "out_time", stay_time())
    )


def _read_open_visits(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """Read the sessions in the ``_sessionize_stream`` state after a batch, materialized so they outlive that state."""
    if batch_id < 0:
        return create_empty_table(spark, schemas.VISIT_SCHEMA)
    state = (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(get_checkpoint_path(table_path))
    )
    # The two aggregates are the last fields of a state row; their names are internal to Spark.
    *_, in_time, out_time = (
        col("value")[name] for name in state.schema["value"].dataType.names
    )
    sessions = state.select(
        "value.mac", in_time.alias("in_time"), out_time.alias("out_time")
    )
    return materialize(sessions.select("*", stay_time()), "open-visits")


def _get_daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "visit_date date, jump_out_rate double, deep_in_rate double, avg_stay_time double, "
    schema += ", ".join(f"{name} bigint" for name in STAY_TOTALS)
    return KeyedTable(spark, f"{output_dir}/days", schema, ["visit_date"])


def _compute_daily_totals(visits: DataFrame) -> DataFrame:
    return visits.groupBy(day_to_date(epoch_day("in_time")).alias("visit_date")).agg(
        *stay_totals()
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visits table by replaying the probe log as a stream.

    Returns one row per closed or open visit of a mac, based on on-time sightings: in_time, out_time and
    stay_time.
    """
    output_dir = new_scratch_path(spark, "live-visits")
    replay(
        partial(start_visits, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return read_live_visits(spark, output_dir)


def stream_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visit count, bounce rate, deep-visit rate and mean stay by replaying the probe log as a stream.

    Returns one row per visit_date on which a visit starts: customer_num (the visit count), jump_out_rate,
    deep_in_rate and avg_stay_time.
    """
    output_dir = new_scratch_path(spark, "live-days")
    replay(
        partial(start_day_figures, output_dir=output_dir),
        load_probe_log_feed(spark, data_dir),
    )
    return read_day_figures(spark, output_dir)

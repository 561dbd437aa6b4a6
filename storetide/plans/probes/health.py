"""Probe outage and delay metrics, used to distinguish a faulty probe from an empty shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lead, lit, when

from storetide.functions.clock import epoch_seconds
from storetide.functions.fields import is_sighting
from storetide.operators.buckets import earliest, latest
from storetide.operators.ranking import (
    cumulative_histogram,
    quantile,
    histogram_count_if,
)
from storetide.operators.sessions import to_point_intervals, preaggregate_intervals
from storetide.rules import MAX_DELAY, MAX_SILENCE
from storetide.sources.tables import read_table


def find_probe_outages(
    uploads: DataFrame, probes: DataFrame, max_gap: int = MAX_SILENCE
) -> DataFrame:
    """Find each probe's upload gaps longer than ``max_gap`` seconds, within the time range of all uploads."""
    upload_times = uploads.select("probe_id", epoch_seconds("received_at").alias("t"))
    start, end = (
        epoch_seconds(bound_fn(uploads, "received_at"))
        for bound_fn in (earliest, latest)
    )
    probe_ids = probes.select("probe_id").union(uploads.select("probe_id")).distinct()
    times_with_bounds = upload_times.unionByName(
        probe_ids.withColumn("t", array(start, end)).withColumn("t", explode("t"))
    )
    return (
        preaggregate_intervals(
            to_point_intervals(times_with_bounds), ["probe_id"], max_gap
        )
        .select(
            "probe_id",
            col("out_time").alias("silent_from"),
            lead("in_time")
            .over(Window.partitionBy("probe_id").orderBy("in_time"))
            .alias("silent_to"),
        )
        .withColumn("silent_seconds", col("silent_to") - col("silent_from"))
        .filter(col("silent_seconds") > max_gap)
        .join(probes.select("probe_id", "shop_id"), "probe_id", "left")
    )


def compute_daily_health(
    probe_log: DataFrame, probes: DataFrame, max_delay: int = MAX_DELAY
) -> DataFrame:
    """Compute total, invalid and late row counts, and median and maximum delay, per probe and received date."""
    delay = col("delay")
    delays = probe_log.select(
        coalesce("probe_id", lit("")).alias("probe_id"),
        col("received_at").cast("date").alias("received_date"),
        when(
            is_sighting(),
            epoch_seconds("received_at") - col("seen_time").try_cast("bigint"),
        ).alias("delay"),
    )
    return (
        cumulative_histogram(delays, ["probe_id", "received_date"], "delay")
        .groupBy("probe_id", "received_date")
        .agg(
            F.sum("frequency").alias("n_rows"),
            histogram_count_if(delay.isNull()).alias("unusable"),
            histogram_count_if(delay > max_delay).alias("late"),
            quantile("delay", 50).alias("p50_delay"),
            F.max(delay).alias("max_delay"),
        )
        .join(
            probes.select("probe_id", lit(True).alias("registered")), "probe_id", "left"
        )
        .fillna(False, ["registered"])
    )


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than two hours with no uploads from a probe.

    One row per probe_id and outage: silent_from, silent_to, silent_seconds, and the shop_id whose
    footfall is missing for that period.
    """
    return find_probe_outages(
        read_table(spark, data_dir, "probe_uploads"),
        read_table(spark, data_dir, "probes"),
    )


def probe_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, invalid rows and delivery delay for each probe.

    One row per probe_id and received_date: n_rows, the unusable and late counts, p50_delay and max_delay
    in seconds, and whether the probe is registered. Use the delays to tune streaming watermarks.
    """
    return compute_daily_health(
        read_table(spark, data_dir, "probe_log"), read_table(spark, data_dir, "probes")
    )

"""Device and visit tables derived from sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, nullif

from storetide.operators import sessions
from storetide.plans.records import (
    SIGHTING_COLUMNS,
    convert_events_to_sightings,
    join_shop_probes,
    load_sightings,
)
from storetide.rules import HOUR, VISIT_GAP
from storetide.sources.tables import read_table

# Activity logs are far sparser than probe logs, so they are sessionized with a longer inactivity gap.
EVENT_GAP = 6 * HOUR


def summarize_devices(sightings: DataFrame) -> DataFrame:
    """Compute first_seen, last_seen, the sighting count and the number of distinct non-empty probe IDs per MAC."""
    return sightings.groupBy("mac").agg(
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        count("*").alias("sightings"),
        count_distinct(nullif("probe_id", lit(""))).alias("n_probes"),
    )


def build_shop_visits(
    sightings: DataFrame, probes: DataFrame, gap: int = VISIT_GAP
) -> DataFrame:
    """Sessionize sightings per shop and MAC, adding a distinct probe count and a chronological visit number.

    The log is pre-aggregated before the join to ``probes``, so a window holds one row per slot and probe of one shop.
    """
    keys = ["shop_id", "mac"]
    spans = join_shop_probes(
        sessions.preaggregate_intervals(
            sessions.to_point_intervals(sightings), ["mac", "probe_id"], gap
        ),
        probes,
    )
    return (
        sessions.number_visits(spans, keys, gap)
        .groupBy(*keys, "visit_no")
        .agg(*sessions.interval_bounds(), count_distinct("probe_id").alias("n_probes"))
        .select(
            *keys, "in_time", "out_time", sessions.stay_time(), "n_probes", "visit_no"
        )
    )


def probe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the probe log's strings into typed columns, dropping rows that lack a MAC or a valid time.

    One row per sighting, including duplicates: probe_id, mac, t, rssi and range_m. Numeric values that are not
    plain integers become null.
    """
    return load_sightings(spark, data_dir).select(*SIGHTING_COLUMNS)


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sightings of each device in the probe log.

    One row per raw (unnormalized) mac: first_seen, last_seen, sightings and n_probes.
    """
    return summarize_devices(load_sightings(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the probe log into visits across all probes.

    One row per visit: mac, in_time, out_time and stay_time.
    """
    return sessions.sessionize(load_sightings(spark, data_dir))


def visits_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the probe log using the legacy rule, where each visit lasts until the next one starts.

    One row per visit: mac, in_time, out_time and stay_time. A MAC detected only once produces no visits.
    """
    return sessions.sessionize_until_next(load_sightings(spark, data_dir))


def visits_gap6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the events table per user with a six-hour inactivity gap.

    One row per visit: mac (the user ID), in_time, out_time and stay_time.
    """
    return sessions.sessionize(
        convert_events_to_sightings(read_table(spark, data_dir, "events")),
        gap=EVENT_GAP,
    )


def shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the probe log for all shops, combining sightings only across probes in the same shop.

    One row per visit: shop_id, mac, in_time, out_time, stay_time, n_probes (probes that detected it)
    and visit_no (sequence number per shop and MAC).
    """
    return build_shop_visits(
        load_sightings(spark, data_dir), read_table(spark, data_dir, "probes")
    )

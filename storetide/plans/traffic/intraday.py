"""Footfall, entries and entry rate per minute; bounces and departures per five minutes.

Empty buckets are omitted, and ``time`` is the bucket start. With ``closed``, the bucket end is
inclusive, so a visit on a boundary counts in both buckets, matching the published reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    try_divide,
)

from storetide.functions.stays import is_bounce, is_entry
from storetide.operators.buckets import count_per_bucket, earliest, with_time_bucket
from storetide.operators.sessions import to_point_intervals, interval_bounds
from storetide.plans.records import load_sightings
from storetide.plans.traffic.visit_tables import visits as load_visits
from storetide.rules import BOUNCE_STAY, FIVE_MINUTES, MINUTE, VISIT_GAP


def compute_footfall(
    sightings: DataFrame, width: int = MINUTE, origin: Column | None = None
) -> DataFrame:
    """Count distinct MACs as ``num`` per bucket from ``origin``. If omitted, an extra scan finds the first sighting."""
    bucketed = with_time_bucket(
        sightings, "t", width, earliest(sightings, "t") if origin is None else origin
    )
    return bucketed.groupBy("time").agg(count_distinct("mac").alias("num"))


def count_entries(
    visits: DataFrame, width: int = MINUTE, closed: bool = False
) -> DataFrame:
    """Count entries as ``num`` per bucket. Buckets start at the first arrival, regardless of its stay time."""
    return count_per_bucket(
        visits, "in_time", width, {"num": is_entry()}, closed
    ).filter(col("num") > 0)


def compute_bounce_rate(
    visits: DataFrame,
    width: int = FIVE_MINUTES,
    closed: bool = False,
    bounce: int = BOUNCE_STAY,
) -> DataFrame:
    """Compute jump_rate (bounce rate), jump_num (bounces) and visit_num per arrival bucket."""
    count_conditions = {"jump_num": is_bounce(bounce), "visit_num": lit(True)}
    rate = try_divide("jump_num", "visit_num").alias("jump_rate")
    return count_per_bucket(visits, "in_time", width, count_conditions, closed).select(
        "time", rate, *count_conditions
    )


def count_departures(
    visits: DataFrame, width: int = FIVE_MINUTES, closed: bool = False
) -> DataFrame:
    """Count departures as ``num`` per bucket. Buckets start at the first departure."""
    return count_per_bucket(visits, "out_time", width, {"num": lit(True)}, closed)


def sum_flow_across_shops(shop_flow: DataFrame) -> DataFrame:
    """Deduplicate by shop and ``time``, keeping the largest count, then sum across shops."""
    deduplicated = shop_flow.groupBy("shop_id", "time").agg(F.max("num").alias("num"))
    return deduplicated.groupBy("time").agg(F.sum("num").alias("num"))


def compute_entry_rate(entries: DataFrame, flow: DataFrame) -> DataFrame:
    """Left join entry counts to ``flow`` on time and add ``in_rate``, which is null if the flow is missing or 0."""
    joined = entries.join(flow.select("time", col("num").alias("flow")), "time", "left")
    return joined.withColumn("in_rate", try_divide("num", "flow"))


def compute_entry_rate_from_log(
    sightings: DataFrame,
    width: int = MINUTE,
    gap: int = VISIT_GAP,
    origin: Column | None = None,
) -> DataFrame:
    """Derive the result of ``compute_entry_rate`` directly from a log, without building visit or footfall tables.

    Each (mac, bucket) row counts once towards footfall. Buckets are too short to contain a gap between visits, so a
    row and its two neighbours determine whether an entry starts there. See ``compute_footfall`` for ``origin``.
    """
    if width > gap + 1:
        raise ValueError(
            f"buckets of {width} s can hold several visits at a gap of {gap} s; use entry_rate"
        )
    device_window = Window.partitionBy("mac").orderBy("time")
    continues_visit = coalesce(
        col("in_time") - lag("out_time").over(device_window) <= gap, lit(False)
    )
    has_duration = (col("out_time") > col("in_time")) | (
        lead("in_time").over(device_window) - col("out_time") <= gap
    )
    return (
        with_time_bucket(
            to_point_intervals(sightings),
            "t",
            width,
            earliest(sightings, "t") if origin is None else origin,
        )
        .groupBy("mac", "time")
        .agg(*interval_bounds())
        .withColumn("enters", ~continues_visit & has_duration)
        .groupBy("time")
        .agg(count_if("enters").alias("num"), count("*").alias("flow"))
        .filter(col("num") > 0)
        .withColumn("in_rate", try_divide("num", "flow"))
    )


def people_flow_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices detected per minute in the probe log.

    One row per minute with a sighting: time (bucket start) and num (distinct MACs).
    """
    return compute_footfall(load_sightings(spark, data_dir))


def entries_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per minute in the probe log.

    One row per minute in which an entry starts: time (bucket start) and num.
    """
    return count_entries(load_visits(spark, data_dir))


def entries_per_minute_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per minute in the probe log, with both bucket bounds inclusive.

    One row per minute in which an entry starts: time (bucket start) and num. An entry on a boundary counts twice.
    """
    return count_entries(load_visits(spark, data_dir), closed=True)


def entry_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of entries to detected devices per minute from the probe log.

    One row per minute with an entry: time (bucket start), num (entries), flow (distinct MACs) and
    in_rate. Both counts come from the same log, so the rate can't exceed 1.
    """
    return compute_entry_rate_from_log(load_sightings(spark, data_dir))


def bounce_per_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce count and rate per five minutes from the probe log.

    One row per bucket in which a visit starts: time (bucket start), visit_num, jump_num and jump_rate.
    """
    return compute_bounce_rate(load_visits(spark, data_dir))


def bounce_per_5min_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce count and rate per five minutes from the probe log, with both bucket bounds inclusive.

    One row per bucket in which a visit starts: time (bucket start), visit_num, jump_num and jump_rate.
    """
    return compute_bounce_rate(load_visits(spark, data_dir), closed=True)


def departures_per_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per five minutes in the probe log.

    One row per bucket in which a visit ends, starting at the first departure: time (bucket start) and num.
    """
    return count_departures(load_visits(spark, data_dir))


def departures_per_5min_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per five minutes in the probe log, with both bucket bounds inclusive.

    One row per bucket in which a visit ends, starting at the first departure: time (bucket start) and num.
    """
    return count_departures(load_visits(spark, data_dir), closed=True)

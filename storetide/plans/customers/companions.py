"""Detect devices that arrive and leave together: families, friends, or one person with two phones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from storetide.operators.coincidence import find_recurring_pairs
from storetide.operators.components import connected_components
from storetide.operators.joins import join_skew_aware
from storetide.plans.records import extract_entry_intervals, load_records
from storetide.rules import MINUTE


def find_companion_pairs(
    records: DataFrame, tolerance: int = MINUTE, min_days: int = 3
) -> DataFrame:
    """Find MAC pairs that entered and left a shop within ``tolerance`` of each other on at least ``min_days`` dates."""
    return find_recurring_pairs(extract_entry_intervals(records), tolerance, min_days)


def group_companions(pairs: DataFrame) -> DataFrame:
    """Label each paired MAC with the smallest MAC in its connected component and the component's size."""
    members = connected_components(pairs, "mac_a", "mac_b").selectExpr(
        "node AS mac", "root AS group_mac"
    )
    group_sizes = members.groupBy("group_mac").agg(count("*").alias("group_size"))
    return join_skew_aware(members, group_sizes, "group_mac").select(
        "mac", "group_mac", "group_size"
    )


def companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of devices that arrived and left together on three or more dates.

    One row per pair (mac_a < mac_b), with days_together and times_together. Together means in the same
    shop, with both arrivals and departures within a minute of each other.
    """
    return find_companion_pairs(load_records(spark, data_dir))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of devices that are companions, directly or transitively.

    One row per mac that has a companion: group_mac (the smallest MAC in its group) and group_size.
    """
    return group_companions(find_companion_pairs(load_records(spark, data_dir)))

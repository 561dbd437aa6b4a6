"""Customer visit cycles, activity levels and top customers per shop."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    least,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from storetide.functions.clock import epoch_day
from storetide.functions.stays import is_entry
from storetide.operators.buckets import latest
from storetide.operators.ranking import top_per_group
from storetide.plans.records import extract_entries, filter_entry_records, load_records


def compute_return_intervals(records: DataFrame) -> DataFrame:
    """Compute each MAC's visit count and the mean, minimum and maximum gap between consecutive visits.

    Gaps are computed within each day and then between days, so even for the most frequent address
    a task sorts at most one row per second of a single day.
    """

    def compute_visit_gap(*keys: str) -> Column:
        gap = col("in_time") - lag("out_time").over(
            Window.partitionBy(*keys).orderBy("in_time")
        )
        return when(gap < 0, 0).otherwise(gap)

    daily_stats = (
        records.filter(is_entry())
        .dropna(subset=["mac", "in_time", "out_time"])
        .groupBy("mac", "in_time")
        .agg(F.max("out_time").alias("out_time"))
        .withColumn("day", epoch_day("in_time"))
        .withColumn("away", compute_visit_gap("mac", "day"))
        .groupBy("mac", "day")
        .agg(
            count("*").alias("visits"),
            F.min("in_time").alias("in_time"),
            max_by("out_time", "in_time").alias("out_time"),
            F.sum("away").alias("total"),
            F.min("away").alias("shortest"),
            F.max("away").alias("longest"),
        )
    )
    total_gap = F.sum(zeroifnull("total") + zeroifnull("overnight"))
    return (
        daily_stats.withColumn("overnight", compute_visit_gap("mac"))
        .groupBy("mac")
        .agg(
            F.sum("visits").alias("visits"),
            try_divide(total_gap, F.sum("visits") - 1).alias("avg_cycle"),
            F.min(least("shortest", "overnight")).alias("min_cycle"),
            F.max(greatest("longest", "overnight")).alias("max_cycle"),
        )
    )


def compute_activity_levels(
    records: DataFrame, medium_threshold: int = 2, high_threshold: int = 6
) -> DataFrame:
    """Compute each MAC's entry count, active days, last arrival, idle days and activity band by entry count."""
    visits = col("visits")
    band = (
        when(visits >= high_threshold, "high")
        .when(visits >= medium_threshold, "medium")
        .otherwise("low")
    )
    return (
        extract_entries(records)
        .groupBy("mac")
        .agg(
            count("*").alias("visits"),
            count_distinct("day").alias("active_days"),
            F.max("in_time").alias("last_in"),
        )
        .withColumns(
            {
                "idle_days": latest(filter_entry_records(records), "day")
                - epoch_day("last_in"),
                "band": band,
            }
        )
    )


def rank_top_customers(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each shop's top ``limit`` MACs, ranked by active days and then by total stay time."""
    customer_totals = (
        extract_entries(records)
        .groupBy("shop_id", "mac")
        .agg(
            count_distinct("day").alias("active_days"),
            count("*").alias("visits"),
            F.sum("stay_time").alias("total_stay"),
        )
    )
    ranked = top_per_group(
        customer_totals,
        ["shop_id"],
        [desc("active_days"), desc("total_stay"), "mac"],
        limit,
    )
    return ranked.select(
        "shop_id", "rank_no", "mac", "active_days", "visits", "total_stay"
    )


def visit_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between visits for each customer.

    One row per mac across all shops: visits, plus avg_cycle, min_cycle and max_cycle in seconds, which are
    null for customers with a single visit. Overlapping visits have a gap of 0.
    """
    return compute_return_intervals(load_records(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency and visit frequency, banded as low (1), medium (2 to 5) or high.

    One row per mac: visits (entry count), active_days, last_in, idle_days (relative to the latest entry
    in the dataset) and band (based on visits).
    """
    return compute_activity_levels(load_records(spark, data_dir))


def top_customers_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most regular visitors of each shop.

    One row per shop_id and rank_no: mac, active_days, visits and total_stay. Staff devices are not
    excluded; see ``resident_devices``.
    """
    return rank_top_customers(load_records(spark, data_dir))

"""Detect staff phones and fixed equipment, which would otherwise rank as a shop's top customers.

A MAC is a resident of a shop if it spent at least ``min_daily_stay`` seconds there on ``min_days`` or more days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_divide, when

from storetide.functions.clock import day_to_date
from storetide.functions.stays import STAY_TOTALS, stay_rates
from storetide.operators.joins import join_skew_aware
from storetide.plans.records import aggregate_device_days, extract_entries, load_records
from storetide.rules import HOUR

LONG_DAY = 3 * HOUR
MIN_LONG_DAYS = 5


def find_residents(
    records: DataFrame, min_daily_stay: int = LONG_DAY, min_days: int = MIN_LONG_DAYS
) -> DataFrame:
    """Return each shop's residents with their long-day count, total stay time and share of the shop's total."""
    device_totals = (
        aggregate_device_days(records)
        .groupBy("shop_id", "mac")
        .agg(
            count_if(col("stay_sum") >= min_daily_stay).alias("long_days"),
            F.sum("stay_sum").alias("total_stay"),
        )
    )
    shop_totals = (
        extract_entries(records)
        .groupBy("shop_id")
        .agg(F.sum("stay_time").alias("shop_stay"))
    )
    residents = join_skew_aware(
        device_totals.filter(col("long_days") >= min_days), shop_totals, "shop_id"
    )
    return residents.select(
        *device_totals.columns,
        try_divide("total_stay", "shop_stay").alias("stay_share"),
    )


def summarise_days_without_residents(
    records: DataFrame, min_daily_stay: int = LONG_DAY, min_days: int = MIN_LONG_DAYS
) -> DataFrame:
    """Compute daily stay metrics for non-residents, along with the number of resident entries excluded."""
    long_days = count_if(col("stay_sum") >= min_daily_stay).over(
        Window.partitionBy("shop_id", "mac")
    )
    is_non_resident = col("long_days") < min_days
    return (
        aggregate_device_days(records)
        .withColumn("long_days", long_days)
        .groupBy("day")
        .agg(
            F.sum(when(is_non_resident, 0).otherwise(col("visit_num"))).alias(
                "removed"
            ),
            count_distinct(when(is_non_resident, col("mac"))).alias("customers"),
            *(
                F.sum(when(is_non_resident, col(name)).otherwise(0)).alias(name)
                for name in STAY_TOTALS
            ),
        )
        .select(
            day_to_date("day").alias("visit_date"),
            "removed",
            col("visit_num").alias("entries"),
            "customers",
            *stay_rates(),
        )
    )


def resident_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that regularly spend hours in a shop, such as staff phones and fixed equipment.

    One row per shop_id and mac that stayed three hours or more on at least five dates: long_days (the
    number of such dates), total_stay and stay_share (its share of the shop's total stay time).
    """
    return find_residents(load_records(spark, data_dir))


def daily_kpis_without_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bounce rate, deep-visit rate and mean stay time, excluding staff and equipment.

    One row per visit_date across all shops: removed (excluded entries), plus the remaining entries and their
    customers, jump_out_rate, deep_in_rate and avg_stay_time.
    """
    return summarise_days_without_residents(load_records(spark, data_dir))

"""Staff coverage of customer traffic per shop and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from storetide.functions.clock import day_to_date
from storetide.operators.joins import join_skew_aware
from storetide.operators.presence import compute_occupancy_changes
from storetide.plans.records import extract_entries, filter_entry_records, load_records
from storetide.rules import HOUR
from storetide.sources.scratch import materialize
from storetide.sources.tables import read_table

_SHOP_DAY_KEYS = ["shop_id", "day"]


def aggregate_daily_shifts(staff_records: DataFrame) -> DataFrame:
    """Compute ``staff_seconds``, ``covered_seconds`` and staffed interval ``starts`` and ``ends`` per shop and day."""
    time = col("time")
    present = col("present")
    change = col("change")
    is_start = (change > 0) & (present == change)
    is_end = (change < 0) & (present == 0)
    return (
        compute_occupancy_changes(staff_records)
        .groupBy(*_SHOP_DAY_KEYS)
        .agg(
            F.sum(-change * time).alias("staff_seconds"),
            F.sum(when(is_end, time).when(is_start, -time)).alias("covered_seconds"),
            sort_array(collect_list(when(is_start, time))).alias("starts"),
            sort_array(collect_list(when(is_end, time))).alias("ends"),
        )
    )


def compute_staff_coverage(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the presence time of labelled staff and the number of unattended entries per shop and date.

    Each entry is checked for overlap with the staffed intervals of its start day and the first interval after that day.
    A row holds one day's intervals, so its array sizes are bounded by the number of seconds in a day.
    """
    shifts = aggregate_daily_shifts(
        records.join(labels.filter("device_kind = 'staff'"), "mac", "left_semi")
    )
    customer_records = records.join(
        labels.filter("device_kind IN ('staff', 'fixture')"), "mac", "left_anti"
    )
    later_days_window = (
        Window.partitionBy("shop_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shop_days = (
        filter_entry_records(customer_records)
        .select(*_SHOP_DAY_KEYS)
        .distinct()
        .join(shifts, _SHOP_DAY_KEYS, "full")
    )
    shop_days = materialize(
        shop_days.withColumn(
            "next_start", F.min(get("starts", 0)).over(later_days_window)
        ),
        "duty-days",
    )

    def start_if_ends_after_arrival(start: Column, end: Column) -> Column:
        return when(end > col("in_time"), start)

    staffed_from = coalesce(
        array_min(zip_with("starts", "ends", start_if_ends_after_arrival)), "next_start"
    )
    is_attended = (staffed_from - col("in_time") < col("stay_time")).eqNullSafe(True)
    traffic = (
        join_skew_aware(extract_entries(customer_records), shop_days, _SHOP_DAY_KEYS)
        .groupBy(*_SHOP_DAY_KEYS)
        .agg(count("*").alias("entries"), count_if(~is_attended).alias("unattended"))
    )
    metric_columns = ["staff_seconds", "covered_seconds", "entries", "unattended"]
    return (
        shop_days.join(traffic, _SHOP_DAY_KEYS, "left")
        .fillna(0, metric_columns)
        .select("shop_id", day_to_date("day").alias("visit_date"), *metric_columns)
        .withColumn(
            "entries_per_staff_hour", try_divide(HOUR * col("entries"), "staff_seconds")
        )
    )


def staff_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's daily entries per staff hour and entries with no known staff member present.

    One row per shop_id and visit_date with an entry or staff presence: staff_seconds (summed across staff),
    covered_seconds (time with any staff present), entries (customers only), unattended and entries_per_staff_hour.
    """
    return compute_staff_coverage(
        load_records(spark, data_dir), read_table(spark, data_dir, "device_labels")
    )

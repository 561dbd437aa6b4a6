"""Weekly profiles and daily trends of entries per shop. Window partitions hold one row per day for a shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from storetide.functions.clock import day_to_date, floor_div, weekday_index
from storetide.functions.stays import is_bounce
from storetide.operators.buckets import latest
from storetide.operators.series import fill_gaps
from storetide.plans.records import extract_entries, filter_entry_records, load_records
from storetide.rules import HOUR


def count_daily_entries(records: DataFrame) -> DataFrame:
    """Count ``entries`` per shop_id and epoch day, omitting days with no entries."""
    return (
        extract_entries(records)
        .groupBy("shop_id", "day")
        .agg(count("*").alias("entries"))
    )


def compute_hour_of_week_profile(records: DataFrame) -> DataFrame:
    """Compute each shop's entries, share of total entries and bounce rate for all 168 hours of the week."""
    hour_of_week = (
        weekday_index("day") * 24 + pmod(floor_div("in_time", HOUR), 24)
    ).cast("int")
    hourly_metrics = try_element_at("hours", col("hour"))
    entries = zeroifnull(hourly_metrics["entries"])
    return (
        extract_entries(records)
        .groupBy("shop_id", hour_of_week.alias("hour"))
        .agg(
            struct(
                count("*").alias("entries"), count_if(is_bounce()).alias("bounces")
            ).alias("figures")
        )
        .groupBy("shop_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "figures"))).alias("hours"),
            F.sum("figures.entries").alias("total"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .select(
            "shop_id",
            (floor_div("hour", 24) + 1).cast("int").alias("weekday"),
            (col("hour") % 24).alias("hour_of_day"),
            entries.alias("entries"),
            try_divide(entries, "total").alias("share"),
            try_divide(hourly_metrics["bounces"], entries).alias("jump_rate"),
        )
    )


def compute_daily_trends(records: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week ratios and a 7-day moving average of each shop's entries."""
    shop_window = Window.partitionBy("shop_id").orderBy("day")
    return fill_gaps(count_daily_entries(records), ["shop_id"], "day").select(
        "shop_id",
        day_to_date("day").alias("visit_date"),
        "entries",
        try_divide("entries", lag("entries", 1).over(shop_window)).alias("day_ratio"),
        try_divide("entries", lag("entries", 7).over(shop_window)).alias("week_ratio"),
        avg("entries").over(shop_window.rowsBetween(-6, 0)).alias("avg_7d"),
    )


def detect_daily_anomalies(records: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Find dates on which a shop's entries are more than ``z_threshold`` standard deviations from its ``baseline``.

    The baseline is the median for the same weekday over the previous four weeks. Counts are approximately
    Poisson distributed, so the standard deviation is estimated as ``sqrt(baseline + 1)``.
    """
    series = fill_gaps(
        count_daily_entries(records),
        ["shop_id"],
        "day",
        through=latest(filter_entry_records(records), "day"),
    )
    shop_window = Window.partitionBy("shop_id").orderBy("day")
    prior_counts = array_sort(
        array(*(lag("entries", 7 * weeks).over(shop_window) for weeks in range(1, 5)))
    )
    residual = col("entries") - col("baseline")
    return (
        series.withColumn("earlier", prior_counts)
        .filter(col("earlier")[3].isNotNull())
        .withColumn("baseline", (col("earlier")[1] + col("earlier")[2]) / 2)
        .filter(residual * residual > z_threshold**2 * (col("baseline") + 1))
        .select(
            "shop_id",
            day_to_date("day").alias("visit_date"),
            "entries",
            "baseline",
            when(residual > 0, "high").otherwise("low").alias("direction"),
        )
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's traffic by weekday and hour for staff planning.

    One row per shop_id, weekday (1 is Monday) and hour_of_day: entries, share (of the shop's total entries) and
    jump_rate.
    """
    return compute_hour_of_week_profile(load_records(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's daily entries with day-over-day and week-over-week ratios and a moving average.

    One row per shop_id and visit_date from the shop's first entry to its last: entries, day_ratio, week_ratio and
    avg_7d.
    """
    return compute_daily_trends(load_records(spark, data_dir))


def unusual_shop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a shop's entry count was unusually high or low.

    One row per anomalous shop_id and visit_date: entries, baseline (for that weekday) and direction
    ('high' or 'low'). Anomalies can indicate promotions or outages.
    """
    return detect_daily_anomalies(load_records(spark, data_dir))

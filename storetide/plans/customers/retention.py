"""Customer retention metrics. Each plan first deduplicates a MAC's records by day or week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, week_start_day
from storetide.operators.buckets import latest
from storetide.operators.series import fill_gaps
from storetide.plans.records import filter_entry_records, load_records
from storetide.sources.tables import read_table

_WINDOW_DAYS = (1, 7, 30)


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Group MACs into cohorts by first-seen week and count those active in that week and each later one."""
    visit_weeks = filter_entry_records(records).select(
        "mac", week_start_day("day").alias("week")
    )
    active_counts = (
        visit_weeks.distinct()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("mac")))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active"))
    )
    return (
        fill_gaps(
            active_counts,
            ["cohort"],
            "week",
            step=7,
            through=latest(visit_weeks, "week"),
        )
        .select(
            day_to_date("cohort").alias("cohort_week"),
            ((col("week") - col("cohort")) / 7).cast("int").alias("weeks_later"),
            first("active")
            .over(Window.partitionBy("cohort").orderBy("week"))
            .alias("cohort_size"),
            "active",
        )
        .withColumn("retention", try_divide("active", "cohort_size"))
    )


def count_rolling_active_devices(records: DataFrame) -> DataFrame:
    """Compute exact distinct MAC counts over the trailing 1, 7 and 30 days for each date.

    Each active day is carried forward until the MAC's next one, so a MAC counts once in any window.
    MACs with the same active day and gap to the next can then be aggregated together before they
    are exploded across the windows.
    """
    visit_days = filter_entry_records(records).select("mac", "day")
    next_day = coalesce(
        lead("day").over(Window.partitionBy("mac").orderBy("day")),
        latest(visit_days, "day") + 1,
    )
    count_exprs = [
        F.sum(when(col("age") < days, col("macs")).otherwise(0)).alias(
            f"active_{days}d"
        )
        for days in _WINDOW_DAYS
    ]
    active_counts = (
        visit_days.distinct()
        .withColumn(
            "days_spoken_for", least(next_day - col("day"), lit(max(_WINDOW_DAYS)))
        )
        .groupBy("day", "days_spoken_for")
        .agg(count("*").alias("macs"))
        .withColumn("age", explode(sequence(lit(0), col("days_spoken_for") - 1)))
        .groupBy((col("day") + col("age")).alias("day"))
        .agg(*count_exprs)
    )
    return fill_gaps(active_counts, [], "day").select(
        day_to_date("day").alias("visit_date"),
        *(f"active_{days}d" for days in _WINDOW_DAYS),
        try_divide("active_1d", "active_30d").alias("stickiness"),
    )


def count_lifecycle_stages(records: DataFrame) -> DataFrame:
    """Count new, retained and reactivated MACs per shop and week, plus those lapsed since the previous week."""
    visit_weeks = filter_entry_records(records).select(
        "shop_id", "mac", week_start_day("day").alias("week")
    )
    days_since_active = col("week") - lag("week").over(
        Window.partitionBy("shop_id", "mac").orderBy("week")
    )
    stage_counts = (
        visit_weeks.distinct()
        .withColumn("days_since", days_since_active)
        .groupBy("shop_id", "week")
        .agg(
            count("*").alias("active"),
            count_if(col("days_since").isNull()).alias("new_num"),
            count_if(col("days_since") == 7).alias("retained"),
            count_if(col("days_since") > 7).alias("revived"),
        )
    )
    prev_week_active = lag("active", default=0).over(
        Window.partitionBy("shop_id").orderBy("week")
    )
    return fill_gaps(
        stage_counts, ["shop_id"], "week", step=7, through=latest(visit_weeks, "week")
    ).select(
        "shop_id",
        day_to_date("week").alias("week_start"),
        "new_num",
        "retained",
        "revived",
        (prev_week_active - col("retained")).alias("lapsed"),
    )


def estimate_time_to_return(records: DataFrame, shops: DataFrame) -> DataFrame:
    """Estimate, per shop category, the share of customers who return to the same shop within ``days`` days.

    A mean visit cycle ignores customers who have not returned yet. This Kaplan-Meier estimate treats
    them as right-censored, counting them as ``at_risk`` until the end of the observation period.
    """
    visit_days = filter_entry_records(records).select("shop_id", "mac", "day")
    category_window = Window.partitionBy("category").orderBy("days")
    return (
        visit_days.distinct()
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("shop_id", "mac").orderBy("day")),
        )
        .withColumn(
            "days", coalesce("next_day", latest(visit_days, "day")) - col("day")
        )
        .groupBy("shop_id", "days")
        .agg(count("*").alias("ended"), count("next_day").alias("returned"))
        .join(shops.filter(col("category").isNotNull()), "shop_id")
        .groupBy("category", "days")
        .agg(*sum_columns("ended", "returned"))
        .withColumn(
            "at_risk",
            F.sum("ended").over(Window.partitionBy("category").orderBy(desc("days"))),
        )
        .filter(col("returned") > 0)
        .withColumn(
            "share_back",
            1 - product(1 - col("returned") / col("at_risk")).over(category_window),
        )
        .select("category", "days", "at_risk", "returned", "share_back")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for cohorts of customers first seen in the same week.

    One row per cohort_week and weeks_later, through the last week of the data: cohort_size, active and
    retention.
    """
    return compute_cohort_retention(load_records(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active customer counts for every date.

    One row per visit_date: active_1d, active_7d, active_30d and stickiness (the ratio of daily to monthly
    active customers).
    """
    return count_rolling_active_devices(load_records(spark, data_dir))


def customer_lifecycle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's weekly counts of new, retained, reactivated and lapsed customers.

    One row per shop_id and week_start, starting at the shop's first week: new_num, retained (from the
    previous week), revived (after a longer absence) and lapsed (since the previous week).
    """
    return count_lifecycle_stages(load_records(spark, data_dir))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time-to-return curve per shop category, accounting for customers who haven't returned yet.

    One row per category and value of days with at least one return: at_risk, returned and share_back
    (the cumulative return rate).
    """
    return estimate_time_to_return(
        load_records(spark, data_dir), read_table(spark, data_dir, "shops")
    )

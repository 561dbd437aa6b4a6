"""Shop comparison metrics: visit funnel, stay duration, entry rate and rollups up to chain level."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    trunc,
    try_divide,
)

from storetide.functions.clock import day_to_date, epoch_day, week_start_day
from storetide.functions.stays import is_bounce, is_deep_visit, is_entry
from storetide.operators.ranking import (
    cumulative_histogram,
    quantile,
    histogram_count_if,
    top_per_group,
)
from storetide.operators.sessions import sessionize
from storetide.plans.records import extract_entries, load_records, load_shop_sightings
from storetide.plans.shops.flow import compute_weekly_flow
from storetide.rules import VISIT_GAP
from storetide.sources.tables import read_table


def compute_visit_funnel(shop_sightings: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Count the devices reaching each funnel stage per shop and date, based on each device's longest visit."""
    return (
        sessionize(shop_sightings, ["shop_id", "mac"], gap)
        .groupBy(
            "shop_id", "mac", day_to_date(epoch_day("in_time")).alias("visit_date")
        )
        .agg(F.max("stay_time").alias("stay_time"))
        .groupBy("shop_id", "visit_date")
        .agg(
            count("*").alias("heard"),
            count_if(is_entry()).alias("entered"),
            count_if(~is_bounce()).alias("stayed"),
            count_if(is_deep_visit()).alias("deep"),
        )
        .withColumns(
            {
                "in_rate": try_divide("entered", "heard"),
                "deep_share": try_divide("deep", "heard"),
            }
        )
    )


def compute_stay_distribution(records: DataFrame) -> DataFrame:
    """Count short, normal and deep entries per shop, with the mean, median and 90th percentile stay duration."""
    return (
        cumulative_histogram(extract_entries(records), ["shop_id"], "stay_time")
        .groupBy("shop_id")
        .agg(
            F.sum("frequency").alias("entries"),
            histogram_count_if(is_bounce()).alias("short_num"),
            histogram_count_if(~is_bounce() & ~is_deep_visit()).alias("normal_num"),
            histogram_count_if(is_deep_visit()).alias("deep_num"),
            (
                F.sum(col("stay_time").cast("double") * col("frequency"))
                / F.sum("frequency")
            ).alias("avg_stay"),
            quantile("stay_time", 50).alias("p50_stay"),
            quantile("stay_time", 90).alias("p90_stay"),
        )
    )


def get_top_shops_by_entry_rate(
    records: DataFrame, flow: DataFrame, shops: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` shops by entries per passer-by for each city and week."""
    weekly_flow = compute_weekly_flow(flow).filter(col("flow") > 0)
    entry_counts = (
        extract_entries(records)
        .groupBy("shop_id", week_start_day("day").alias("week"))
        .agg(count("*").alias("entries"))
    )
    rates = (
        weekly_flow.join(entry_counts, ["shop_id", "week"], "left")
        .fillna(0, ["entries"])
        .join(shops.filter(col("city").isNotNull()), "shop_id")
        .withColumn("in_rate", try_divide("entries", "flow"))
    )
    return top_per_group(
        rates, ["city", "week"], [desc("in_rate"), "shop_id"], top_n
    ).select(
        "city",
        day_to_date("week").alias("week_start"),
        "rank_no",
        "shop_id",
        "entries",
        "flow",
        "in_rate",
    )


def build_entry_rollup(records: DataFrame, shops: DataFrame) -> DataFrame:
    """Roll up entries and exact distinct MAC counts by day, week and month at shop, mall, city and chain level.

    Entries fan out to the four location levels but not to the three periods. A MAC's previous visit date at a
    location identifies its first visit of the week or month, and these first visits sum to the distinct count.
    """
    places_expr = (
        "stack(4, 'shop', string(shop_id), 'mall', string(mall_id), 'city', city, 'all', 'all')"
        " AS (place_level, place)"
    )
    periods_expr = (
        "stack(3, 'day', date, macs, 'week', trunc(date, 'week'), first_in_week,"
        " 'month', trunc(date, 'month'), first_in_month) AS (period_kind, period_start, customers)"
    )
    place_keys = ["place_level", "place"]
    first_visit_counts = [
        (count("*") - count_if(col("previous") >= trunc("date", period))).alias(
            f"first_in_{period}"
        )
        for period in ("week", "month")
    ]
    return (
        extract_entries(records)
        .join(shops, "shop_id", "left")
        .select("mac", day_to_date("day").alias("date"), expr(places_expr))
        .filter(col("place").isNotNull())
        .groupBy(*place_keys, "mac", "date")
        .agg(count("*").alias("entries"))
        .withColumn(
            "previous",
            lag("date").over(Window.partitionBy("mac", *place_keys).orderBy("date")),
        )
        .groupBy(*place_keys, "date")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("macs"),
            *first_visit_counts,
        )
        .select(*place_keys, "entries", expr(periods_expr))
        .groupBy(*place_keys, "period_kind", "period_start")
        .agg(F.sum("entries").alias("entries"), F.sum("customers").alias("customers"))
    )


def shop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily conversion funnel, from detected devices to deep visits.

    One row per shop_id and visit_date: device counts for heard (detected), entered, stayed (did not bounce) and
    deep (made a deep visit), plus in_rate and deep_share as fractions of all detected devices.
    """
    return compute_visit_funnel(load_shop_sightings(spark, data_dir))


def stay_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stay durations per shop, with exact median and 90th percentile.

    One row per shop_id: its entries split into short_num, normal_num and deep_num, and avg_stay, p50_stay
    and p90_stay in seconds.
    """
    return compute_stay_distribution(load_records(spark, data_dir))


def shop_entry_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shops by entry rate for each city and week.

    One row per city, week_start and rank_no: the shop_id with its entries, flow and in_rate. Shops with
    missing or zero flow are excluded.
    """
    flow, shops = (
        read_table(spark, data_dir, name) for name in ("people_flow", "shops")
    )
    return get_top_shops_by_entry_rate(load_records(spark, data_dir), flow, shops)


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and distinct customers by day, week and month at shop, mall, city and chain level.

    One row per place_level, place, period_kind and period_start, with entries and customers. Distinct
    customer counts are not additive across rows.
    """
    return build_entry_rollup(
        load_records(spark, data_dir), read_table(spark, data_dir, "shops")
    )

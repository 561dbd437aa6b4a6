"""Passer-by counts per shop, used as the denominator of entry rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, isnull

from storetide.functions.clock import epoch_day, week_start_day
from storetide.operators.buckets import earliest, with_time_bucket
from storetide.operators.joins import join_skew_aware
from storetide.plans.records import extract_entries, load_records
from storetide.rules import MINUTE
from storetide.sources.scratch import materialize
from storetide.sources.tables import read_table


def deduplicate_flow(flow: DataFrame) -> DataFrame:
    """Deduplicate ``flow`` by shop_id and time, keeping the largest count."""
    return flow.groupBy("shop_id", col("flow_time").alias("time")).agg(
        F.max("num").alias("flow")
    )


def compute_weekly_flow(flow: DataFrame) -> DataFrame:
    """Sum deduplicated ``flow`` per shop_id and ``week`` (the epoch day of the week's Monday)."""
    by_week = deduplicate_flow(flow).groupBy(
        "shop_id", week_start_day(epoch_day("time")).alias("week")
    )
    return by_week.agg(F.sum("flow").alias("flow"))


def impute_missing_flow(records: DataFrame, flow: DataFrame) -> DataFrame:
    """Return ``flow`` per shop and minute with entries, imputing counts so counter failures leave no gaps in rates.

    A missing or zero count is invalid for a minute with entries. It is flagged ``is_estimated`` and imputed as
    the entries plus the mean number of non-entering passers-by over the shop's minutes with both entries and
    a valid count. If the shop has no such minutes, the imputed value is null.
    """
    entry_counts = (
        with_time_bucket(
            extract_entries(records), "in_time", MINUTE, earliest(records, "in_time")
        )
        .groupBy("shop_id", "time")
        .agg(count("*").alias("entries"))
    )
    minute_counts = materialize(
        entry_counts.join(
            deduplicate_flow(flow.filter("num > 0")), ["shop_id", "time"], "left"
        ),
        "minutes",
    )
    non_entering = greatest("flow", "entries") - col("entries")
    shop_means = (
        minute_counts.filter(col("flow").isNotNull())
        .groupBy("shop_id")
        .agg(avg(non_entering).alias("walking_past"))
    )
    return join_skew_aware(minute_counts, shop_means, "shop_id", "left").select(
        *entry_counts.columns,
        coalesce("flow", col("entries") + col("walking_past")).alias("flow"),
        isnull("flow").alias("is_estimated"),
    )


def completed_people_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's flow for minutes with entries, imputed where the counter failed.

    One row per shop_id and time (the start of the minute): entries, flow and is_estimated.
    """
    return impute_missing_flow(
        load_records(spark, data_dir), read_table(spark, data_dir, "people_flow")
    )

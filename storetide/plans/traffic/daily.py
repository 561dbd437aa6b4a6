"""Daily traffic metrics: visits, bounce and deep-visit rates, average stay time, new and returning customers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from storetide.functions import sum_columns
from storetide.functions.stays import STAY_TOTALS, is_entry, stay_rates, stay_totals
from storetide.operators.buckets import (
    earliest,
    earliest_of_aggregate,
    with_time_bucket,
)
from storetide.operators.series import fill_gaps
from storetide.operators.sessions import (
    to_point_intervals,
    preaggregate_intervals,
    merge_spans_into_visits,
)
from storetide.plans.records import (
    convert_events_to_sightings,
    load_records,
    load_sightings,
)
from storetide.plans.traffic.visit_tables import EVENT_GAP
from storetide.rules import BOUNCE_STAY, DAY, DEEP_STAY, VISIT_GAP
from storetide.sources.tables import read_table


def compute_daily_metrics(
    visits: DataFrame,
    *,
    origin: Column | None = None,
    width: int = DAY,
    closed: bool = False,
    bounce: int = BOUNCE_STAY,
    deep: int = DEEP_STAY,
) -> DataFrame:
    """Compute all daily metrics, one row per day from the first arrival through the last, including empty days.

    ``time`` is the start of the day. A customer is a MAC with a positive stay time; it is new on its first
    such day and returning afterwards. Flagging that first day avoids a cumulative distinct count
    for each day. Pass ``origin``, the first arrival time, if it is cheaper to obtain elsewhere than from ``visits``.
    """
    arrivals = visits.filter(col("in_time").isNotNull())
    origin = earliest(arrivals, "in_time") if origin is None else origin
    first_day = F.min(when(col("is_customer"), col("time"))).over(
        Window.partitionBy("mac")
    )
    daily_totals = (
        with_time_bucket(arrivals, "in_time", width, origin, closed)
        .groupBy("mac", "time")
        .agg(
            *stay_totals(bounce, deep),
            F.max(is_entry() & col("mac").isNotNull()).alias("is_customer"),
        )
        .withColumn("is_new", col("time") == first_day)
        .groupBy("time")
        .agg(
            *sum_columns(*STAY_TOTALS),
            count_if("is_customer").alias("customers"),
            count_if("is_new").alias("new_num"),
        )
    )
    returning_count = (col("customers") - col("new_num")).alias("old_num")
    return fill_gaps(daily_totals, [], "time", width).select(
        "*", *stay_rates(), returning_count
    )


def compute_daily_metrics_from_log(
    sightings: DataFrame, gap: int = VISIT_GAP
) -> DataFrame:
    """Sessionize a log and apply ``compute_daily_metrics``, scanning the log once and not reshuffling the visits."""
    spans = preaggregate_intervals(to_point_intervals(sightings), ["mac"], gap)
    return compute_daily_metrics(
        merge_spans_into_visits(spans, ["mac"], gap),
        origin=earliest_of_aggregate(spans.drop("mac"), "in_time"),
    )


def format_daily_report(daily_metrics: DataFrame) -> DataFrame:
    """Select the published columns of ``compute_daily_metrics``. Despite its name, ``customer_num`` counts visits."""
    rate_columns = ("jump_out_rate", "deep_in_rate", "avg_stay_time")
    return daily_metrics.select(
        "time",
        *rate_columns,
        "new_num",
        "old_num",
        col("visit_num").alias("customer_num"),
    )


def compute_customer_growth(visits: DataFrame) -> DataFrame:
    """Compute distinct, new and cumulative customer counts per day."""
    running_total = F.sum("new_num").over(Window.orderBy("time"))
    return compute_daily_metrics(visits).select(
        "time", "customers", "new_num", running_total.alias("total_customers")
    )


def base_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report directly from the probe log, assigning each visit to exactly one day.

    One row per day from the first sighting, including empty days: time (day start), jump_out_rate, deep_in_rate,
    avg_stay_time, new_num and old_num (new and returning customers) and customer_num (visits).
    """
    return format_daily_report(_load_daily_metrics(spark, data_dir))


def event_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report from the events table, sessionized per user with a six-hour inactivity gap.

    One row per day from the first event: time (day start), jump_out_rate, deep_in_rate, avg_stay_time,
    new_num and old_num (new and returning users with a positive stay time) and customer_num (visits).
    """
    return format_daily_report(
        compute_daily_metrics_from_log(
            convert_events_to_sightings(read_table(spark, data_dir, "events")),
            EVENT_GAP,
        )
    )


def cumulative_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and cumulative customer counts from the stored visits.

    One row per day from the first arrival: time (day start), customers, new_num (new customers) and
    total_customers (running total).
    """
    return compute_customer_growth(load_records(spark, data_dir))


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per day in the probe log.

    One row per day of ``base_day``: time (day start) and visit_num.
    """
    return _load_daily_metrics(spark, data_dir).select("time", "visit_num")


def daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per day in the probe log.

    One row per day of ``base_day``: time (day start) and customers (MACs with a positive stay time).
    """
    return _load_daily_metrics(spark, data_dir).select("time", "customers")


def new_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers per day in the probe log.

    One row per day of ``base_day``: time (day start), new_num and old_num.
    """
    return _load_daily_metrics(spark, data_dir).select("time", "new_num", "old_num")


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily bounce count and rate from the probe log.

    One row per day of ``base_day``: time (day start), jump_num, visit_num and jump_out_rate.
    """
    return _load_daily_metrics(spark, data_dir).select(
        "time", "jump_num", "visit_num", "jump_out_rate"
    )


def daily_deep_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily deep-visit count and rate from the probe log.

    One row per day of ``base_day``: time (day start), deep_num, visit_num and deep_in_rate.
    """
    return _load_daily_metrics(spark, data_dir).select(
        "time", "deep_num", "visit_num", "deep_in_rate"
    )


def daily_avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average stay time from the probe log, including single-sighting visits.

    One row per day of ``base_day``: time (day start) and avg_stay_time in seconds.
    """
    return _load_daily_metrics(spark, data_dir).select("time", "avg_stay_time")


def _load_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_metrics_from_log(load_sightings(spark, data_dir))

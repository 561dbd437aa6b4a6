"""Weekly scorecard for shop managers, with all footfall metrics in one row per shop and week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, expr, isnull, lag, try_divide

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, week_start_day
from storetide.functions.stays import STAY_TOTALS, stay_rates
from storetide.plans.records import aggregate_device_days, load_records
from storetide.plans.shops.flow import compute_weekly_flow
from storetide.sources.tables import read_table


def build_weekly_scorecard(records: DataFrame, flow: DataFrame) -> DataFrame:
    """Compute flow, entry rate, customer, visit frequency and stay metrics for each shop and week with entries.

    The only history needed is each customer's previous visit day at the shop. It determines whether a visit
    is their first of the week or their first ever, and gives the number of days between visits.
    """
    previous_day = col("previous")
    is_first_visit = isnull("previous")
    return (
        aggregate_device_days(records)
        .withColumn(
            "previous",
            lag("day").over(Window.partitionBy("shop_id", "mac").orderBy("day")),
        )
        .withColumn("week", week_start_day("day"))
        .groupBy("shop_id", "week")
        .agg(
            *sum_columns(*STAY_TOTALS),
            count_if(is_first_visit).alias("new_num"),
            count_if(previous_day < col("week")).alias("old_num"),
            avg(col("day") - previous_day).alias("avg_cycle_days"),
        )
        .join(compute_weekly_flow(flow), ["shop_id", "week"], "left")
        .select(
            "shop_id",
            day_to_date("week").alias("week_start"),
            "flow",
            col("visit_num").alias("entries"),
            try_divide("visit_num", "flow").alias("in_rate"),
            "new_num",
            "old_num",
            expr("visit_num / (new_num + old_num) AS entries_per_customer"),
            "avg_cycle_days",
            *stay_rates(),
        )
    )


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all footfall metrics for each shop and week.

    One row per shop_id and week_start with an entry: flow, entries and in_rate; new and returning customers
    (new_num and old_num), with entries_per_customer and avg_cycle_days; and jump_out_rate, deep_in_rate and
    avg_stay_time over the entries.
    """
    return build_weekly_scorecard(
        load_records(spark, data_dir), read_table(spark, data_dir, "people_flow")
    )

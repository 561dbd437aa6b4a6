"""Shop and chain-wide occupancy metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lead, lit, sequence

from storetide.functions.clock import day_to_date
from storetide.operators.presence import compute_occupancy_changes
from storetide.operators.ranking import top_per_group
from storetide.plans.records import load_records
from storetide.rules import FIVE_MINUTES


def compute_chain_occupancy(
    records: DataFrame, interval: int = FIVE_MINUTES
) -> DataFrame:
    """Count devices present and shops occupied at each multiple of ``interval`` seconds with nonzero occupancy.

    Only occupancy deltas are aggregated across shops; timestamps between changes are forward-filled at the end.
    """
    was_occupied = (col("present") - col("change") > 0).cast("int")
    day_window = Window.partitionBy("day").orderBy("time")
    return (
        compute_occupancy_changes(records, interval)
        .groupBy("day", "time")
        .agg(
            F.sum("change").alias("change"),
            F.sum((col("present") > 0).cast("int") - was_occupied).alias("opened"),
        )
        .select(
            "time",
            lead("time").over(day_window).alias("until"),
            F.sum("change").over(day_window).alias("present"),
            F.sum("opened").over(day_window).alias("shops_occupied"),
        )
        .filter(col("present") > 0)
        .withColumn(
            "time", explode(sequence("time", col("until") - interval, lit(interval)))
        )
        .drop("until")
    )


def compute_daily_peak_occupancy(records: DataFrame) -> DataFrame:
    """Return the peak concurrent device count per shop and date, and the time it was first reached."""
    peaks = top_per_group(
        compute_occupancy_changes(records),
        ["shop_id", "day"],
        [desc("present"), "time"],
        1,
    )
    return peaks.select(
        "shop_id",
        day_to_date("day").alias("visit_date"),
        col("present").alias("peak"),
        col("time").alias("peak_time"),
    )


def occupancy_per_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide occupancy at five-minute intervals.

    One row per time with nonzero occupancy: present (the device count) and shops_occupied.
    """
    return compute_chain_occupancy(load_records(spark, data_dir))


def shop_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily peak occupancy.

    One row per shop_id and visit_date: the peak number of devices inside, and the peak_time at which it was
    first reached.
    """
    return compute_daily_peak_occupancy(load_records(spark, data_dir))

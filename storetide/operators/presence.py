"""Shop occupancy over time, computed as a running sum of device arrivals and departures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, sequence

from storetide.functions.clock import ceil_to, epoch_day
from storetide.operators.sessions import merge_intervals
from storetide.rules import DAY


def compute_occupancy_changes(visits: DataFrame, resolution: int = 1) -> DataFrame:
    """Return each shop's occupancy change events: shop_id, day, time, change, present.

    A device is present during [in_time, out_time) and counts once if its visits overlap. Timestamps
    are rounded up to multiples of ``resolution``. Visits are split at midnight, so each day starts
    and ends at zero and is summed independently, over at most one row per timestamp.
    """
    if resolution <= 0 or DAY % resolution:
        raise ValueError(f"resolution must divide a day, got {resolution}")
    midnight = col("day") * DAY
    daily_intervals = (
        visits.withColumns(
            {name: ceil_to(name, resolution) for name in ("in_time", "out_time")}
        )
        .filter(col("mac").isNotNull() & (col("in_time") < col("out_time")))
        .withColumn(
            "day",
            explode(sequence(epoch_day("in_time"), epoch_day(col("out_time") - 1))),
        )
        .withColumns(
            {
                "in_time": greatest("in_time", midnight),
                "out_time": least("out_time", midnight + DAY),
            }
        )
    )
    day_window = Window.partitionBy("shop_id", "day").orderBy("time")
    return (
        merge_intervals(daily_intervals, ["shop_id", "day", "mac"], gap=0)
        .selectExpr(
            "shop_id", "day", "stack(2, in_time, 1, out_time, -1) AS (time, change)"
        )
        .groupBy("shop_id", "day", "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("present", F.sum("change").over(day_window))
    )

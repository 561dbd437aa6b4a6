"""A week-ahead forecast of each shop's daily entries.

The model fits a level and weekday seasonality per shop on Anscombe-transformed (square-root) counts,
whose noise has a standard deviation of about 0.5 regardless of magnitude. This known noise level sets
the outlier threshold and how far a small shop's seasonality is shrunk towards zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from storetide.functions.clock import day_to_date, weekday_index
from storetide.operators.buckets import latest
from storetide.operators.series import fill_gaps
from storetide.plans.records import filter_entry_records, load_records
from storetide.plans.shops.trends import count_daily_entries

_ANSCOMBE_OFFSET = 3 / 8
_NOISE = 0.5


def forecast_next_week(
    records: DataFrame, holdout_days: int = 0, half_life_days: float = 42
) -> DataFrame:
    """Forecast the seven days after a cutoff set ``holdout_days`` before the latest entry date.

    Only days up to the cutoff are used for fitting. Alongside ``forecast``, the output includes ``actual``
    (entries observed on that date so far) and ``naive`` (entries one week earlier).
    """
    cutoff = latest(filter_entry_records(records), "day") - holdout_days
    shop_window = Window.partitionBy("shop_id")
    weekday_window = Window.partitionBy("shop_id", "weekday")

    def weighted_mean(window: WindowSpec) -> Column:
        return try_divide(
            F.sum(col("weight") * col("tamed")).over(window),
            F.sum("weight").over(window),
        )

    # Clip outliers such as promotions and outages to two standard deviations from the weekday median.
    clipped = least(
        greatest("root", col("typical") - 2 * _NOISE), col("typical") + 2 * _NOISE
    )
    # Shrink the seasonality by the fraction of its variance that noise alone would explain.
    noise_variance = try_divide(lit(7 * _NOISE**2), count("root").over(shop_window))
    seasonal_weight = greatest(
        1 - try_divide(noise_variance, var_pop("pattern").over(shop_window)), lit(0)
    )
    predicted = col("level") + seasonal_weight * zeroifnull("pattern")
    is_training_day = col("ahead") <= 0
    return (
        fill_gaps(
            count_daily_entries(records).filter(col("day") <= cutoff + 7),
            ["shop_id"],
            "day",
            through=cutoff + 7,
        )
        .withColumns({"ahead": col("day") - cutoff, "weekday": weekday_index("day")})
        .withColumns(
            {
                "naive": lag("entries", 7, 0).over(shop_window.orderBy("day")),
                "root": when(is_training_day, sqrt(col("entries") + _ANSCOMBE_OFFSET)),
                "weight": when(
                    is_training_day, F.pow(2, col("ahead") / half_life_days)
                ),
            }
        )
        .withColumn("typical", median("root").over(weekday_window))
        .withColumn("tamed", clipped)
        .withColumns(
            {
                "level": weighted_mean(shop_window),
                "pattern": weighted_mean(weekday_window) - weighted_mean(shop_window),
            }
        )
        .withColumn(
            "forecast", greatest(F.pow(predicted, 2) - _ANSCOMBE_OFFSET, lit(0))
        )
        .filter(~is_training_day & col("level").isNotNull())
        .withColumnRenamed("entries", "actual")
        .select(
            "shop_id",
            day_to_date("day").alias("visit_date"),
            "actual",
            "naive",
            "forecast",
        )
    )


def forecast_shop_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each shop's entry forecast on the last week, fitting on the preceding weeks.

    Returns one row per shop_id and visit_date in that week: forecast, actual and naive (the count one
    week earlier, used as the baseline).
    """
    return forecast_next_week(load_records(spark, data_dir), holdout_days=7)

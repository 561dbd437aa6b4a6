"""Distinct counts, quantiles and heavy hitters whose shuffle size doesn't grow with the number of devices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from storetide.functions.clock import day_to_date, epoch_day, floor_to
from storetide.functions.stays import is_entry
from storetide.plans.records import filter_entry_records, load_records, load_sightings
from storetide.rules import HOUR
from storetide.sources.scratch import new_scratch_path, materialize
from storetide.sources.tables import read_table, write_table

# 2**13 HyperLogLog registers: about 1.2% standard error in at most 8 KB, and nearly exact for small counts.
_HLL_PRECISION = 13

_HASH_CELLS = 2**14


def _device_sketch() -> Column:
    # Hash the MAC first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("mac"), _HLL_PRECISION)


def estimate_city_footfall(
    sightings: DataFrame, probes: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compute the exact sighting count and approximate distinct MAC count per city and hour.

    The probe-to-city lookup is materialized so Spark knows its size and, if small, avoids shuffling the log.
    """
    probe_cities = materialize(
        probes.join(shops.filter(col("city").isNotNull()), "shop_id").select(
            "probe_id", "city"
        ),
        "cities",
    )
    return (
        sightings.join(probe_cities, "probe_id")
        .groupBy("city", floor_to("t", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_estimate(_device_sketch()).alias("devices"),
        )
    )


def build_customer_sketches(records: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of customers per shop and date."""
    by_shop_and_date = filter_entry_records(records).groupBy(
        "shop_id", day_to_date("day").alias("visit_date")
    )
    return by_shop_and_date.agg(_device_sketch().alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each shop's daily, trailing 7-day and cumulative distinct customers from daily sketches alone."""
    shop_window = Window.partitionBy("shop_id").orderBy("day")

    def estimate_rolling_reach(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(shop_window.rangeBetween(start_offset, 0))
        )

    return sketches.withColumn("day", unix_date("visit_date")).select(
        "shop_id",
        "visit_date",
        hll_sketch_estimate("sketch").alias("reach_1d"),
        estimate_rolling_reach(-6).alias("reach_7d"),
        estimate_rolling_reach(Window.unboundedPreceding).alias("reach_to_date"),
    )


def estimate_stay_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the daily p50, p90 and p99 stay times, with a relative rank error of at most ``1 / accuracy``."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "stay_time", [percent / 100 for percent in percents], accuracy
    )
    return (
        records.filter(is_entry() & col("in_time").isNotNull())
        .groupBy(day_to_date(epoch_day("in_time")).alias("visit_date"))
        .agg(
            count("*").alias("visits"),
            *(quantiles[i].alias(f"p{p}_stay") for i, p in enumerate(percents)),
        )
    )


def find_heavy_hitters(sightings: DataFrame, k: int = 1000) -> DataFrame:
    """Find MACs that account for at least ``1 / k`` of all sightings, with their count and the ``total``.

    The first pass counts sightings in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, and at most ``k`` buckets can, so those are broadcast and the second pass counts
    only the MACs that hash to them. This gives exact counts without shuffling every device.
    """
    hashed = sightings.select(
        "mac", xxhash64("mac").bitwiseAND(_HASH_CELLS - 1).alias("cell")
    )
    bucket_counts = hashed.groupBy("cell").agg(count("*").alias("sightings"))
    is_heavy = col("sightings") * k >= col("total")
    heavy_buckets = bucket_counts.withColumn(
        "total", bucket_counts.agg(F.sum("sightings")).scalar()
    ).filter(is_heavy)
    return (
        hashed.join(broadcast(heavy_buckets.select("cell", "total")), "cell")
        .groupBy("mac")
        .agg(count("*").alias("sightings"), F.max("total").alias("total"))
        .filter(is_heavy)
    )


def approx_hourly_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices detected per city and hour.

    One row per city and hour_start: sightings (exact) and devices (accurate to within a few percent).
    """
    probes, shops = (read_table(spark, data_dir, name) for name in ("probes", "shops"))
    return estimate_city_footfall(load_sightings(spark, data_dir), probes, shops)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's daily, weekly and cumulative reach from stored daily sketches.

    One row per shop_id and visit_date, with distinct customer counts in reach_1d, reach_7d and
    reach_to_date. Visits are scanned only once.
    """
    return estimate_reach(
        write_table(
            build_customer_sketches(load_records(spark, data_dir)),
            new_scratch_path(spark, "sketches"),
        )
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stay time for each day.

    One row per visit_date: visits (exact count of stays longer than 0), p50_stay, p90_stay and p99_stay.
    """
    return estimate_stay_quantiles(load_records(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter addresses in the log, such as placeholders and fixed equipment.

    One row per mac that accounts for at least 0.1% of the log: its sightings and the overall total.
    """
    return find_heavy_hitters(load_sightings(spark, data_dir))

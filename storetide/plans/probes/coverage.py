"""Probe coverage by geographic location and MAC address type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, inline

from storetide.functions.clock import day_to_date, epoch_day, floor_div, floor_to
from storetide.functions.fields import is_epoch
from storetide.functions.macs import hex_digits, mac_kind
from storetide.operators.neighbours import with_previous
from storetide.plans.records import filter_entry_records, load_records, load_sightings
from storetide.rules import HOUR, MINUTE
from storetide.sources.tables import read_table


def compute_grid_footfall(uploads: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count distinct devices and probes per grid cell and hour.

    Uploads at (0, 0) are excluded because probes report that position when they have no location fix.
    """
    lat, lon = col("geo.lat"), col("geo.lon")
    return (
        uploads.filter(
            lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
        )
        .select(
            floor(lat * cells_per_degree).cast("int").alias("cell_lat"),
            floor(lon * cells_per_degree).cast("int").alias("cell_lon"),
            "probe_id",
            inline("readings"),
        )
        .withColumn("device", hex_digits("mac"))
        .filter(is_epoch("seen_time") & col("device").isNotNull())
        .groupBy(
            "cell_lat",
            "cell_lon",
            floor_to(col("seen_time").try_cast("bigint"), HOUR).alias("hour_start"),
        )
        .agg(
            count_distinct("device").alias("devices"),
            count_distinct("probe_id").alias("n_probes"),
        )
    )


def summarize_address_types(sightings: DataFrame) -> DataFrame:
    """Count distinct and previously seen MACs per date and address type, with each type's share of the daily total."""
    return (
        sightings.select("mac", epoch_day("t").alias("day"))
        .distinct()
        .withColumn(
            "is_known", col("day") > F.min("day").over(Window.partitionBy("mac"))
        )
        .groupBy(
            day_to_date("day").alias("seen_date"), mac_kind("mac").alias("mac_kind")
        )
        .agg(count("*").alias("devices"), count_if("is_known").alias("seen_before"))
        .withColumn(
            "share",
            col("devices") / F.sum("devices").over(Window.partitionBy("seen_date")),
        )
    )


def detect_impossible_travel(
    records: DataFrame, shops: DataFrame, min_travel_time: int = 15 * MINUTE
) -> DataFrame:
    """Find MACs with consecutive entries in different cities less than ``min_travel_time`` seconds apart."""
    entries_with_city = filter_entry_records(records).join(
        shops.filter(col("city").isNotNull()), "shop_id"
    )
    entries = entries_with_city.select("mac", "in_time", "city").distinct()
    elapsed = col("in_time") - col("previous.in_time")
    return (
        with_previous(
            entries, ["mac"], ["in_time", "city"], floor_div("in_time", min_travel_time)
        )
        .filter((elapsed < min_travel_time) & (col("city") != col("previous.city")))
        .groupBy("mac")
        .agg(
            count("*").alias("clashes"),
            F.min("in_time").alias("first_clash"),
            F.max("in_time").alias("last_clash"),
        )
    )


def footfall_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly footfall on a 0.01-degree grid from the coordinates in probe uploads.

    One row per cell_lat, cell_lon and hour_start: distinct devices (after normalizing MAC formatting) and
    n_probes.
    """
    return compute_grid_footfall(read_table(spark, data_dir, "probe_uploads"))


def random_mac_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily footfall from randomized MACs, which inflate new visitor counts.

    One row per seen_date and mac_kind ('factory', 'private' or 'invalid'): devices, seen_before (devices also
    seen on an earlier date), and the type's share of that date's devices.
    """
    return summarize_address_types(load_sightings(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect MACs shared by multiple devices, based on impossible travel between cities.

    One row per flagged mac: clashes (entries less than 15 minutes after the previous entry, in a different city)
    and the first_clash and last_clash times.
    """
    return detect_impossible_travel(
        load_records(spark, data_dir), read_table(spark, data_dir, "shops")
    )

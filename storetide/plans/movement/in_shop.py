"""In-shop zones, routes and positions derived from probe range measurements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from storetide.operators.neighbours import with_overlapping_blocks
from storetide.operators.ranking import top_per_group
from storetide.operators.trilateration import trilaterate
from storetide.plans.records import join_shop_probes, extract_ranged_sightings
from storetide.rules import VISIT_GAP
from storetide.sources.tables import read_table

_DEVICE = ["shop_id", "mac"]


def assign_nearest_zones(ranged_sightings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the nearest probe's zone_name per shop, MAC and second ``t``, ignoring probes without a zone."""
    zone_sightings = join_shop_probes(
        ranged_sightings, probes.filter(col("zone_name").isNotNull())
    )
    return zone_sightings.groupBy("t", *_DEVICE).agg(
        min_by("zone_name", struct("range_m", "probe_id")).alias("zone_name")
    )


def compute_dwell_times(device_zones: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Compute dwell seconds and distinct devices per shop and zone, excluding time after a visit ends."""
    seconds_to_next = lead("t").over(
        Window.partitionBy(*_DEVICE, "block").orderBy("t")
    ) - col("t")
    return (
        with_overlapping_blocks(device_zones, look_ahead=gap)
        .withColumn(
            "seconds", when(seconds_to_next <= gap, seconds_to_next).otherwise(0)
        )
        .filter("owned")
        .groupBy("shop_id", "zone_name")
        .agg(
            F.sum("seconds").alias("dwell_seconds"),
            count_distinct("mac").alias("devices"),
        )
    )


def build_visit_routes(device_zones: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Build one ``route`` per visit: its zones in time order, with consecutive duplicates removed.

    Routes are built in daily segments, which are then concatenated for multi-day visits. This way
    the largest value a task holds in memory is the route itself.
    """

    def concat_by_time(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("t", col_name)))[col_name], ">"
        ).alias("route")

    block_window = Window.partitionBy(*_DEVICE, "block").orderBy("t")
    segments = (
        with_overlapping_blocks(device_zones, look_back=gap)
        .withColumns(
            {
                "arrives": coalesce(
                    col("t") - lag("t").over(block_window) > gap, lit(True)
                ),
                "moves": col("zone_name") != lag("zone_name").over(block_window),
            }
        )
        .filter("owned AND (arrives OR moves)")
        .withColumn("piece", count_if("arrives").over(block_window))
        .groupBy(*_DEVICE, "block", "piece")
        .agg(
            F.min("t").alias("t"),
            F.max("arrives").alias("arrives"),
            concat_by_time("zone_name"),
        )
    )
    visit_no = count_if("arrives").over(Window.partitionBy(*_DEVICE).orderBy("t"))
    return (
        segments.withColumn("visit_no", visit_no)
        .groupBy(*_DEVICE, "visit_no")
        .agg(concat_by_time("route"))
    )


def get_top_routes(
    device_zones: DataFrame, top_n: int = 5, gap: int = VISIT_GAP
) -> DataFrame:
    """Return each shop's ``top_n`` most frequent routes, with their share of its visits."""
    route_counts = (
        build_visit_routes(device_zones, gap)
        .groupBy("shop_id", "route")
        .agg(count("*").alias("visits"))
    )
    shop_totals = route_counts.groupBy("shop_id").agg(F.sum("visits").alias("total"))
    return (
        top_per_group(route_counts, ["shop_id"], [desc("visits"), "route"], top_n)
        .join(shop_totals, "shop_id")
        .select(
            "shop_id",
            "rank_no",
            "route",
            "visits",
            try_divide("visits", "total").alias("share"),
        )
    )


def filter_placed_probes(probes: DataFrame) -> DataFrame:
    """Return probes that are assigned to a shop and have finite floor coordinates."""
    return probes.filter(
        col("shop_id").isNotNull()
        & (F.abs("x_m") < float("inf"))
        & (F.abs("y_m") < float("inf"))
    )


def estimate_positions(
    ranged_sightings: DataFrame, probes: DataFrame, min_probes: int = 3
) -> DataFrame:
    """Trilaterate a position for each shop, MAC and second measured by at least ``min_probes`` positioned probes.

    Readings are deduplicated to the minimum range first, so a row collects at most one range per probe in the shop.
    """
    min_ranges = ranged_sightings.groupBy("t", "mac", "probe_id").agg(
        F.min("range_m").alias("range_m")
    )
    return (
        join_shop_probes(min_ranges, filter_placed_probes(probes))
        .groupBy("t", *_DEVICE)
        .agg(
            count("*").alias("n_probes"),
            collect_list(struct("x_m", "y_m", "range_m")).alias("circles"),
        )
        .filter(col("n_probes") >= min_probes)
        .withColumn("fit", trilaterate(sort_array("circles")))
        .select(*_DEVICE, "t", "n_probes", "fit.*")
    )


def zone_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device dwell time in each zone of each shop.

    One row per shop_id and zone_name: dwell_seconds and distinct devices. A device is assigned to the zone
    of its nearest probe until its next sighting.
    """
    return compute_dwell_times(
        assign_nearest_zones(*_load_ranges_and_probes(spark, data_dir))
    )


def zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common routes through the zones of each shop.

    One row per shop_id and rank_no: the route, such as 'entrance>aisle', its visits, and their share of the
    shop's total visits.
    """
    return get_top_routes(
        assign_nearest_zones(*_load_ranges_and_probes(spark, data_dir))
    )


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a device's floor position whenever at least three probes measured it in the same second.

    One row per shop_id, mac and second t: n_probes, the coordinates x_m and y_m, and misfit_m, the residual
    error against the measured ranges.
    """
    return estimate_positions(*_load_ranges_and_probes(spark, data_dir))


def _load_ranges_and_probes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return extract_ranged_sightings(
        read_table(spark, data_dir, "probe_log")
    ), read_table(spark, data_dir, "probes")

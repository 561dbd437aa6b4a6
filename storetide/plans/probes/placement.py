"""Shop inference for unregistered or unassigned probes, whose sightings are not attributed to any shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, min_by, struct

from storetide.functions.clock import floor_div
from storetide.functions.fields import is_filled
from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.plans.records import join_shop_probes, load_sightings
from storetide.rules import MINUTE
from storetide.sources.tables import read_table


def infer_probe_shops(sightings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the shop with the most ``votes`` for each unassigned probe, with its vote ``share``.

    Each device the probe detects in a given minute votes for the shop whose probes also detected it in that
    minute, provided there is exactly one. This avoids a pairwise join of probes, however many detect the
    same MAC. Ties go to the lowest shop_id.
    """
    minute_sightings = sightings.filter(
        is_filled("probe_id") & (col("mac") != PLACEHOLDER_MAC)
    ).select("probe_id", "mac", floor_div("t", MINUTE).alias("minute"))
    device_shops = (
        join_shop_probes(minute_sightings, probes)
        .groupBy("mac", "minute")
        .agg(
            F.min("shop_id").alias("shop_id"),
            (F.min("shop_id") == F.max("shop_id")).alias("is_clear"),
        )
        .filter("is_clear")
    )
    return (
        minute_sightings.join(
            probes.filter(col("shop_id").isNotNull()), "probe_id", "left_anti"
        )
        .groupBy("mac", "minute")
        .agg(collect_set("probe_id").alias("unplaced"))
        .join(device_shops, ["mac", "minute"])
        .withColumn("probe_id", explode("unplaced"))
        .groupBy("probe_id", "shop_id")
        .agg(count("*").alias("votes"))
        .groupBy("probe_id")
        .agg(
            min_by("shop_id", struct(-col("votes"), "shop_id")).alias("shop_id"),
            F.max("votes").alias("votes"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
    )


def probe_placement_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely shop for each unregistered or unassigned probe.

    One row per such probe_id whose sightings co-occur with those of assigned probes: the shop_id, its votes and
    its vote share. A probe is excluded from all shop metrics until it is registered to a shop.
    """
    return infer_probe_shops(
        load_sightings(spark, data_dir), read_table(spark, data_dir, "probes")
    )

"""Base records for metrics: probe log sightings and shop entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storetide.functions.clock import epoch_day, epoch_seconds
from storetide.functions.fields import is_distance, is_sighting, whole_number
from storetide.functions.stays import is_entry, stay_totals
from storetide.sources.tables import read_table

SIGHTING_COLUMNS = ("probe_id", "mac", "t", "rssi", "range_m")


def cast_log_columns(probe_log: DataFrame) -> DataFrame:
    """Cast the probe log's numeric fields from strings and rename ``seen_time`` to ``t``."""
    numeric_cols = {
        "seen_time": col("seen_time").try_cast("bigint"),
        **{
            name: whole_number(name)
            for name in ("rssi", "range_m")
            if name in probe_log.columns
        },
    }
    return probe_log.withColumns(numeric_cols).withColumnRenamed("seen_time", "t")


def extract_sightings(probe_log: DataFrame) -> DataFrame:
    """Return typed log rows that have a MAC and a valid timestamp. MACs are not normalized."""
    return cast_log_columns(probe_log.filter(is_sighting()))


def extract_ranged_sightings(probe_log: DataFrame) -> DataFrame:
    """Return sightings that have a measured distance."""
    return extract_sightings(probe_log.filter(is_distance("range_m")))


def convert_events_to_sightings(events: DataFrame) -> DataFrame:
    """Convert an event log with a ``user_id`` and a timestamp ``ts`` to the sightings schema."""
    valid_events = events.dropna(subset=["user_id", "ts"])
    return valid_events.select(
        col("user_id").alias("mac"), epoch_seconds("ts").alias("t")
    )


def join_shop_probes(sightings: DataFrame, probes: DataFrame) -> DataFrame:
    """Join sightings to the probe registry, keeping only probes assigned to a shop.

    There is no broadcast hint because the registry grows with the chain. Spark broadcasts it while it
    is small enough, and otherwise splits the skewed partitions of hot probes.
    """
    return sightings.join(probes.filter(col("shop_id").isNotNull()), "probe_id")


def filter_entry_records(records: DataFrame) -> DataFrame:
    """Return entry records with a non-null mac, in_time and shop_id, adding the epoch ``day``. Duplicates are kept."""
    valid_entries = records.filter(
        is_entry() & col("mac").isNotNull() & col("in_time").isNotNull()
    )
    return valid_entries.filter(col("shop_id").isNotNull()).withColumn(
        "day", epoch_day("in_time")
    )


def extract_entries(records: DataFrame) -> DataFrame:
    """Deduplicate ``filter_entry_records`` by mac, shop_id and in_time, keeping the longest stay_time and the day."""
    deduplicated = (
        filter_entry_records(records)
        .groupBy("mac", "shop_id", "in_time")
        .agg(F.max("stay_time").alias("stay_time"))
    )
    return deduplicated.withColumn("day", epoch_day("in_time"))


def extract_entry_intervals(records: DataFrame) -> DataFrame:
    """Return entries with ``out_time`` computed as ``in_time + stay_time``, ignoring any stored end time."""
    return extract_entries(records).withColumn(
        "out_time", col("in_time") + col("stay_time")
    )


def aggregate_device_days(records: DataFrame) -> DataFrame:
    """Aggregate entries into stay totals per shop_id, mac and day."""
    return extract_entries(records).groupBy("shop_id", "mac", "day").agg(*stay_totals())


def load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sightings from the probe log in ``data_dir``."""
    return extract_sightings(read_table(spark, data_dir, "probe_log"))


def load_shop_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sightings from ``data_dir`` for probes that are assigned to a shop."""
    return join_shop_probes(
        load_sightings(spark, data_dir), read_table(spark, data_dir, "probes")
    )


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit records table from ``data_dir``."""
    return read_table(spark, data_dir, "visit_records")

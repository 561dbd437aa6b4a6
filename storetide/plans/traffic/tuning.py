"""Sensitivity of visit metrics to the inactivity gap and the probe range cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, epoch_day
from storetide.functions.stays import is_entry
from storetide.operators.sessions import (
    to_point_intervals,
    preaggregate_intervals,
    merge_spans_into_visits,
    slot_index,
)
from storetide.plans.records import load_sightings, extract_ranged_sightings
from storetide.rules import BOUNCE_STAY, DEEP_STAY, VISIT_GAP
from storetide.sources.tables import read_table

GAPS = (60, 120, 300, 600, 1800, 3600, 21600)
CUTOFFS_M = (5, 10, 20, 50)


def compare_gaps(sightings: DataFrame, gaps: Sequence[int] = GAPS) -> DataFrame:
    """Compute visit counts and average stay time for each gap, sharing one shuffle and one sort.

    Spans pre-aggregated for the shortest gap are valid for every longer one. For each gap, the last span
    of a visit gets the visit duration, and the other spans get null.
    """
    gaps = sorted(set(gaps))
    device_window = Window.partitionBy("mac").orderBy("in_time")
    spans = preaggregate_intervals(
        to_point_intervals(sightings), ["mac"], gaps[0]
    ).withColumns(
        {
            "silence_before": col("in_time") - lag("out_time").over(device_window),
            "silence_after": lead("in_time").over(device_window) - col("out_time"),
        }
    )
    stay_columns, summaries = [], []
    for gap in gaps:
        visit_start = F.max(
            when(col("silence_before") <= gap, None).otherwise(col("in_time"))
        ).over(device_window)
        duration = when(col("silence_after") <= gap, None).otherwise(
            col("out_time") - visit_start
        )
        stay_columns.append(duration.alias(f"stay_{gap}"))
        stay_time = col(f"stay_{gap}")
        summaries.append(
            struct(
                lit(gap).alias("gap_seconds"),
                count(stay_time).alias("visits"),
                count_if(stay_time > 0).alias("entries"),
                count_if(stay_time <= BOUNCE_STAY).alias("jump_num"),
                count_if(stay_time >= DEEP_STAY).alias("deep_num"),
                avg(stay_time).alias("avg_stay_time"),
            )
        )
    return (
        spans.select(*stay_columns)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def compare_cutoffs(
    ranged_sightings: DataFrame,
    cutoffs_m: Sequence[int] = CUTOFFS_M,
    gap: int = VISIT_GAP,
) -> DataFrame:
    """Compute daily visit metrics for each range cutoff, using only the sightings within it.

    Each (mac, slot) row holds an array with one span per cutoff, which is exploded only after the shuffles.
    """

    def build_cutoff_span(cutoff: int) -> Column:
        time_in_range = when(col("range_m") <= cutoff, col("t"))
        return struct(
            lit(cutoff).alias("cutoff_m"),
            F.min(time_in_range).alias("in_time"),
            F.max(time_in_range).alias("out_time"),
        )

    spans = (
        ranged_sightings.filter(col("range_m") <= max(cutoffs_m))
        .groupBy("mac", slot_index("t", gap))
        .agg(array(*map(build_cutoff_span, sorted(set(cutoffs_m)))).alias("spans"))
        .repartition("mac")
        .select("mac", inline("spans"))
        .filter(col("in_time").isNotNull())
    )
    return (
        merge_spans_into_visits(spans, ["mac", "cutoff_m"], gap)
        .groupBy(
            "cutoff_m", "mac", day_to_date(epoch_day("in_time")).alias("visit_date")
        )
        .agg(
            count("*").alias("visits"),
            count_if(is_entry()).alias("entries"),
            *sum_columns("stay_time"),
        )
        .groupBy("cutoff_m", "visit_date")
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("devices"),
            F.sum("entries").alias("entries"),
            (F.sum("stay_time") / F.sum("visits")).alias("avg_stay_time"),
        )
    )


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit counts and stay metrics across seven inactivity gaps to tune sessionization.

    One row per gap_seconds: visits, entries, jump_num, deep_num and avg_stay_time. Choose a gap at which
    these metrics stabilize.
    """
    return compare_gaps(load_sightings(spark, data_dir))


def range_cutoff_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily visits across four range cutoffs to find the one that excludes street traffic.

    One row per cutoff_m and visit_date: visits, devices, entries and avg_stay_time. Sightings without a
    measured distance are excluded.
    """
    return compare_cutoffs(
        extract_ranged_sightings(read_table(spark, data_dir, "probe_log"))
    )

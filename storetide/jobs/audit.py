"""Data quality checks for the stored visit table, to be run before reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    row_number,
    try_subtract,
    when,
)

from storetide.functions.clock import epoch_day
from storetide.operators.sessions import interval_bounds
from storetide.plans.records import load_records
from storetide.rules import VISIT_GAP
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import write_table

_DEVICE = ["shop_id", "mac"]
_TIME_COLUMNS = ["in_time", "out_time", "stay_time"]
_VIOLATION_FLAGS = (
    "incomplete",
    "backwards",
    "wrong_stay",
    "repeated",
    "conflicting",
    "too_close",
)


def find_invalid_records(records: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return invalid rows with a flag per violation. Duplicate rows appear once, with their count in ``copies``.

    A row with a null is ``incomplete`` and skips the other checks. A visit is ``conflicting`` if it is stored
    with multiple end or stay times, numbered in ``variant``, and ``too_close`` if it starts within ``gap`` of
    the end of any earlier visit for the same mac and shop. The latest end time is carried forward across days,
    so each window partition holds at most one day of a device's visits.
    """
    deduped = records.groupBy(*_DEVICE, *_TIME_COLUMNS).agg(count("*").alias("copies"))
    complete = deduped.dropna().withColumn("day", epoch_day("in_time"))
    day_window = Window.partitionBy(*_DEVICE, "day").orderBy("in_time")
    visit_window = Window.partitionBy(*_DEVICE, "day", "in_time")
    max_prev_end = greatest(
        "carried",
        F.max("out_time").over(day_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    flagged = complete.join(
        _find_cross_day_overlaps(records, gap), [*_DEVICE, "day"], "left"
    ).select(
        *deduped.columns,
        row_number()
        .over(visit_window.orderBy("out_time", "stay_time"))
        .alias("variant"),
        (col("out_time") < col("in_time")).alias("backwards"),
        (~col("stay_time").eqNullSafe(try_subtract("out_time", "in_time"))).alias(
            "wrong_stay"
        ),
        (col("copies") > 1).alias("repeated"),
        (count("*").over(visit_window) > 1).alias("conflicting"),
        (col("in_time") - gap <= max_prev_end).alias("too_close"),
    )
    incomplete = deduped.withColumn(
        "incomplete", greatest(*(isnull(name) for name in (*_DEVICE, *_TIME_COLUMNS)))
    )
    return (
        flagged.unionByName(incomplete.filter("incomplete"), allowMissingColumns=True)
        .fillna(False, _VIOLATION_FLAGS)
        .filter(greatest(*_VIOLATION_FLAGS))
        .select(*deduped.columns, "variant", *_VIOLATION_FLAGS)
    )


def _find_cross_day_overlaps(records: DataFrame, gap: int) -> DataFrame:
    """Find the few device-days that start at most ``gap`` after the latest end time of prior days (``carried``)."""
    prior_days_window = (
        Window.partitionBy(*_DEVICE)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records.dropna(subset=[*_DEVICE, *_TIME_COLUMNS])
        .groupBy(*_DEVICE, epoch_day("in_time").alias("day"))
        .agg(*interval_bounds())
        .withColumn("carried", F.max("out_time").over(prior_days_window))
        .filter(col("in_time") - gap <= col("carried"))
        .select(*_DEVICE, "day", "carried")
    )


def run_audit(records: DataFrame, output_dir: str, gap: int = VISIT_GAP) -> DataFrame:
    """Write invalid visit records to ``visit_findings`` and per-shop violation counts to ``visit_summary``."""
    findings = write_table(
        find_invalid_records(records, gap), f"{output_dir}/visit_findings"
    )

    def count_violations(flag: str, weight: Column) -> Column:
        return F.sum(when(col(flag), weight)).alias(flag)

    violations = findings.groupBy("shop_id").agg(
        *(
            count_violations(flag, col("copies"))
            for flag in ("incomplete", "backwards", "wrong_stay")
        ),
        count_violations("repeated", col("copies") - 1),
        *(
            count_violations(flag, (col("variant") == 1).cast("int"))
            for flag in ("conflicting", "too_close")
        ),
    )
    row_counts = records.groupBy("shop_id").agg(count("*").alias("n_rows"))
    return write_table(
        row_counts.join(violations, "shop_id", "left").fillna(0, _VIOLATION_FLAGS),
        f"{output_dir}/visit_summary",
    )


def audit_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, conflicting and overlapping visit records per shop.

    Returns one row per shop_id, with its total row count in n_rows. incomplete, backwards, wrong_stay and
    repeated count rows; conflicting and too_close count visits.
    """
    return run_audit(load_records(spark, data_dir), new_scratch_path(spark, "audit"))

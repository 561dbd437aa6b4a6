"""Build the visit table used by the reports from raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when

from storetide.operators.sessions import (
    to_point_intervals,
    preaggregate_intervals,
    extend_until_next,
    merge_spans_into_visits,
)
from storetide.rules import VISIT_GAP
from storetide.session import run_concurrently
from storetide.sources import exports
from storetide.sources.json_lines import write_json_lines
from storetide.sources.log_files import read_log
from storetide.sources.scratch import new_scratch_path, materialize
from storetide.sources.tables import write_table

_QUARANTINE_COLUMNS = ("file_name", "fault", "line_text")


def validate_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Parse and validate the non-blank lines of a log, returning one row per line with ``n_rows`` set to 1.

    Valid sightings populate only ``mac`` and ``t``. Rejected lines populate only the file name, fault and line text.
    """
    is_valid = col("fault").isNull()
    return (
        read_log(spark, log_path)
        .filter(trim("line_text") != "")
        .select(
            when(is_valid, col("mac")).alias("mac"),
            when(is_valid, col("seen_time").try_cast("bigint")).alias("t"),
            *(when(~is_valid, col(name)).alias(name) for name in _QUARANTINE_COLUMNS),
            lit(1).alias("n_rows"),
        )
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the valid sightings from a validated log."""
    return validated_lines.filter(col("fault").isNull()).drop(*_QUARANTINE_COLUMNS)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with file_name, fault, line_text and the line count n_rows."""
    return validated_lines.filter(col("fault").isNotNull()).select(
        *_QUARANTINE_COLUMNS, "n_rows"
    )


def run_extraction(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    gap: int = VISIT_GAP,
    legacy: bool = False,
    parquet: bool = False,
) -> DataFrame:
    """Sessionize a log into ``visits``, write rejected lines to ``quarantine``, and return the written visits.

    With ``legacy``, a visit lasts until the first sighting after the gap. With ``parquet``, the visits are
    written as Parquet instead of JSON lines. Rejected lines are included in the first shuffle with the
    sightings, so the log is parsed once and only the pre-aggregated spans are materialized.
    """
    point_intervals = to_point_intervals(validate_log(spark, log_path))
    spans = materialize(
        preaggregate_intervals(
            point_intervals, ["mac", *_QUARANTINE_COLUMNS], gap, totals=["n_rows"]
        ),
        "spans",
    )
    visits = merge_spans_into_visits(
        get_accepted_lines(spans), ["mac"], gap, totals=["n_rows"]
    )
    visits = extend_until_next(visits, ["mac"]) if legacy else visits.drop("n_rows")
    written_visits, _ = run_concurrently(
        spark,
        lambda: (write_table if parquet else write_json_lines)(
            visits, f"{output_dir}/visits"
        ),
        lambda: write_json_lines(get_rejected_lines(spans), f"{output_dir}/quarantine"),
    )
    return written_visits


def extract_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit table from the raw log files.

    One row per device visit, with mac, in_time, out_time and stay_time, read back from the written table.
    Invalid lines are quarantined instead of failing the job.
    """
    with exports.log_line_files(spark, data_dir) as log_path:
        return run_extraction(spark, log_path, new_scratch_path(spark, "extraction"))


def extract_visits_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visit table from the probe log files using the legacy rule for visit end times.

    One row per device visit, with mac, in_time, out_time and stay_time. A visit ends when the next starts,
    and a MAC seen only once has no visit. Provided for compatibility with existing tables built this way.
    """
    with exports.probe_log_files(spark, data_dir) as log_path:
        return run_extraction(
            spark, log_path, new_scratch_path(spark, "extraction"), legacy=True
        )

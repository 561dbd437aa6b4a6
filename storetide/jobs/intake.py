"""Log ingestion: clean probe uploads and validate log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from storetide.functions.fields import is_epoch
from storetide.functions.macs import hex_digits, is_canonical, with_colons
from storetide.operators.ranking import top_per_group
from storetide.plans.records import SIGHTING_COLUMNS, cast_log_columns
from storetide.session import persisted
from storetide.sources.json_lines import write_json_lines
from storetide.sources.log_files import parse_lines, write_log
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table, write_table


def validate_readings(uploads: DataFrame) -> DataFrame:
    """Explode the raw readings of each upload's first delivery, adding a rejection ``reason`` to invalid ones."""
    rejection_reason = (
        when(col("reading").isNull(), "no_reading")
        .when(col("digits").isNull(), "bad_mac")
        .when(~is_epoch("reading.seen_time"), "bad_time")
    )
    return (
        top_per_group(uploads, ["upload_id"], ["received_at"], 1)
        .select("upload_id", "probe_id", explode("readings").alias("reading"))
        .withColumn("digits", hex_digits("reading.mac"))
        .select(
            "upload_id",
            "probe_id",
            rejection_reason.alias("reason"),
            "digits",
            "reading.*",
        )
    )


def normalise_valid_readings(validated_readings: DataFrame) -> DataFrame:
    """Filter to valid readings, cast their columns and convert MAC addresses to the canonical format."""
    return cast_log_columns(
        validated_readings.filter(col("reason").isNull())
    ).withColumn("mac", with_colons("digits"))


def run_upload_cleaning(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Flatten uploads into normalised ``log`` files and an ``upload_quarantine``, and return the written records.

    Only the first delivery of each upload is used, MAC addresses are normalised, and records are deduplicated.
    """
    with persisted(validate_readings(uploads)) as readings:
        rejected = readings.filter(col("reason").isNotNull()).drop("digits")
        write_json_lines(rejected, f"{output_dir}/upload_quarantine")
        records = (
            normalise_valid_readings(readings)
            .select(*SIGHTING_COLUMNS)
            .distinct()
            .withColumnRenamed("t", "seen_time")
        )
        return cast_log_columns(write_log(records, f"{output_dir}/log"))


def run_validation(lines: DataFrame, probes: DataFrame, output_dir: str) -> DataFrame:
    """Validate each log line, writing invalid lines to ``line_findings`` and counts to ``line_summary``.

    Adds 'odd_mac' and 'unknown_probe' checks to those in ``parse_lines``. Valid lines are aggregated
    map-side, so a single pass produces both outputs and only invalid lines are retained individually.
    """
    registered_probes = probes.select("probe_id", lit(True).alias("registered"))
    content_fault = when(~is_canonical("mac"), "odd_mac").when(
        col("registered").isNull(), "unknown_probe"
    )
    line_counts = (
        parse_lines(lines)
        .join(registered_probes, "probe_id", "left")
        .withColumn("verdict", coalesce("fault", content_fault, lit("ok")))
        .withColumn(
            "finding", when(col("verdict") != "ok", struct("line_id", "line_text"))
        )
        .groupBy("file_name", "verdict", "finding")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("line_id"))
    )
    with persisted(line_counts):
        findings = line_counts.select(
            "line_id", "file_name", "finding.line_text", "verdict"
        )
        write_table(
            findings.filter(col("verdict") != "ok"), f"{output_dir}/line_findings"
        )
        summary = line_counts.groupBy("file_name", "verdict").agg(
            F.sum("n_lines").alias("n_lines"), F.min("line_id").alias("first_line_id")
        )
        return write_table(summary, f"{output_dir}/line_summary")


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten probe uploads into normalised log records, dropping retries and invalid readings.

    One row per distinct probe_id, mac, t, rssi and range_m. Probes report MAC addresses in different formats,
    so without normalisation one device would be counted as several.
    """
    return run_upload_cleaning(
        read_table(spark, data_dir, "probe_uploads"), new_scratch_path(spark, "uploads")
    )


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each log file by validation result.

    One row per file_name and verdict, with n_lines and first_line_id, which locates the first occurrence.
    """
    lines, probes = (
        read_table(spark, data_dir, name) for name in ("log_lines", "probes")
    )
    return run_validation(lines, probes, new_scratch_path(spark, "validation"))

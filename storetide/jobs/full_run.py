"""Resumable end-to-end pipeline from raw log files to the visit table and all five reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storetide.jobs.extraction import (
    get_accepted_lines,
    get_rejected_lines,
    validate_log,
)
from storetide.operators.sessions import sessionize
from storetide.plans.traffic import daily, intraday
from storetide.rules import VISIT_GAP
from storetide.session import run_concurrently
from storetide.sources import exports
from storetide.sources.folders import (
    iter_child_names,
    exists,
    qualify_path,
    has_success_marker,
)
from storetide.sources.json_lines import write_json_lines
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import write_table_once

# The (count, rate) columns that each report contributes to the summary.
_SUMMARY_METRICS = {
    "day": ("customer_num", "jump_out_rate"),
    "flow": ("num", None),
    "entry": ("num", "in_rate"),
    "bounce": ("jump_num", "jump_rate"),
    "departure": ("num", None),
}


def run_all_reports(
    spark: SparkSession, log_path: str, output_dir: str, gap: int = VISIT_GAP
) -> DataFrame:
    """Write a log's quarantined lines, its visits and the five reports, and return a summary of the reports.

    Buckets are end-exclusive to avoid double counting, and rates keep their full precision. The output
    directory is tied to one log path and gap: a rerun skips completed outputs and writes only the rest,
    and a different log path or gap raises an error.
    The parsed lines are written first, so a restart uses the same snapshot even if the log has grown.
    Parsed lines and visits are read repeatedly and stored as Parquet; the other outputs are JSON lines.
    """
    _init_or_validate_output_dir(spark, output_dir, log_path, gap)
    validated_lines = write_table_once(
        validate_log(spark, log_path), f"{output_dir}/parsed"
    )
    sightings = get_accepted_lines(validated_lines)

    def write_json_once(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{name}"
        return (
            spark.read.schema(df.schema).json(path)
            if has_success_marker(spark, path)
            else write_json_lines(df, path)
        )

    visits, flow, _ = run_concurrently(
        spark,
        partial(
            write_table_once, sessionize(sightings, gap=gap), f"{output_dir}/visits"
        ),
        partial(
            write_json_once,
            "flow",
            intraday.compute_footfall(sightings).orderBy("time"),
        ),
        partial(write_json_once, "quarantine", get_rejected_lines(validated_lines)),
    )
    reports = {
        "day": daily.format_daily_report(daily.compute_daily_metrics(visits)),
        "entry": intraday.compute_entry_rate(intraday.count_entries(visits), flow),
        "bounce": intraday.compute_bounce_rate(visits),
        "departure": intraday.count_departures(visits),
    }
    written_reports = run_concurrently(
        spark,
        *(
            partial(write_json_once, name, df.orderBy("time"))
            for name, df in reports.items()
        ),
    )
    return reduce(
        DataFrame.unionByName,
        map(_select_summary_metrics, ["flow", *reports], [flow, *written_reports]),
    )


def _init_or_validate_output_dir(
    spark: SparkSession, output_dir: str, log_path: str, gap: int
) -> None:
    """Save the log path and gap in a new output directory, or check that they match the saved settings."""
    settings_path = f"{output_dir}/settings"
    if not exists(spark, settings_path) and any(iter_child_names(spark, output_dir)):
        raise FileExistsError(f"{output_dir} holds something other than a full run")
    requested_settings = {"log_path": qualify_path(spark, log_path), "gap": gap}
    settings_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in requested_settings.items())
    )
    if (
        saved_settings := write_table_once(settings_df, settings_path).first().asDict()
    ) != requested_settings:
        raise ValueError(
            f"{output_dir} holds a run with {saved_settings}, not {requested_settings}; choose another folder"
        )


def _select_summary_metrics(name: str, report: DataFrame) -> DataFrame:
    count_col, rate_col = _SUMMARY_METRICS[name]
    rate_expr = col(rate_col) if rate_col else lit(None).cast("double")
    return report.select(
        lit(name).alias("report"),
        "time",
        col(count_col).alias("num"),
        rate_expr.alias("rate"),
    )


def all_reports_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw log files and return the summary metrics of all five reports.

    One row per report and bucket time. num counts the visits for 'day', the devices for 'flow', and the
    entries, bounces or departures for the others. rate is the entry rate for 'entry', and the bounce rate
    for 'day' and 'bounce'.
    """
    with exports.log_line_files(spark, data_dir) as log_path:
        return run_all_reports(spark, log_path, new_scratch_path(spark, "full-run"))

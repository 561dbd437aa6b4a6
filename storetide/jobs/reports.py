"""Standalone jobs for the five published reports.

Reports built from the stored visit table keep their established definition by default: buckets are ``closed``
(both bounds inclusive) and rows are not deduplicated. Rates are written with two decimal places, while the
returned rows keep full precision. Malformed input lines go to a quarantine directory next to the report.
If the input is entirely unreadable, the job fails before overwriting the previous report.
"""

from pyspark.sql import DataFrame, SparkSession

from storetide.jobs.extraction import get_accepted_lines, validate_log
from storetide.plans.records import load_sightings
from storetide.plans.traffic import daily, intraday
from storetide.rules import BOUNCE_STAY, DAY, DEEP_STAY, FIVE_MINUTES
from storetide.session import run_concurrently
from storetide.sources import exports, schemas
from storetide.sources.json_lines import publish_report, read_flow, read_visits
from storetide.sources.scratch import new_scratch_path, materialize


def run_day_report(
    spark: SparkSession,
    visits_path: str,
    output_dir: str,
    width: int = DAY,
    closed: bool = True,
    bounce: int = BOUNCE_STAY,
    deep: int = DEEP_STAY,
    visits_format: str = "auto",
) -> DataFrame:
    """Write a visit table's daily rates, mean stay, new and returning customer counts and visit counts to ``day``."""
    path = f"{output_dir}/day"
    visits = read_visits(
        spark,
        visits_path,
        ["in_time", "stay_time", "mac"],
        f"{path}_quarantine",
        visits_format,
    )
    metrics = daily.compute_daily_metrics(
        visits, width=width, closed=closed, bounce=bounce, deep=deep
    )
    return publish_report(daily.format_daily_report(metrics), path)


def run_entry_rate_report(
    spark: SparkSession,
    visits_path: str,
    flow_path: str,
    output_dir: str,
    closed: bool = True,
    visits_format: str = "auto",
) -> DataFrame:
    """Write per-minute entry counts and entry rates, relative to the flow table's footfall, to ``entry``."""
    path = f"{output_dir}/entry"
    visits, flow = run_concurrently(
        spark,
        lambda: read_visits(
            spark,
            visits_path,
            ["in_time", "stay_time"],
            f"{path}_quarantine",
            visits_format,
        ),
        lambda: read_flow(spark, flow_path, f"{path}_flow_quarantine"),
    )
    rates = intraday.compute_entry_rate(
        intraday.count_entries(visits, closed=closed),
        intraday.sum_flow_across_shops(flow),
    )
    return publish_report(rates.drop("flow"), path)


def run_bounce_report(
    spark: SparkSession,
    visits_path: str,
    output_dir: str,
    width: int = FIVE_MINUTES,
    closed: bool = True,
    bounce: int = BOUNCE_STAY,
    visits_format: str = "auto",
) -> DataFrame:
    """Write the arrivals, bounces and bounce rate per bucket (five minutes by default) to ``bounce``."""
    path = f"{output_dir}/bounce"
    visits = read_visits(
        spark,
        visits_path,
        ["in_time", "stay_time"],
        f"{path}_quarantine",
        visits_format,
    )
    return publish_report(
        intraday.compute_bounce_rate(visits, width, closed, bounce), path
    )


def run_departure_report(
    spark: SparkSession,
    visits_path: str,
    output_dir: str,
    width: int = FIVE_MINUTES,
    closed: bool = True,
    visits_format: str = "auto",
) -> DataFrame:
    """Write the number of visits ending in each bucket (five minutes by default) to ``departure``."""
    path = f"{output_dir}/departure"
    visits = read_visits(
        spark, visits_path, ["out_time"], f"{path}_quarantine", visits_format
    )
    return publish_report(intraday.count_departures(visits, width, closed), path)


def run_flow_report(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Count the distinct devices per minute in the log files and write the result to ``flow``."""
    return publish_flow(
        materialize(get_accepted_lines(validate_log(spark, log_path)), "sightings"),
        output_dir,
    )


def publish_flow(sightings: DataFrame, output_dir: str) -> DataFrame:
    """Compute footfall from ``sightings``, write it to ``flow``, and return the written table."""
    publish_report(intraday.compute_footfall(sightings), f"{output_dir}/flow")
    return sightings.sparkSession.read.schema(schemas.FLOW_SCHEMA).json(
        f"{output_dir}/flow"
    )


def day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bounce and deep-visit rates, mean stay, new and returning customer counts and visit counts.

    One row per day from the first stored arrival, including empty days: its start time, jump_out_rate,
    deep_in_rate, avg_stay_time, customers as new_num and old_num, and visits as customer_num. Both day
    bounds are inclusive.
    """
    with exports.visit_files(spark, data_dir) as visits_path:
        return run_day_report(spark, visits_path, new_scratch_path(spark, "reports"))


def entry_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries per minute and their share of footfall.

    One row per minute with an entry: its start time, num, and in_rate, which is null where no footfall was
    recorded. Both bucket bounds are inclusive, and counts are aggregated across all shops.
    """
    with exports.visit_files(spark, data_dir) as visits_path, exports.flow_files(
        spark, data_dir
    ) as flow_path:
        return run_entry_rate_report(
            spark, visits_path, flow_path, new_scratch_path(spark, "reports")
        )


def bounce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of stored visits that ended within three minutes, per five-minute bucket.

    One row per bucket with an arrival: its start time, visit_num, the bounces as jump_num, and jump_rate.
    Both bucket bounds are inclusive.
    """
    with exports.visit_files(spark, data_dir) as visits_path:
        return run_bounce_report(spark, visits_path, new_scratch_path(spark, "reports"))


def departure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored visits ending in each five-minute bucket.

    One row per bucket with a departure, starting from the first departure: its start time and num. Both
    bucket bounds are inclusive.
    """
    with exports.visit_files(spark, data_dir) as visits_path:
        return run_departure_report(
            spark, visits_path, new_scratch_path(spark, "reports")
        )


def people_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flow table by counting the devices seen in each minute of the probe log.

    One row per minute with a sighting: its start time and num, the distinct MAC count. This is the
    denominator of the entry rate.
    """
    return publish_flow(
        load_sightings(spark, data_dir), new_scratch_path(spark, "reports")
    )

"""Build a clean copy of the stored visit table when the audit finds violations that would distort the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from storetide.functions.fields import is_filled
from storetide.operators.sessions import merge_intervals
from storetide.plans.records import load_records
from storetide.rules import VISIT_GAP
from storetide.session import run_concurrently
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import write_table


def run_compaction(
    records: DataFrame, output_dir: str, gap: int = VISIT_GAP
) -> DataFrame:
    """Write deduplicated visits to ``clean_visits`` and invalid rows to ``visit_quarantine``.

    A row is valid if it has a mac and ``in_time <= out_time``. Valid rows with the same shop, mac and start time
    are deduplicated by latest load, then latest end time. Remaining visits within ``gap`` of each other are merged
    and their stay time is recomputed. The output can be used as input to the report jobs.
    """
    is_valid = is_filled("mac") & coalesce(
        col("in_time") <= col("out_time"), lit(False)
    )
    latest_out_time = F.max(struct("loaded_at", "out_time"))["out_time"]
    deduped = (
        records.filter(is_valid)
        .groupBy("shop_id", "mac", "in_time")
        .agg(latest_out_time.alias("out_time"), count("*").alias("n_rows"))
    )
    merged = merge_intervals(deduped, ["shop_id", "mac"], gap, totals=["n_rows"])
    visits, _ = run_concurrently(
        records.sparkSession,
        lambda: write_table(merged, f"{output_dir}/clean_visits"),
        lambda: write_table(
            records.filter(~is_valid), f"{output_dir}/visit_quarantine"
        ),
    )
    return visits


def compact_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits with corrections applied, overlaps merged, and duplicate and invalid rows removed.

    One row per visit of a mac to a shop_id: in_time, out_time, stay_time and n_rows, the number of source rows.
    """
    return run_compaction(
        load_records(spark, data_dir), new_scratch_path(spark, "compaction")
    )

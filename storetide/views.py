"""Expose a data folder's tables and derived datasets as SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from storetide.operators.sessions import sessionize
from storetide.plans.records import extract_entries, extract_sightings
from storetide.plans.traffic.visit_tables import build_shop_visits
from storetide.rules import VISIT_GAP
from storetide.sources.folders import exists
from storetide.sources.schemas import TABLE_SCHEMAS
from storetide.sources.tables import read_table, get_table_path


def register_views(
    spark: SparkSession, data_dir: str, gap: int = VISIT_GAP
) -> list[str]:
    """Create a temporary view for each table in the folder and return the view names.

    ``sightings``, ``visits``, ``shop_visits`` and ``entries`` are added if their source tables exist. Views
    are recomputed by each statement that reads them; use ``CACHE TABLE`` on any that are read repeatedly.
    """
    views = {
        name: read_table(spark, data_dir, name)
        for name in TABLE_SCHEMAS
        if exists(spark, get_table_path(data_dir, name))
    }
    if "probe_log" in views:
        views["sightings"] = extract_sightings(views["probe_log"])
        views["visits"] = sessionize(views["sightings"], gap=gap)
        if "probes" in views:
            views["shop_visits"] = build_shop_visits(
                views["sightings"], views["probes"], gap
            )
    if "visit_records" in views:
        views["entries"] = extract_entries(views["visit_records"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

"""Registry of named queries: functions that take ``(spark, data_dir)`` and read the tables in that directory."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from storetide.jobs import (
    archive,
    audit,
    compaction,
    erasure,
    extraction,
    full_run,
    intake,
    nightly,
    reports,
    visit_upkeep,
)
from storetide.models import device_kinds, forecast, returns, rotation, segments
from storetide.plans.customers import companions, habits, residents, retention
from storetide.plans.estimates import sketches
from storetide.plans.movement import between_shops, heatmap, in_shop
from storetide.plans.probes import calibration, coverage, health, placement
from storetide.plans.shops import (
    flow,
    occupancy,
    performance,
    scorecard,
    staffing,
    trends,
)
from storetide.plans.traffic import daily, intraday, tuning, visit_tables
from storetide.streaming import (
    ingest,
    live_footfall,
    live_probes,
    live_reports,
    live_uploads,
    live_visits,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_FUNCTIONS = (
    extraction.extract_visits,
    extraction.extract_visits_compat,
    reports.day_report,
    reports.entry_rate_report,
    reports.bounce_report,
    reports.departure_report,
    reports.people_flow_report,
    full_run.all_reports_from_log,
    intake.clean_uploads,
    intake.validate_log_lines,
    archive.archive_probe_log,
    audit.audit_visit_records,
    compaction.compact_visit_records,
    erasure.erase_devices,
    visit_upkeep.merge_log_into_visits,
    visit_upkeep.repair_visits_after_load,
    nightly.customer_registry_upsert,
    nightly.shop_day_report_incremental,
    visit_tables.probe_observations,
    visit_tables.distinct_devices,
    visit_tables.visits,
    visit_tables.visits_compat,
    visit_tables.visits_gap6h,
    visit_tables.shop_visits,
    daily.base_day,
    daily.event_day_report,
    daily.cumulative_customers,
    daily.daily_visits,
    daily.daily_customers,
    daily.new_returning_daily,
    daily.daily_bounce_rate,
    daily.daily_deep_rate,
    daily.daily_avg_stay,
    intraday.people_flow_per_minute,
    intraday.entries_per_minute,
    intraday.entries_per_minute_closed,
    intraday.entry_rate_per_minute,
    intraday.bounce_per_5min,
    intraday.bounce_per_5min_closed,
    intraday.departures_per_5min,
    intraday.departures_per_5min_closed,
    tuning.gap_sensitivity,
    tuning.range_cutoff_footfall,
    habits.visit_cycle,
    habits.customer_activity,
    habits.top_customers_per_shop,
    retention.cohort_retention,
    retention.rolling_active_customers,
    retention.customer_lifecycle_weekly,
    retention.return_curve,
    residents.resident_devices,
    residents.daily_kpis_without_residents,
    companions.companion_pairs,
    companions.companion_groups,
    performance.shop_funnel,
    performance.stay_duration_profile,
    performance.shop_entry_rate_ranking,
    performance.customer_rollup,
    scorecard.shop_scorecard,
    flow.completed_people_flow,
    trends.weekday_hour_profile,
    trends.week_over_week,
    trends.unusual_shop_days,
    occupancy.occupancy_per_5min,
    occupancy.shop_peak_occupancy,
    staffing.staff_cover,
    between_shops.shop_overlap,
    between_shops.mall_trips,
    between_shops.shop_transitions,
    between_shops.shop_flow_rank,
    in_shop.zone_dwell,
    in_shop.zone_paths,
    in_shop.device_positions,
    heatmap.floor_heatmap,
    health.probe_outages,
    health.probe_health_daily,
    calibration.calibrate_probe_signal,
    calibration.estimate_missing_ranges,
    placement.probe_placement_hints,
    coverage.footfall_map,
    coverage.random_mac_share,
    coverage.shared_addresses,
    sketches.approx_hourly_footfall,
    sketches.approx_customer_reach,
    sketches.approx_stay_quantiles,
    sketches.approx_heavy_devices,
    ingest.stream_log_ingest,
    ingest.stream_dedup_sightings,
    live_visits.stream_visits,
    live_visits.stream_daily_visits,
    live_footfall.stream_footfall_per_minute,
    live_footfall.stream_shop_footfall_sliding,
    live_footfall.stream_last_seen,
    live_reports.stream_bounce_departures,
    live_reports.stream_new_returning,
    live_reports.stream_entry_rate,
    live_uploads.stream_reports_from_uploads,
    live_probes.stream_probe_silences,
    rotation.link_rotating_macs,
    rotation.rotation_overcount_daily,
    segments.customer_segments,
    returns.predict_return,
    forecast.forecast_shop_entries,
    device_kinds.classify_device_kind,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _QUERY_FUNCTIONS}


def get_description(function: Callable) -> str:
    """Return the docstring of a query or job as plain text."""
    return inspect.getdoc(function).replace("``", "'")


def get_summary(function: Callable) -> str:
    """Return the first line of the description."""
    return get_description(function).splitlines()[0]


def load_reference_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL for a query, or return None if it has no SQL equivalent.

    Reads ``<query name>.sql`` from the directory of the query's module and prepends ``shared_terms.sql``.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql_path = Path(__file__).with_name("shared_terms.sql")
    return f"{shared_sql_path.read_text()}SELECT * FROM (\n{sql_path.read_text()})"

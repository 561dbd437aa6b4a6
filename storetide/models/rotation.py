"""Link a phone's successive random MAC addresses so that one visit isn't counted as several.

A MAC rotation appears in the log as one random address's last sighting in a shop, followed shortly by
another's first sighting, both from inside the shop and with similar signal strength. Two addresses are
linked only if each is the other's only candidate, so ambiguous matches in busy periods stay unlinked.
Candidates are counted with a window function, without generating candidate pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from storetide.functions.clock import day_to_date, epoch_day, floor_div
from storetide.functions.macs import PLACEHOLDER_MAC, mac_kind
from storetide.functions.stays import is_deep_visit
from storetide.operators.components import connected_components
from storetide.operators.neighbours import with_overlapping_blocks
from storetide.operators.sessions import (
    to_point_intervals,
    interval_bounds,
    merge_intervals,
    stay_time,
)
from storetide.plans.probes.calibration import fit_path_loss
from storetide.plans.records import join_shop_probes, extract_sightings
from storetide.rules import VISIT_GAP
from storetide.sources.scratch import materialize
from storetide.sources.tables import read_table

# A track is one MAC's visit to one shop. This key order makes a component's minimum track its earliest.
_TRACK_KEYS = ("in_time", "mac", "shop_id")


def build_random_mac_tracks(
    probe_log: DataFrame, probes: DataFrame, gap: int = VISIT_GAP
) -> DataFrame:
    """Sessionize random MACs into tracks with mean ``range_m`` and ``signal_db``, plus ``is_first`` and ``is_last``.

    Signal strength is relative to each probe's RSSI at one metre, which makes it comparable across probes.
    """
    sightings = extract_sightings(probe_log).filter(
        (mac_kind("mac") == "private") & (col("mac") != PLACEHOLDER_MAC)
    )
    calibrated_probes = probes.join(fit_path_loss(probe_log), "probe_id", "left")
    signal = col("rssi") - col("intercept")
    distance = when(col("range_m") >= 0, col("range_m"))
    sum_cols = {
        "signal_sum": signal,
        "signal_num": signal.isNotNull().cast("int"),
        "range_sum": distance,
        "range_num": distance.isNotNull().cast("int"),
    }
    readings = to_point_intervals(
        join_shop_probes(sightings, calibrated_probes)
    ).withColumns(sum_cols)
    track_window = Window.partitionBy("mac", "shop_id").orderBy("in_time")
    return merge_intervals(readings, ["mac", "shop_id"], gap, list(sum_cols)).select(
        *_TRACK_KEYS,
        "out_time",
        try_divide("range_sum", "range_num").alias("range_m"),
        try_divide("signal_sum", "signal_num").alias("signal_db"),
        lag("in_time").over(track_window).isNull().alias("is_first"),
        lead("in_time").over(track_window).isNull().alias("is_last"),
    )


def find_mac_rotations(
    tracks: DataFrame, max_gap: int = 180, max_range_m: float = 12, band_db: int = 10
) -> DataFrame:
    """Find pairs of tracks, ``earlier`` and ``later``, that are each other's only candidate match.

    The later track starts 1 to ``max_gap`` seconds after the earlier one ends, in the same or an adjacent
    signal band. Both must average within ``max_range_m`` of the probes, which excludes passers-by.
    """
    endpoints_expr = "stack(2, in_time, false, is_first, out_time, true, is_last) AS (t, vanishes, counts)"
    events = (
        tracks.filter((col("range_m") <= max_range_m) & col("signal_db").isNotNull())
        .select(
            "shop_id",
            struct(*_TRACK_KEYS).alias("track"),
            "signal_db",
            expr(endpoints_expr),
        )
        .filter("counts")
        .groupBy(
            "shop_id",
            floor_div("signal_db", band_db).alias("own_band"),
            "t",
            "vanishes",
        )
        .agg(count("*").alias("tracks"), F.min("track").alias("track"))
        .withColumn("band", explode(sequence(col("own_band") - 1, col("own_band") + 1)))
    )
    band_window = Window.partitionBy("shop_id", "band", "block").orderBy("t")
    is_end, track = col("vanishes"), col("track")

    def find_unique_candidate(condition: Column, start: int, end: int) -> Column:
        frame = band_window.rangeBetween(start, end)
        return when(
            F.sum(when(condition, col("tracks"))).over(frame) == 1,
            F.min(when(condition, track)).over(frame),
        )

    return (
        with_overlapping_blocks(events, look_back=max_gap, look_ahead=max_gap)
        .withColumns(
            {
                "earlier": when(is_end, track).otherwise(
                    find_unique_candidate(is_end, -max_gap, -1)
                ),
                "later": when(~is_end, track).otherwise(
                    find_unique_candidate(~is_end, 1, max_gap)
                ),
            }
        )
        .filter(
            "owned AND band = own_band AND earlier IS NOT NULL AND later IS NOT NULL"
        )
        .groupBy("earlier", "later")
        .agg(count("*").alias("sides"))
        .filter(col("sides") == 2)
        .drop("sides")
    )


def link_addresses(probe_log: DataFrame, probes: DataFrame) -> DataFrame:
    """Return every random MAC track with the first MAC and start time of the visit it belongs to.

    Columns: shop_id, mac, in_time, out_time, phone_mac, visit_in_time and a ``linked`` flag.
    """
    tracks = materialize(build_random_mac_tracks(probe_log, probes), "tracks")
    components = connected_components(
        find_mac_rotations(tracks), "earlier", "later"
    ).select("node.*", "root")
    return tracks.join(components, list(_TRACK_KEYS), "left").select(
        "shop_id",
        "mac",
        "in_time",
        "out_time",
        coalesce("root.mac", "mac").alias("phone_mac"),
        coalesce("root.in_time", "in_time").alias("visit_in_time"),
        col("root").isNotNull().alias("linked"),
    )


def measure_rotation_effect(linked_tracks: DataFrame) -> DataFrame:
    """Count random MAC visits per date, before and after linking."""
    visits = (
        linked_tracks.withColumn("stay_time", stay_time())
        .groupBy("shop_id", "phone_mac", "visit_in_time")
        .agg(
            *interval_bounds(),
            count("*").alias("tracks"),
            count_if(is_deep_visit()).alias("deep_tracks"),
        )
        .withColumn("stay_time", stay_time())
    )
    return visits.groupBy(day_to_date(epoch_day("in_time")).alias("visit_date")).agg(
        F.sum("tracks").alias("raw_visits"),
        count("*").alias("linked_visits"),
        F.sum("deep_tracks").alias("raw_deep"),
        count_if(is_deep_visit()).alias("linked_deep"),
    )


def link_rotating_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each random MAC visit to the first MAC that the phone used during that visit.

    Returns one row per visit of a random MAC to a shop_id, with its in_time and out_time. Rows sharing
    shop_id, phone_mac and visit_in_time form one phone's visit; linked is true if it has multiple rows.
    """
    return link_addresses(
        read_table(spark, data_dir, "probe_log"), read_table(spark, data_dir, "probes")
    )


def rotation_overcount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily overcount of visits and undercount of deep visits caused by MAC rotation.

    Returns one row per visit_date, for random MACs only: raw_visits and raw_deep before linking,
    linked_visits and linked_deep after.
    """
    return measure_rotation_effect(link_rotating_macs(spark, data_dir))

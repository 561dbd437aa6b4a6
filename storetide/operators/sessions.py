"""Gap-based sessionization: group a key's sightings or intervals into visits when they are close in time.

Sorting each device's sightings would send a placeholder address, which holds a large share of the log,
to a single task. To avoid this skew, ``preaggregate_intervals`` first aggregates into time slots too
short to contain a session break; it combines map-side and distributes a hot key across its slots. Only
the slots are then sorted, and their count depends on the time range rather than the data volume: at most
288 per key and day with a five-minute gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, zeroifnull

from storetide.functions import sum_columns
from storetide.functions.clock import floor_div
from storetide.rules import VISIT_GAP


def sessionize(
    sightings: DataFrame, keys: Sequence[str] = ("mac",), gap: int = VISIT_GAP
) -> DataFrame:
    """Group rows with a timestamp ``t`` into visits (keys, in_time, out_time, stay_time).

    Inactivity longer than ``gap`` starts a new visit. A visit lasts from its first sighting to its
    last, so a single sighting produces a visit of length 0.
    """
    return merge_intervals(to_point_intervals(sightings), keys, gap)


def sessionize_until_next(
    sightings: DataFrame, keys: Sequence[str] = ("mac",), gap: int = VISIT_GAP
) -> DataFrame:
    """Sessionize with the legacy closing rule: a visit ends at the first sighting after the gap.

    Inactivity therefore counts as stay time, and a key's visits are contiguous from its first sighting
    to its last. The final sighting only closes a visit, so a key seen once has no visits.
    """
    intervals = to_point_intervals(sightings).withColumn("n_rows", lit(1))
    return extend_until_next(
        merge_intervals(intervals, keys, gap, totals=["n_rows"]), keys
    )


def extend_until_next(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the legacy closing rule to standard visits, which must have their sighting count in ``n_rows``."""
    next_start = lead("in_time").over(Window.partitionBy(*keys).orderBy("in_time"))
    return (
        visits.withColumn("next_start", next_start)
        .filter(col("next_start").isNotNull() | (col("n_rows") > 1))
        .select(*keys, "in_time", coalesce("next_start", "out_time").alias("out_time"))
        .withColumn("stay_time", stay_time())
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Transitively merge each key's intervals that overlap or are at most ``gap`` apart, summing ``totals``."""
    return merge_spans_into_visits(
        preaggregate_intervals(intervals, keys, gap, totals), keys, gap, totals
    )


def to_point_intervals(sightings: DataFrame) -> DataFrame:
    """Convert each timestamp ``t`` to a zero-length interval."""
    return sightings.withColumns({"in_time": col("t"), "out_time": col("t")})


def preaggregate_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one span per key and slot; intervals starting at most ``gap`` apart are in the same visit."""
    return (
        intervals.groupBy(*keys, slot_index("in_time", gap))
        .agg(*interval_bounds(), *sum_columns(*totals))
        .drop("slot")
    )


def slot_index(time_col: str, gap: int) -> Column:
    """Bucket a timestamp into a ``slot``. Timestamps in the same slot are at most ``gap`` apart."""
    if gap < 0:
        raise ValueError(f"gap must not be negative, got {gap}")
    return floor_div(time_col, gap + 1).alias("slot")


def number_visits(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Assign each pre-aggregated span its ``visit_no``, starting at 1 per key in time order."""
    key_window = Window.partitionBy(*keys).orderBy("in_time")
    prev_max_end = F.max("out_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("in_time") - gap > prev_max_end)
        .withColumn("visit_no", count_if("after_gap").over(key_window) + 1)
        .drop("after_gap")
    )


def merge_spans_into_visits(
    spans: DataFrame, keys: Sequence[str], gap: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge pre-aggregated spans into visits, partitioned by ``keys`` and sorted by time within each key.

    Only the first span of each visit is kept. The visit's end time and totals are derived from the
    running aggregates at the start of the next visit, which avoids a second aggregation.
    """
    key_window = Window.partitionBy(*keys).orderBy("in_time")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = {
        "out_time": F.max("out_time"),
        **{name: F.sum(name) for name in totals},
    }

    def get_value_at_visit_end(name: str) -> Column:
        return coalesce(lead(f"earlier_{name}").over(key_window), f"final_{name}")

    return (
        spans.fillna(0, list(totals))
        .select(
            *keys,
            "in_time",
            *(
                expr.over(preceding_window).alias(f"earlier_{name}")
                for name, expr in agg_exprs.items()
            ),
            *(
                expr.over(full_window).alias(f"final_{name}")
                for name, expr in agg_exprs.items()
            ),
        )
        .filter(
            col("earlier_out_time").isNull()
            | (col("in_time") - gap > col("earlier_out_time"))
        )
        .withColumns({name: get_value_at_visit_end(name) for name in agg_exprs})
        .withColumns(
            {name: col(name) - zeroifnull(f"earlier_{name}") for name in totals}
        )
        .select(*keys, "in_time", "out_time", stay_time(), *totals)
    )


def interval_bounds() -> list[Column]:
    """Return aggregate expressions for the earliest start and latest end of a group of intervals."""
    return [F.min("in_time").alias("in_time"), F.max("out_time").alias("out_time")]


def stay_time() -> Column:
    """Return the visit duration in seconds."""
    return (col("out_time") - col("in_time")).alias("stay_time")

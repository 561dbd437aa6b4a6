"""Exact search for device pairs whose visits repeatedly start and end at nearly the same time.

Each visit is a point (start, end) in its shop. Points are self-joined on a grid over both times, so only
nearby points are compared. Three optimizations limit the quadratic cost of hot cells without changing the result:

* devices seen on too few days are filtered out first, which removes most rows from hot cells;
* a pair that co-occurs on ``min_days`` days still co-occurs if any ``min_days - 1`` days are excluded, so each
  device's busiest days are skipped during candidate generation and checked only for the candidate pairs;
* the remaining hot cells are salted to spread the join across tasks (``lane`` is the salt).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from storetide.functions.clock import epoch_day, floor_div
from storetide.operators.joins import join_skew_aware, repartition_for_fanout
from storetide.sources.scratch import materialize

_CELL_KEYS = ["shop_id", "day", "start_cell", "end_cell"]

# Above this many hot-cell visits per device and day, the grid join is cheaper than a per-pair lookup.
_LOOKUP_VISITS = 16


def find_recurring_pairs(
    visits: DataFrame, tolerance: int, min_days: int, hot_cell_threshold: int = 256
) -> DataFrame:
    """Find MAC pairs that co-occur on at least ``min_days`` days: mac_a, mac_b, days_together, times_together.

    ``visits`` has one row per mac, shop_id and in_time, with its out_time. Two visits co-occur if both
    times differ by at most ``tolerance``; the earlier start determines the day. Cells with more than
    ``hot_cell_threshold`` visits are treated as hot, which affects performance but not the result.
    """
    points = materialize(
        _build_repeat_visitor_points(visits, tolerance, min_days), "visit-points"
    )
    hot_cells = (
        points.groupBy(*_CELL_KEYS)
        .agg(ceil(count("*") / hot_cell_threshold).alias("lanes"))
        .filter("lanes > 1")
    )
    if hot_cells.isEmpty():
        cooccurrences = _find_cooccurrences(
            _replicate_to_neighbour_cells(points, tolerance),
            points,
            _CELL_KEYS,
            tolerance,
        )
    else:
        cooccurrences = _find_hot_cell_cooccurrences(
            points, materialize(hot_cells, "crowds"), tolerance, min_days
        )
    return (
        cooccurrences.groupBy("mac_a", "mac_b")
        .agg(
            count_distinct("day").alias("days_together"),
            count("*").alias("times_together"),
        )
        .filter(col("days_together") >= min_days)
    )


def _cell_index(time: Column, tolerance: int) -> Column:
    """Return the grid cell index. Cells are sized so that ``time`` +/- ``tolerance`` spans at most two."""
    return floor_div(time, 2 * tolerance + 1)


def _build_repeat_visitor_points(
    visits: DataFrame, tolerance: int, min_days: int
) -> DataFrame:
    """Build a point per visit and day for repeat visitors. Visits just after midnight also count for the day before."""
    start, end = col("in_time"), col("out_time")
    points = visits.select(
        "mac",
        "shop_id",
        "in_time",
        "out_time",
        explode(sequence(epoch_day(start - tolerance), epoch_day(start))).alias("day"),
        _cell_index(start, tolerance).alias("start_cell"),
        _cell_index(end, tolerance).alias("end_cell"),
    )
    repeat_visitors = (
        points.groupBy("mac")
        .agg(count_distinct("day").alias("days"))
        .filter(col("days") >= min_days)
    )
    return join_skew_aware(points, repeat_visitors, "mac", "left_semi")


def _replicate_to_neighbour_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Build the left side of the join by replicating each point to the cells (at most four) that may hold a match."""
    for cell_col, time in (
        ("start_cell", col("in_time")),
        ("end_cell", col("out_time")),
    ):
        cells = sequence(
            _cell_index(time - tolerance, tolerance),
            _cell_index(time + tolerance, tolerance),
        )
        points = points.withColumn(cell_col, explode(cells))
    return points.withColumnsRenamed(
        {"mac": "mac_a", "in_time": "in_a", "out_time": "out_a"}
    )


def _find_cooccurrences(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], tolerance: int
) -> DataFrame:
    is_match = (
        (col("mac_a") < col("mac_b"))
        & (F.abs(col("in_a") - col("in_time")) <= tolerance)
        & (F.abs(col("out_a") - col("out_time")) <= tolerance)
        & (col("day") == epoch_day(least("in_a", "in_time")))
    )
    return (
        left_df.join(right_df.withColumnRenamed("mac", "mac_b"), join_keys)
        .filter(is_match)
        .select("mac_a", "mac_b", "day")
    )


def _find_hot_cell_cooccurrences(
    points: DataFrame, hot_cells: DataFrame, tolerance: int, min_days: int
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_cells, _CELL_KEYS, "left").fillna(1, ["lanes"])

    busiest_days_window = Window.partitionBy("mac").orderBy(desc("crowding"), "day")
    skipped_days = (
        points.join(hot_cells, _CELL_KEYS)
        .groupBy("mac", "day")
        .agg(F.sum("lanes").alias("crowding"), count("*").alias("visits"))
        .filter(col("visits") <= _LOOKUP_VISITS)
        .select(
            "mac",
            "day",
            (row_number().over(busiest_days_window) < min_days).alias("skipped"),
        )
    )
    flagged_points = materialize(
        with_salt_count(points)
        .join(skipped_days, ["mac", "day"], "left")
        .withColumn("skipped", coalesce("skipped", lit(False)) & (col("lanes") > 1)),
        "marked-points",
    )

    query_points = with_salt_count(
        _replicate_to_neighbour_cells(
            flagged_points.filter(~col("skipped")).drop("lanes"), tolerance
        )
    )
    replicated_left = query_points.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_right = flagged_points.withColumn("lane", pmod(xxhash64("mac"), "lanes"))
    salted_keys = [*_CELL_KEYS, "lane"]
    matches = materialize(
        _find_cooccurrences(
            repartition_for_fanout(replicated_left, *salted_keys),
            salted_right,
            salted_keys,
            tolerance,
        ),
        "meetings",
    )

    candidate_pairs = matches.select("mac_a", "mac_b").distinct()
    deferred_points = _replicate_to_neighbour_cells(
        flagged_points.filter("skipped"), tolerance
    ).join(candidate_pairs, "mac_a")
    return matches.unionByName(
        _find_cooccurrences(deferred_points, points, [*_CELL_KEYS, "mac_b"], tolerance)
    )

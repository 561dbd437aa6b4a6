"""Heatmaps of customer positions on the shop floor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    median,
    sequence,
    struct,
    when,
)

from storetide.functions.clock import floor_div
from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.operators.joins import join_skew_aware
from storetide.plans.customers.residents import find_residents
from storetide.plans.movement.in_shop import device_positions, filter_placed_probes
from storetide.plans.records import load_records
from storetide.sources.scratch import materialize
from storetide.sources.tables import read_table

# Maximum floor extent from the median probe position. Anything larger indicates a mistyped coordinate.
_MAX_REACH_M = 250


def build_floor_grids(
    probes: DataFrame, cell_size_m: int, margin_m: float
) -> DataFrame:
    """Compute the ``x`` and ``y`` cell index ranges for each shop with enough positioned probes for trilateration.

    Floor plans are not available, so the floor is approximated by the probes' bounding box padded by ``margin_m``.
    It extends into negative coordinates only as far as a probe is positioned there.
    """

    def get_cell_range(axis: str) -> Column:
        min_coord = F.min(axis)
        median_coord = median(axis)
        lower = greatest(
            min_coord - margin_m, least(min_coord, lit(0)), median_coord - _MAX_REACH_M
        )
        upper = least(F.max(axis) + margin_m, median_coord + _MAX_REACH_M)
        return struct(
            floor_div(lower, cell_size_m).alias("first"),
            floor_div(upper, cell_size_m).alias("last"),
        )

    by_shop = filter_placed_probes(probes).groupBy("shop_id")
    return by_shop.agg(
        get_cell_range("x_m").alias("x"),
        get_cell_range("y_m").alias("y"),
        count("*").alias("n"),
    ).filter("n >= 3")


def build_heatmap(
    positions: DataFrame,
    probes: DataFrame,
    cell_size_m: int = 2,
    margin_m: float = 4,
    max_misfit_m: float = 3,
) -> DataFrame:
    """Count position fixes and devices per grid cell, including empty cells, along with each shop's rejected fixes."""
    grids = build_floor_grids(probes, cell_size_m, margin_m)
    cell_cols = {f"cell_{axis}": floor_div(f"{axis}_m", cell_size_m) for axis in "xy"}
    is_on_floor = expr(
        "cell_x BETWEEN x.first AND x.last AND cell_y BETWEEN y.first AND y.last"
    )
    kind = (
        when(col("misfit_m") > max_misfit_m, "poor")
        .when(is_on_floor, "good")
        .otherwise("off_floor")
    )
    fixes = (
        join_skew_aware(positions, grids, "shop_id")
        .withColumns(cell_cols)
        .select("shop_id", "mac", *cell_cols, kind.alias("kind"))
    )
    fixes = materialize(fixes, "fixes")
    cell_counts = (
        fixes.filter("kind = 'good'")
        .groupBy("shop_id", *cell_cols)
        .agg(count("*").alias("fixes"), count_distinct("mac").alias("devices"))
    )
    rejected_counts = [
        count_if(col("kind") == name).alias(f"{name}_fixes")
        for name in ("poor", "off_floor")
    ]
    count_cols = ["fixes", "devices", "poor_fixes", "off_floor_fixes"]
    return (
        grids.join(fixes.groupBy("shop_id").agg(*rejected_counts), "shop_id", "left")
        .withColumn("cell_x", explode(sequence("x.first", "x.last")))
        .withColumn("cell_y", explode(sequence("y.first", "y.last")))
        .join(cell_counts, ["shop_id", *cell_cols], "left")
        .fillna(0, count_cols)
        .select("shop_id", *cell_cols, *count_cols)
    )


def floor_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer position fixes in each two-metre grid cell of each shop's floor.

    One row per shop_id, cell_x and cell_y: fixes and distinct devices. Empty cells are included to show unvisited
    areas. Staff, fixed equipment and the placeholder MAC are excluded. Each row also carries the shop's rejected
    fix counts: poor_fixes (fit error above three metres) and off_floor_fixes.
    """
    positions = device_positions(spark, data_dir).filter(col("mac") != PLACEHOLDER_MAC)
    customer_positions = join_skew_aware(
        positions,
        find_residents(load_records(spark, data_dir)),
        ["shop_id", "mac"],
        "left_anti",
    )
    return build_heatmap(customer_positions, read_table(spark, data_dir, "probes"))

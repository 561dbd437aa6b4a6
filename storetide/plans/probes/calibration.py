"""Per-probe path loss calibration and RSSI-based range estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    log10,
    regr_intercept,
    regr_slope,
    var_pop,
)

from storetide.functions.fields import is_distance, is_filled
from storetide.operators.joins import join_skew_aware
from storetide.plans.records import (
    SIGHTING_COLUMNS,
    extract_sightings,
    cast_log_columns,
)
from storetide.sources.tables import read_table

# Minimum signal loss per tenfold increase in distance. Flatter fits cannot be used to estimate range.
_MIN_LOSS_DB = 1


def fit_path_loss(probe_log: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit ``rssi = intercept + slope * log10(range_m)`` per probe by least squares and report its ``rmse``.

    The fit is valid from ``nearest_m`` to ``farthest_m``. It needs only running moments, which allows partial
    aggregation before the shuffle.
    """
    log_distance = log10("range_m")
    return (
        cast_log_columns(probe_log)
        .filter(is_filled("probe_id") & col("rssi").isNotNull() & (col("range_m") >= 1))
        .groupBy("probe_id")
        .agg(
            count("*").alias("points"),
            regr_intercept("rssi", log_distance).alias("intercept"),
            regr_slope("rssi", log_distance).alias("slope"),
            var_pop("rssi").alias("variance"),
            covar_pop("rssi", log_distance).alias("covariance"),
            F.min("range_m").alias("nearest_m"),
            F.max("range_m").alias("farthest_m"),
        )
        .filter((col("points") >= min_points) & (col("nearest_m") < col("farthest_m")))
        .withColumn("rmse", expr("sqrt(greatest(variance - slope * covariance, 0))"))
        .select(
            "probe_id",
            "points",
            "intercept",
            "slope",
            "rmse",
            "nearest_m",
            "farthest_m",
        )
    )


def estimate_ranges_from_rssi(sightings: DataFrame, fits: DataFrame) -> DataFrame:
    """Return sightings that have an RSSI and a usable ``fit_path_loss`` fit, with ``range_m`` estimated from it.

    Estimates are clamped to the probe's observed minimum and maximum range.
    """
    log_distance = expr(
        "least(greatest((rssi - intercept) / slope, log10(nearest_m)), log10(farthest_m))"
    )
    usable_fits = fits.filter(col("slope") <= -_MIN_LOSS_DB)
    sightings_with_fit = join_skew_aware(
        sightings.filter(col("rssi").isNotNull()), usable_fits, "probe_id"
    )
    return sightings_with_fit.withColumn("range_m", F.pow(10, log_distance)).select(
        *sightings.columns
    )


def calibrate_probe_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a path loss model per probe so that signal strengths are comparable across probes.

    One row per probe_id with at least ten points covering more than one range: intercept (RSSI at one metre),
    slope (RSSI change per tenfold increase in distance) and rmse.
    """
    return fit_path_loss(read_table(spark, data_dir, "probe_log")).drop(
        "nearest_m", "farthest_m"
    )


def estimate_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range from signal strength for sightings without a measured distance.

    One row per such sighting from a calibrated probe: probe_id, mac, t, rssi and the estimated range_m.
    """
    probe_log = read_table(spark, data_dir, "probe_log")
    sightings_without_range = extract_sightings(
        probe_log.filter(~is_distance("range_m"))
    ).select(*SIGHTING_COLUMNS)
    return estimate_ranges_from_rssi(sightings_without_range, fit_path_loss(probe_log))

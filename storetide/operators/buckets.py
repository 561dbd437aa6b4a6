"""Time buckets aligned to an origin derived from the data rather than to clock boundaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, pmod, struct, when

from storetide.functions import sum_columns


def earliest(rows: DataFrame, time: Column | str) -> Column:
    """Return the minimum ``time`` as a scalar subquery, usable in any other DataFrame's plan."""
    return rows.agg(F.min(time)).scalar()


def latest(rows: DataFrame, time: Column | str) -> Column:
    """Return the maximum ``time`` as a scalar subquery."""
    return rows.agg(F.max(time)).scalar()


def earliest_of_aggregate(agg_df: DataFrame, time: str) -> Column:
    """Like ``earliest``, but reuses the scan and shuffle of an aggregate that the outer plan also reads.

    Taking the minimum of a full-row struct prevents column pruning, which would make the two plans differ.
    """
    other_cols = [name for name in agg_df.columns if name != time]
    return agg_df.agg(F.min(struct(time, *other_cols))[time]).scalar()


def with_time_bucket(
    rows: DataFrame, column: str, width: int, origin: Column, closed: bool = False
) -> DataFrame:
    """Add a ``time`` column with the start of the bucket containing ``column``.

    Buckets start at ``origin``, are ``width`` seconds wide and are end-exclusive. If ``closed`` is true
    they are end-inclusive, so a row on the boundary between two buckets appears in both.
    """
    if width <= 0:
        raise ValueError(f"bucket width must be positive, got {width}")
    bucket_offset = pmod("since_origin", width)
    start = col(column) - bucket_offset
    if closed:
        on_boundary = (bucket_offset == 0) & (col("since_origin") > 0)
        start = explode(
            when(on_boundary, array(start - width, start)).otherwise(array(start))
        )
    return (
        rows.withColumn("since_origin", col(column) - origin)
        .withColumn("time", start)
        .drop("since_origin")
    )


def count_per_bucket(
    rows: DataFrame,
    column: str,
    width: int,
    conditions: Mapping[str, Column],
    closed: bool = False,
) -> DataFrame:
    """Count the rows matching each condition per non-empty bucket, with the minimum of ``column`` as the origin.

    Rows are pre-aggregated per second, which does not require the origin. The origin and the buckets
    are both derived from that small shuffle, so the input is scanned once.
    """
    counts_per_second = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    origin = earliest_of_aggregate(counts_per_second, column)
    return (
        with_time_bucket(counts_per_second, column, width, origin, closed)
        .groupBy("time")
        .agg(*sum_columns(*conditions))
    )

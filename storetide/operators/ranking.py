"""Top-N rows and exact quantiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit before and after the shuffle, so a task sends at most ``limit`` rows per group.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= limit)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a histogram for ``quantile``, with one row per key and distinct integer in ``value_col``.

    ``frequency`` is the value's row count, ``at_or_below`` the key's cumulative non-null count, and
    ``population`` its total non-null count. Only distinct values are sorted, and durations in whole
    seconds have low cardinality regardless of how many rows a key has.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("frequency")))
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "at_or_below": non_null_count.over(value_window),
                "population": non_null_count.over(full_window),
            }
        )
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least ``percent`` of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("population") * percent, col(value_col))
    )


def histogram_count_if(condition: Column) -> Column:
    """Aggregate a cumulative histogram to the number of source rows that match ``condition``."""
    return F.sum(when(condition, col("frequency")).otherwise(0))

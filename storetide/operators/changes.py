"""Change detection between two snapshots of a visits or customers table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from storetide.functions import sum_columns


def diff_visits(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the changes from ``old_df`` to ``new_df``, matching visits on ``keys`` and in_time.

    Returns one row per change: ``change_kind`` is 'insert', 'delete' or 'update', and ``old_out_time`` or
    ``new_out_time`` is null on the missing side. The other columns of ``new_df`` are passed through.
    """
    join_keys = [*keys, "in_time"]
    old_out_time = col("old_out_time")
    new_out_time = col("new_out_time")
    change_kind = (
        when(old_out_time.isNull(), "insert")
        .when(new_out_time.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*join_keys, col("out_time").alias("old_out_time"))
        .join(new_df.withColumnRenamed("out_time", "new_out_time"), join_keys, "full")
        .filter(~old_out_time.eqNullSafe(new_out_time))
        .withColumn("change_kind", change_kind)
    )


def compute_new_returning_deltas(
    customers: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``new_num`` and ``old_num`` deltas per ``keys`` and visit_date from customers' sorted date arrays.

    Each customer's ``former_dates`` are retracted and its ``dates`` are added. It counts as new on the first date.
    """
    return (
        customers.selectExpr(
            *keys, "stack(2, dates, 1, former_dates, -1) AS (dates, sign)"
        )
        .selectExpr(*keys, "sign", "posexplode(dates) AS (nth, visit_date)")
        .selectExpr(
            *keys,
            "visit_date",
            "if(nth = 0, sign, 0) AS new_num",
            "if(nth > 0, sign, 0) AS old_num"
        )
        .groupBy(*keys, "visit_date")
        .agg(*sum_columns("new_num", "old_num"))
        .filter("new_num != 0 OR old_num != 0")
    )

"""Running totals over a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from storetide.llm.working_tables import materialize_result_table


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add one column per keyword argument with the cumulative sum of its expression, including the current row.

    Rows are range-partitioned, then materialized because range boundaries are resampled on every execution. Each
    partition adds the total of preceding partitions to its local sums. Only those totals, one row each, are broadcast.
    """
    partitioned = materialize_result_table(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id()),
        "ranges",
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_totals = partitioned.groupBy("range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        )
    )
    running_totals = {
        name: col("before")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(
            broadcast(partition_totals.select("range", offsets.alias("before"))),
            "range",
        )
        .withColumns(running_totals)
        .drop("range", "before")
    )

"""Time series helpers for aggregates with one row per key and day or week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, posexplode, sequence, when


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: int = 1,
    through: Column | None = None,
) -> DataFrame:
    """Add rows for each key's missing periods, filling all other columns with 0.

    A key's series runs from its first period to its last, or to ``through``. The window processes one
    row per period regardless of the source data volume, so it stays small even without partition keys.
    """
    metric_cols = [name for name in df.columns if name not in (*keys, period_col)]
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return (
        df.withColumn("following", next_period)
        .withColumn(
            "until",
            coalesce(
                col("following") - step, col(period_col) if through is None else through
            ),
        )
        .select(
            "*",
            posexplode(sequence(period_col, "until", lit(step))).alias(
                "periods_on", "filled"
            ),
        )
        .select(
            *keys,
            col("filled").alias(period_col),
            *(
                when(col("periods_on") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ),
        )
    )

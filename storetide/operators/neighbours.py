"""Access preceding and following rows in time without sorting all of a key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from storetide.functions.clock import floor_div
from storetide.rules import DAY


def with_overlapping_blocks(
    df: DataFrame, *, look_back: int = 0, look_ahead: int = 0, width: int = DAY
) -> DataFrame:
    """Split time ``t`` into overlapping blocks for partitioning a window with a bounded range.

    Adds ``block`` and ``owned``. Rows near a boundary are replicated into the adjacent block with
    ``owned`` false. These copies only provide context and must be filtered out after the window.
    """
    t = col("t")
    blocks = sequence(floor_div(t - look_ahead, width), floor_div(t + look_back, width))
    return df.withColumn("block", explode(blocks)).withColumn(
        "owned", col("block") == floor_div(t, width)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous``: the ``order_by`` columns of the key's preceding row, however far back, or null.

    ``block`` must be non-decreasing along ``order_by``. The lag is first computed within each block. A
    second window combines only each block's first and last rows; the rest stay partitioned by block.
    """
    sort_key = struct(*order_by)
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "inner_block").orderBy(*order_by)
    is_interior = col("previous").isNotNull() & col("has_next")
    return (
        df.withColumn("block", block)
        .withColumns(
            {
                "previous": lag(sort_key).over(block_window),
                "has_next": lead(lit(True), default=False).over(block_window),
            }
        )
        .withColumn("inner_block", when(is_interior, col("block")))
        .withColumn(
            "previous", coalesce("previous", lag(sort_key).over(boundary_window))
        )
        .drop("block", "inner_block", "has_next")
    )

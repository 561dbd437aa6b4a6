"""Stay-time metrics shared by all daily reports, split into additive totals and derived ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from storetide.rules import BOUNCE_STAY, DEEP_STAY

STAY_TOTALS = ("visit_num", "jump_num", "deep_num", "stay_sum", "stay_num")


def is_entry() -> Column:
    """Check whether a visit counts as a shop entry, meaning the device was seen at two distinct times."""
    return col("stay_time") > 0


def is_bounce(max_stay: int = BOUNCE_STAY) -> Column:
    """Check whether a visit lasted at most ``max_stay`` seconds."""
    return col("stay_time") <= max_stay


def is_deep_visit(min_stay: int = DEEP_STAY) -> Column:
    """Check whether a visit lasted at least ``min_stay`` seconds."""
    return col("stay_time") >= min_stay


def stay_totals(
    max_bounce_stay: int = BOUNCE_STAY, min_deep_stay: int = DEEP_STAY
) -> list[Column]:
    """Return the ``STAY_TOTALS`` visit aggregates, which are additive across groups and batches."""
    return [
        count("*").alias("visit_num"),
        count_if(is_bounce(max_bounce_stay)).alias("jump_num"),
        count_if(is_deep_visit(min_deep_stay)).alias("deep_num"),
        F.sum("stay_time").alias("stay_sum"),
        count("stay_time").alias("stay_num"),
    ]


def stay_rates() -> list[Column]:
    """Compute bounce rate, deep-visit rate and mean stay from ``STAY_TOTALS``; null if the denominator is zero."""
    return [
        try_divide("jump_num", "visit_num").alias("jump_out_rate"),
        try_divide("deep_num", "visit_num").alias("deep_in_rate"),
        try_divide("stay_sum", "stay_num").alias("avg_stay_time"),
    ]

"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

# Broadcast threshold for ``join_dimension``, measured on the table serialized as JSON.
BROADCAST_BYTES = 32 * 2**20

_NUM_SALT_BUCKETS = 64


def join_skew_aware(
    df: DataFrame, per_key_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``per_key_df`` to ``df`` without sending a hot key to a single task, as a window would.

    AQE only splits a skewed partition when both sides of the join come directly from a shuffle. An
    aggregate already partitioned by the join key does not, so it is rebalanced first. The decision
    to broadcast it instead is left to Spark, which knows its size at runtime.
    """
    return df.join(per_key_df.hint("rebalance"), on, how)


def join_dimension(
    df: DataFrame, dim_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension table to a stream, where Spark has no runtime size statistics or skew handling.

    The dimension is measured here and broadcast if it is small. Otherwise it is replicated across salt
    buckets and the stream is salted by input partition ID, which also distributes exact duplicate rows.
    """
    size_bytes = dim_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return df.join(broadcast(dim_df), on, how)
    replicated_dim_df = dim_df.withColumn(
        "lane", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.join(replicated_dim_df.hint("merge"), [on, "lane"], how).drop(
        "lane"
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, so AQE doesn't coalesce the still-small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

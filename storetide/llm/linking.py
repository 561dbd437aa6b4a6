"""Skew-tolerant connected components over items that are compared within buckets.

Each task compares the items in one cell (a comparison group) and returns a spanning forest instead of all matching
pairs. A bucket maps to one cell unless it is oversized, in which case it is split into partitions that are first
linked independently. This puts most near-duplicates in one component, since each of their other buckets is partitioned
differently. Only unmatched items, those outside a bucket's largest component, can still add an edge, so only they are
then compared with every partition. The result is equivalent to an all-pairs comparison within each bucket.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from storetide.llm.batches import map_rows
from storetide.llm.working_tables import passing_tables
from storetide.operators.components import connected_components
from storetide.operators.joins import join_skew_aware, repartition_for_fanout

# Maps each item in a cell to the index of its component's representative.
Linker = Callable[[list], np.ndarray]


def find_bucketed_components(
    members: DataFrame, linker: Linker, capacity: int
) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest node in its component.

    ``members`` has one row per integer ``node`` and ``bucket``, with the ``item`` that ``linker`` compares.
    It is scanned several times. A cell holds up to about twice ``capacity`` items.
    """
    with passing_tables(members.sparkSession, "buckets") as materialize:
        partition_counts = members.groupBy("bucket").agg(
            ceil(count("*") / capacity).alias("parts")
        )
        oversized_buckets = materialize(partition_counts.filter("parts > 1"), "crowded")
        partitioned = members.join(oversized_buckets, "bucket", "left").withColumn(
            "cell", xxhash64("bucket", _hash_partition_id("parts"))
        )
        components = connected_components(
            _find_spanning_edges(partitioned, linker), "node", "root"
        )
        if oversized_buckets.isEmpty():
            return components
        skewed_members = members.join(oversized_buckets, "bucket").join(
            components, "node", "left"
        )
        skewed_members = materialize(
            skewed_members.withColumn("root", coalesce("root", "node")), "crowds"
        )
        cross_edges = materialize(
            _find_spanning_edges(
                _pair_unmatched_partitions(skewed_members, capacity), linker
            ),
            "bridges",
        )
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(components.union(cross_edges), "node", "root")
        )


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("node", "bucket", lit(count_col)), col(count_col))


def _pair_unmatched_partitions(skewed_members: DataFrame, capacity: int) -> DataFrame:
    """Build a cell per pair of bucket partition and unmatched partition, replacing each node with its component root."""
    component_size = col("count")
    bucket_stats = (
        skewed_members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", struct(component_size, "root")).alias("largest"),
            ceil((F.sum(component_size) - F.max(component_size)) / capacity).alias(
                "stray_parts"
            ),
        )
    )

    def list_partition_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    member_cells = transform(
        list_partition_ids("stray_parts"),
        lambda partition_id: xxhash64(
            "bucket", _hash_partition_id("parts"), partition_id
        ),
    )
    unmatched_cells = transform(
        list_partition_ids("parts"),
        lambda partition_id: xxhash64(
            "bucket", partition_id, _hash_partition_id("stray_parts")
        ),
    )
    cells = when(col("root") == col("largest"), member_cells).otherwise(
        array_union(member_cells, unmatched_cells)
    )
    return join_skew_aware(
        skewed_members, bucket_stats.filter("stray_parts > 0"), "bucket"
    ).select(explode(cells).alias("cell"), col("root").alias("node"), "item")


def _find_spanning_edges(members: DataFrame, linker: Linker) -> DataFrame:
    def iter_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, cell_rows in groupby(rows, itemgetter(0)):
            _, nodes, items = zip(*cell_rows)
            if nodes[0] != nodes[-1]:
                yield from (
                    (node, nodes[root])
                    for node, root in zip(nodes, linker(list(items)))
                    if node != nodes[root]
                )

    cells = repartition_for_fanout(
        members.select("cell", "node", "item"), "cell"
    ).sortWithinPartitions("cell", "node")
    return map_rows(cells, iter_edges, "node bigint, root bigint")

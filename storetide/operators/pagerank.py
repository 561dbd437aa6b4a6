"""Weighted PageRank using iterative joins.

Scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``; normalizing them to sum to 1
accounts for dangling nodes. Each iteration joins the masses to the edges and sums by target. Map-side aggregation
handles skew from a hub's incoming edges, and Spark's skew join optimization handles its outgoing edges.

Every join has a shuffle hint. Otherwise Spark would broadcast edges or masses whose files are small, sending them
through the driver on every pass. The hash join's build side has one row per node, so hubs do not enlarge it.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storetide.operators.joins import join_skew_aware
from storetide.sources.scratch import IterationStore, materialize

# Planning time is quadratic in the iterations per pass, while materializing a pass costs about two iterations.
_ITERATIONS_PER_PASS = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``score`` of each distinct ``node`` from ``edges`` (source, target, weight) with positive weights.

    Iterates until the error bound on the masses, relative to their sum, is below ``tolerance``.
    Raises ``ArithmeticError`` if floating-point rounding prevents convergence.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError(
            f"damping and tolerance must lie between 0 and 1, got {damping} and {tolerance}"
        )
    out_weights = (
        edges.groupBy("source")
        .agg(F.sum("weight").alias("leaving"))
        .hint("shuffle_hash")
    )
    share = (damping * col("weight") / col("leaving")).alias("share")
    # Zero-weight self-loops keep nodes with no incoming edges in the aggregation.
    self_loops = nodes.select("node", "node", lit(0.0))
    transitions = (
        join_skew_aware(edges, out_weights, "source")
        .select("source", "target", share)
        .union(self_loops)
    )
    # Spark splits a skewed partition by map task, so a hub's edges must span multiple files.
    transitions = materialize(
        transitions.repartition("source", "target"), "link-shares"
    )

    store = IterationStore("rank")
    contraction = damping**_ITERATIONS_PER_PASS
    masses = nodes.select("node", lit(1 / (1 - damping)).alias("mass"))
    for _ in range(
        2 * math.ceil(math.log(tolerance * (1 - damping) ** 2, contraction))
    ):
        next_masses = masses
        for _ in range(_ITERATIONS_PER_PASS):
            next_masses = _propagate_mass(next_masses, transitions)
        prev_masses = masses.selectExpr("node", "mass AS before").hint("shuffle_hash")
        masses = store.advance(next_masses.join(prev_masses, "node"))
        l1_delta, total_mass = masses.agg(
            F.sum(F.abs(col("mass") - col("before"))), F.sum("mass")
        ).first()
        if (
            total_mass is None
            or l1_delta * contraction / (1 - contraction) < tolerance * total_mass
        ):
            return masses.select("node", (col("mass") / total_mass).alias("score"))
    raise ArithmeticError(f"the scores did not settle to within {tolerance}")


def _propagate_mass(masses: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        join_skew_aware(
            transitions,
            masses.selectExpr("node AS source", "mass").hint("shuffle_hash"),
            "source",
        )
        .groupBy(col("target").alias("node"))
        .agg((1 + F.sum(col("share") * col("mass"))).alias("mass"))
    )

"""Brute-force reference implementations used to verify the Spark code."""

from collections import defaultdict

import numpy as np


def merged(intervals, gap):
    """Merge intervals that overlap or are at most ``gap`` apart into [start, end, count] lists."""
    visits = []
    for start, end in sorted(intervals):
        if visits and start - visits[-1][1] <= gap:
            visits[-1][1:] = max(end, visits[-1][1]), visits[-1][2] + 1
        else:
            visits.append([start, end, 1])
    return visits


def compute_expected_visits(times_by_mac, gap=300):
    """Return the expected visits as (mac, in_time, out_time, stay_time) tuples."""
    return [
        (mac, start, end, end - start)
        for mac, times in times_by_mac.items()
        for start, end, _ in merged(zip(times, times), gap)
    ]


def group_by_key(pairs):
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_exact_pagerank(nodes, edges, damping=0.85):
    """Compute each node's PageRank score by solving the full linear system."""
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * transition, teleport))
    )

"""Test connected components and PageRank against reference implementations."""

import random
from itertools import pairwise

import pytest

from storetide.operators.components import connected_components
from storetide.operators.pagerank import pagerank
from tests.brute_force import compute_exact_pagerank
from tests.builders import make_df
from tests.support import collect_sorted_rows


def get_component_roots(edges):
    return dict(
        collect_sorted_rows(
            connected_components(make_df("a int, b int", edges), "a", "b"),
            "node",
            "root",
        )
    )


def test_long_shuffled_chain_forms_one_component():
    chain = random.Random(2).sample(range(300), 300)
    assert get_component_roots(list(pairwise(chain))) == dict.fromkeys(chain, 0)


def test_components_ignore_self_loops_duplicate_edges_and_nulls():
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    components = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    ignored_edges = [(500, 500), (501, None), *(edge[::-1] for edge in edges[:20])]
    assert get_component_roots(edges + ignored_edges) == {
        node: min(component) for component in components for node in component
    }


def make_graph(nodes, edges):
    return make_df("node bigint", zip(nodes)), make_df(
        "source bigint, target bigint, weight bigint", edges
    )


def test_pagerank_matches_exact_solution_with_sinks_self_loops_and_isolated_nodes():
    rng = random.Random(6)
    nodes = list(range(-600, 1800, 60))
    edges = [
        (rng.choice(nodes[:30]), rng.choice(nodes[:35]), rng.randrange(1, 9))
        for _ in range(120)
    ]
    scores = pagerank(*make_graph(nodes, edges), damping=0.5)
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        compute_exact_pagerank(nodes, edges, 0.5), abs=1e-9
    )


def test_pagerank_raises_when_scores_do_not_converge():
    divergent_edges = [(1, 1, 9), (1, 2, -8), (2, 1, 1)]
    with pytest.raises(ArithmeticError):
        pagerank(*make_graph([1, 2], divergent_edges), damping=0.5, tolerance=1e-3)

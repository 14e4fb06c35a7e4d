"""Tests for graph operators against reference implementations."""

import random

import numpy as np
import pytest

from flightlake.operators.graph import connected_components, page_rank
from flightlake.operators.joins import BROADCAST_LIMIT_SETTING
from flightlake.session import default_settings
from tests.comparison import assert_rows_equal
from tests.made_up import create_df


def make_shuffled_chain(length: int) -> list[tuple[int, int]]:
    nodes = random.Random(0).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


def make_sparse_graph() -> list[tuple[int, int]]:
    rng = random.Random(1)
    return [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]


GRAPHS = {
    "nothing": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "long chain": make_shuffled_chain(600),
    "two stars": [(node % 2, node) for node in range(2, 2_000)],
    "sparse": make_sparse_graph(),
}


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node: dict[int, frozenset] = {}
    for src, dst in edges:
        if dst not in (src, None):
            merged = frozenset(
                [
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                ]
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_reference(any_spark, name):
    nodes_by_component: dict[int, list[int]] = {}
    for row in connected_components(
        create_df(any_spark, "src int, dst int", GRAPHS[name])
    ).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    expected = reference_connected_components(GRAPHS[name])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_small_graph_needs_no_broadcast(spark, broadcasts):
    components_df = connected_components(
        create_df(spark, "src int, dst int", make_shuffled_chain(20))
    )
    assert_rows_equal(
        components_df.groupBy("component").count().select("count"), [(20,)]
    )
    assert not broadcasts


def test_graph_too_large_for_one_task_is_contracted_with_joins(spark, broadcast_bytes):
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "128000"}):
        edges_df = create_df(spark, "src int, dst int", make_shuffled_chain(600))
        components_df = connected_components(edges_df, broadcast_share=1 / 8)
    assert_rows_equal(
        components_df.groupBy("component").count().select("count"), [(600,)]
    )
    assert 0 < max(broadcast_bytes) <= 16_000


@pytest.mark.parametrize("iterations", [0, 1, 4])
def test_page_rank_matches_power_iteration(spark, iterations):
    """Node 0 has no incoming edges, node 4 has no outgoing edges, and node 3 has a self-loop."""
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 2),
        (2, 1, 5),
        (2, 4, 1),
        (2, 3, 1),
        (3, 3, 2),
    ]
    weights = np.zeros((5, 5), int)
    for src, dst, weight in edges:
        weights[src, dst] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 5
    )
    scores = np.full(5, 1 / 5)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ transition_matrix

    expected = zip(
        range(5), weights.sum(0).tolist(), weights.sum(1).tolist(), scores.tolist()
    )
    ranked_df = page_rank(
        create_df(spark, "src int, dst int, weight int", edges), iterations, 0.85
    )
    assert_rows_equal(ranked_df, expected)

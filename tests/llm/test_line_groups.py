"""Test connected components of lines against a brute-force reference."""

import random
from collections import defaultdict
from itertools import combinations

from flightlake.llm.line_groups import connected_lines
from tests.llm.corpus import find_connected_components
from tests.made_up import create_df


def test_finds_all_sparse_edges_in_large_bucket(spark):
    values = random.Random(0).sample(range(3000), 400)
    buckets = [(bucket, n) for n in range(400) for bucket in (-1, n % 7)]
    buckets_df = create_df(spark, "bucket long, line long", buckets)
    lines_df = create_df(spark, "line long, value long", list(enumerate(values)))
    components = defaultdict(set)
    edge_condition = "abs(value - other_value) < 9"
    for node, component in connected_lines(
        buckets_df, lines_df, edge_condition, edge_condition
    ).collect():
        components[component].add(node)

    edges = [
        (a, b) for a, b in combinations(range(400), 2) if abs(values[a] - values[b]) < 9
    ]
    roots = {node: min(nodes) for nodes in components.values() for node in nodes}
    assert [roots.get(n, n) for n in range(400)] == list(
        find_connected_components(400, edges)
    )

import random

import numpy as np
import pytest

from lapledger.llm.components import connected_components, local_connected_components
from tests.support import assert_rows, table


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_graph_edges():
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(40), 40)
    star_edges = [(99, leaf) for leaf in range(70, 99)]
    return [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(range(40, 69), range(41, 70)),
        *star_edges,
        *star_edges,
        (100, 100),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_labels_path_and_star_components_with_min_node_id(spark):
    expected = brute_force_components(range(101), make_graph_edges())
    result_df = connected_components(
        table(spark, "a long, b long", *make_graph_edges(), (5, None))
    )
    assert_rows(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_local_connected_components_match_brute_force():
    src, dst = np.array(make_graph_edges()).T
    assert dict(
        enumerate(local_connected_components(src, dst, 101))
    ) == brute_force_components(range(101), make_graph_edges())

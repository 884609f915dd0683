"""Tests for connected components."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.components import connected_components, find_component_roots
from panelcast.operators.relational import create_local_dataframe
from tests.llm import brute_force


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_component_root_is_smallest_reachable_node(edges):
    expected = brute_force.find_connected_components(edges)
    actual = find_component_roots(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert actual.tolist() == [expected.get(node, node) for node in range(20)]


def test_connects_long_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 501),
        (501, 500),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (7, None), (700, 700)], "one bigint, other bigint"
    )
    expected = [
        pair
        for pair in brute_force.find_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    actual = connected_components(edges_df, edges_per_task=40)
    assert sorted(map(tuple, actual.collect())) == sorted(expected)

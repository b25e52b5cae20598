"""Test connected components against a union-find reference implementation."""

import random

import pytest

from strikemood.llm.components import connected_components
from tests.llm.corpus import reference_connected_components


def assert_components(spark, edges):
    component_ids = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges if edge[0] != edge[1] for node in edge},
        (edge for edge in edges if edge[0] != edge[1]),
    )
    assert (
        reference_connected_components(component_ids, component_ids.items()) == expected
    )
    assert len(set(component_ids.values())) == len(set(expected.values()))


def test_finds_components_in_path_star_and_random_graphs(spark):
    randrange = random.Random(1).randrange
    path = [(node, node + 1) for node in range(500)]
    star = [(1500, leaf) for leaf in range(1000, 2000)]
    assert_components(
        spark,
        path
        + star
        + [(randrange(-900, 0), randrange(-900, 0)) for _ in range(500)]
        + path[:9],
    )


def test_handles_high_degree_node_without_broadcast(spark, large_table_plans):
    assert_components(spark, [(50, leaf) for leaf in range(100)] + [(200, 201)])


@pytest.mark.parametrize("edges", [[], [(3, 3)]])
def test_empty_or_self_loop_only_graph_returns_no_components(spark, edges):
    assert_components(spark, edges)

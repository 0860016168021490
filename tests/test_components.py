"""Tests for the connected components operator."""

from itertools import pairwise

from earshot.operators.components import connected_components
from earshot.session import create_local_df
from tests.helpers import collect_by_key


def compute_components(spark, edges) -> list[set[int]]:
    result = connected_components(create_local_df(spark, edges, "a int, b int"))
    nodes_by_component = {}
    for node, component in collect_by_key(result.rows, "node", "component").items():
        nodes_by_component.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(nodes_by_component.values(), key=min)


def test_finds_chain_star_and_cycle_components(spark):
    chain = list(pairwise(range(300)))
    star = [(leaf, 1000) for leaf in range(1001, 1500)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    expected = [set(range(300)), set(range(1000, 1500)), {2000, 2001, 2002}]
    assert compute_components(spark, chain + star + cycle) == expected


def test_ignores_self_loops_and_null_endpoints(spark):
    assert compute_components(spark, [(1, 1), (2, None), (None, None)]) == []

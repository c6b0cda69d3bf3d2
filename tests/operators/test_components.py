import random
from collections import Counter

import pytest

from starmart.operators import components
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.support import row_multiset, make_df, settings


def brute_force_components(edges):
    edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())
    return row_multiset((node, label, sizes[label]) for node, label in labels.items())


def make_edge_case_graph():
    rng = random.Random(7)
    chain = [(node, node + 1) for node in range(300)]
    hub = [(1000, node) for node in range(1001, 1200)]
    sparse = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    special_cases = [
        (5, 5),
        (None, 1),
        (7, 6),
        (-(2**63), 2**63 - 1),
        (2**63 - 1, 2**63 - 2),
    ]
    return rng.sample(edges := chain + hub + sparse + special_cases, len(edges))


@pytest.mark.parametrize(
    ("edges_in_memory", "limits"),
    [
        (components.MAX_EDGES_IN_MEMORY, {}),
        (40, {}),
        (300, {BROADCAST_LIMIT_SETTING: 0}),
    ],
)
def test_components_match_brute_force_across_memory_limits(
    spark, edges_in_memory, limits
):
    edges = make_edge_case_graph()
    with settings(spark, limits):
        edges_df = make_df(spark, "a long, b long", edges)
        result = components.connected_components(edges_df, edges_in_memory)
        assert row_multiset(result) == brute_force_components(edges)


def test_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls = []
    original_choose_labels = components._choose_labels
    monkeypatch.setattr(
        components,
        "_choose_labels",
        lambda *args: calls.append(args) or original_choose_labels(*args),
    )
    result = components.connected_components(
        spark.range(5000).selectExpr("id", "id + 1"), 500
    )
    assert row_multiset(result.drop("node")) == {(0, 5001): 5001}
    assert len(calls) <= 10


def test_isolated_nodes_form_singleton_components(spark):
    nodes = make_df(spark, "n int", [(1,), (2,)])
    result = components.with_components(
        nodes, "n", make_df(spark, "a int, b int", [(1, 1)])
    )
    assert row_multiset(result) == row_multiset([(1, 1, 1), (2, 2, 1)])

"""Test the graph operators against in-memory reference implementations on small graphs."""

from random import Random

import pytest

from lastro.operators.graph import find_connected_components, resolve_hierarchy
from tests.support.builders import table
from tests.support.compare import in_order, collect_sorted


def reference_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for node, _ in edges}
    for token in {token for _, token in edges} - {None}:
        merged = set().union(
            *(components[node] for node, node_token in edges if node_token == token)
        )
        components |= dict.fromkeys(merged, merged)
    return in_order(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_hierarchy(parents: dict) -> list[tuple]:
    paths = {}
    for node in parents:
        path = paths[node] = [node]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
    rows = []
    for node, path in paths.items():
        root = path[-1]
        resolution = ("ok" if root in parents else "dangling", root, len(path) - 1)
        num_descendants = sum(node in other_path[1:] for other_path in paths.values())
        rows.append(
            (
                node,
                parents[node],
                *(resolution if parents.get(root) is None else ("cycle", None, None)),
                num_descendants,
            )
        )
    return in_order(rows)


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        (node, token)
        for position, node in enumerate(chain)
        for token in (position, position + 1)
    ]
    edges += [(node, -1) for node in range(200, 260)] + [
        (300, None),
        (301, None),
        (302, 999),
        (302, 999),
    ]
    assert collect_sorted(
        find_connected_components(table(spark, "node int, token int", edges))
    ) == reference_components(edges)


def test_connected_components_on_random_graph_with_salted_joins(spark, many_partitions):
    rng = Random(2)
    edges = [
        (rng.randrange(60), rng.choice([0, None, *rng.sample(range(50), 4)]))
        for _ in range(90)
    ]
    assert collect_sorted(
        find_connected_components(table(spark, "node int, token int", edges))
    ) == reference_components(edges)


@pytest.mark.parametrize(
    "parents",
    [
        {node: node - 1 for node in range(1, 70)} | {0: None},
        {node: (node + 1) % 11 for node in range(11)}
        | {20: 3, 21: 20, 30: 30, 31: 30, 40: 99, 41: 40, 50: None},
    ],
    ids=["deep chain", "loops and missing parents"],
)
def test_resolve_hierarchy_matches_reference(spark, parents):
    resolved_df = resolve_hierarchy(
        table(spark, "node int, parent int", parents.items())
    )
    assert collect_sorted(resolved_df) == reference_hierarchy(parents)


def test_resolve_hierarchy_on_random_graph_with_hub(spark, many_partitions):
    rng = Random(3)
    parents = {
        node: rng.choice([None, 7, 7, *rng.sample(range(64), 4)]) for node in range(60)
    }
    resolved_df = resolve_hierarchy(
        table(spark, "node int, parent int", parents.items())
    )
    assert collect_sorted(resolved_df) == reference_hierarchy(parents)

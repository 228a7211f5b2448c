"""Test hierarchy operators against naive traversal on long chains, cycles and high fan-out."""

import random

import pytest

from spanhouse.operators import hierarchy
from spanhouse.operators.hierarchy import (
    ancestor_periods,
    find_roots,
    connected_components,
    subtree_totals,
)
from tests.helpers import bag, second, table


@pytest.fixture(scope="module")
def parents():
    """Map each node to its parent. IDs are shuffled so their order is independent of topology."""
    ids = random.Random(1).sample(range(-500, 500), 200)
    edges = {0: None, 70: 199, 75: 75}
    edges |= {
        node: node - 1 for node in [*range(1, 70), *range(71, 75), *range(100, 120)]
    }
    edges |= {node: 76 + (node - 75) % 24 for node in range(76, 100)}
    edges |= dict.fromkeys(range(120, 199), 30)
    return {
        ids[node]: None if parent is None else ids[parent]
        for node, parent in edges.items()
    }


def get_ancestor_path(parents, node):
    """Return the node followed by its ancestors, visiting each at most once."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots_detects_roots_unknown_parents_and_cycles(spark, parents):
    expected = []
    for node, parent in parents.items():
        path = get_ancestor_path(parents, node)
        next_id = parents[path[-1]]
        status = "top" if next_id is None else "unknown_parent"
        result = (
            (None, None, "cycle")
            if next_id in parents
            else (path[-1], len(path) - 1, status)
        )
        expected.append((node, parent, *result))
    nodes_df = table(spark, "id bigint, boss bigint", parents.items())
    assert bag(find_roots(nodes_df, "id", "boss")) == bag(expected)


def test_subtree_totals_count_each_node_once_even_in_cycles(spark, parents):
    subtrees = {
        root: [node for node in parents if root in get_ancestor_path(parents, node)]
        for root in parents
    }
    expected = [
        (root, root * 3, len(nodes), sum(nodes) * 3) for root, nodes in subtrees.items()
    ]
    weighted_rows = [(node, parent, node * 3) for node, parent in parents.items()]
    nodes_df = table(spark, "id bigint, boss bigint, weight bigint", weighted_rows)
    assert bag(subtree_totals(nodes_df, "id", "boss", "weight")) == bag(expected)


def test_connected_components_are_labeled_by_min_node_id(spark, parents):
    ancestors = {node: set(get_ancestor_path(parents, node)) for node in parents}
    expected = [
        (a, min(b for b in parents if ancestors[a] & ancestors[b])) for a in parents
    ]
    edges_df = table(spark, "id bigint, other bigint", parents.items())
    assert bag(connected_components(edges_df.select("id"), edges_df)) == bag(expected)


@pytest.mark.parametrize("pairs_per_path", [16, 0.5])
def test_ancestor_periods_match_reference_bfs(
    spark, tiny_slices, monkeypatch, pairs_per_path
):
    monkeypatch.setattr(hierarchy, "_PAIRS_PER_KNOWN_PATH", pairs_per_path)
    rng = random.Random(2)
    edges = {(node, (node + 1) % 12): (second(0), second(9)) for node in range(12)}
    for _ in range(14):
        edge = rng.randrange(12), rng.randrange(14)
        edges.setdefault(edge, tuple(map(second, sorted(rng.choices(range(12), k=2)))))

    depths, frontier, depth = (
        {},
        {(*edge, *period) for edge, period in edges.items()},
        1,
    )
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        extended_paths = {
            (node, parent, max(start, edge_start), min(end, edge_end))
            for node, ancestor, start, end in frontier
            for (child, parent), (edge_start, edge_end) in edges.items()
            if child == ancestor and max(start, edge_start) <= min(end, edge_end)
        }
        frontier, depth = extended_paths - set(depths), depth + 1

    schema = "id int, boss int, start_date timestamp_ntz, end_date timestamp_ntz"
    edges_df = table(
        spark, schema, [(*edge, *period) for edge, period in edges.items()]
    )
    expected = [(*path, depth) for path, depth in depths.items() if path[0] != path[1]]
    assert bag(ancestor_periods(edges_df, "id", "boss")) == bag(expected)

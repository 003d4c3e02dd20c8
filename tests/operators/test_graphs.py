"""Compare hierarchy traversal and transitive closure with naive reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from rowsteward.operators.closure import transitive_closure, find_reachable_nodes
from rowsteward.operators.components import connected_components
from rowsteward.operators.hierarchies import aggregate_descendants, find_roots
from tests.support import to_multiset, create_dataframe


def make_cycle(ids):
    return dict(zip(ids, [*ids[1:], ids[0]]))


def random_parents(seed):
    rng = Random(seed)
    return {node: rng.choice([*range(80), None, 999]) for node in range(80)}


HIERARCHIES = {
    "single": {1: None},
    "own_manager": {1: 1, 2: 1, 3: 2},
    "unknown_top": {1: 99, 2: 1, 3: 98},
    "rings_of_awkward_lengths": make_cycle([1, 2])
    | make_cycle([14, 12, 11, 13])
    | make_cycle([*range(20, 36)]),
    "ring_with_a_long_tail": make_cycle([50, 52, 51]) | {n: n + 1 for n in range(50)},
    "ring_of_two_tails": make_cycle([*Random(0).sample(range(10, 47), 37)])
    | {1: 10, 2: 30, 3: 2},
    "random_1": random_parents(1),
    "random_2": random_parents(2),
}


def get_ancestors(parents, node):
    """Return a node's ancestors, nearest first, and the chain state (rooted, broken or cyclic)."""
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return path[1:], "cyclic"
        path.append(parents[path[-1]])
    return path[1:], "rooted" if parents[path[-1]] is None else "broken"


def amount(node):
    return None if node % 5 == 0 else node * node - 40


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_roots_and_descendant_totals_match_naive_traversal(spark, parents):
    expected_roots = []
    descendants = defaultdict(list)
    for node in parents:
        ancestors, state = get_ancestors(parents, node)
        root_and_depth = (
            (None, None)
            if state == "cyclic"
            else ([node, *ancestors][-1], len(ancestors))
        )
        expected_roots.append((node, state, *root_and_depth))
        for ancestor in ancestors:
            descendants[ancestor].append(node)
    expected_totals = [
        (
            subtree_root,
            sum(parents[n] == subtree_root for n in nodes),
            len(nodes),
            sum(amount(n) or 0 for n in nodes),
        )
        for subtree_root, nodes in descendants.items()
    ]

    df = create_dataframe(
        spark,
        "id int, up int, amount int",
        [(n, parents[n], amount(n)) for n in parents],
    )
    assert to_multiset(find_roots(df, "id", "up")) == to_multiset(expected_roots)
    assert to_multiset(aggregate_descendants(df, "id", "up", "amount")) == to_multiset(
        expected_totals
    )


def test_deep_hierarchy_is_fully_traversed(spark):
    length = 5000
    chain = spark.range(length).selectExpr("id", "nullif(id - 1, -1) AS up", "1 AS one")
    assert (
        find_roots(chain, "id", "up").filter("top = 0 AND depth = id").count() == length
    )
    totals = aggregate_descendants(chain, "id", "up", "one")
    assert (
        totals.filter(f"total = descendants AND id + total = {length - 1}").count()
        == length - 1
    )


GRAPHS = {
    "empty": [],
    "diamond_with_shortcut": [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (1, 5), (1, 2)],
    "loops": [
        (1, 1),
        (2, 3),
        (3, 2),
        *make_cycle([*range(10, 21)]).items(),
        (None, 1),
        (2, None),
    ],
    "long_chain": [(n, n + 1) for n in range(130)],
    "random": [tuple(Random(n).choices(range(40), k=2)) for n in range(55)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_returns_shortest_path_depths(spark, edges):
    expected = []
    for start in {src for src, _ in edges} - {None}:
        visited, frontier, depth = {start, None}, {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(start, node, depth) for node in frontier]
    assert to_multiset(
        transitive_closure(create_dataframe(spark, "a int, b int", edges), "a", "b")
    ) == to_multiset(expected)


def test_components_are_labelled_with_smallest_node_id(spark):
    path = Random(0).sample(range(10, 40), 30)
    edges = [*zip(path, path[1:]), (3, 1), (3, 2), (2, 3), (5, 5), (6, None)]
    components = connected_components(
        create_dataframe(spark, "a int, b int", edges), "a", "b"
    )
    assert to_multiset(components) == to_multiset(
        [(2, 1), (3, 1), *((node, 10) for node in range(11, 40))]
    )


def test_reachability_respects_edge_direction_and_handles_cycles(spark):
    edges = create_dataframe(
        spark, "a int, b int", [(0, 1), (1, 2), (2, 3), (3, 1), (4, 5)]
    )
    start_nodes = create_dataframe(spark, "start int", [(2,), (2,), (9,)])
    assert to_multiset(
        find_reachable_nodes(start_nodes, edges, "a", "b")
    ) == to_multiset([(1,), (2,), (3,), (9,)])

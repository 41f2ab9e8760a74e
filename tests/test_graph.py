"""Tests that connected components and one-to-one assignment agree with their sequential algorithms."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest

from placelink.operators import graph
from placelink.operators.graph import greedy_assignment, with_components
from placelink.runtime import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("task_links", [10_000, 60], ids=["one task", "many tasks"])
def test_connected_components_handle_long_chains_and_stars(spark, task_links):
    chain = [f"chain{n}" for n in range(200)]
    star = [f"star{n}" for n in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        ("a", "b"),
        ("b", "a"),
    ]
    nodes_df = create_local_dataframe(
        spark, zip([*chain, *star, "a", "b", "alone"]), "node string"
    )
    components_df = with_components(
        nodes_df,
        "node",
        create_local_dataframe(spark, edges, "a string, b string"),
        task_links,
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        ["a", "b"],
        ["alone"],
        sorted(chain),
        sorted(star),
    ]


@pytest.mark.parametrize(
    "task_links", [10_000, 40], ids=["small contests", "an oversized contest"]
)
def test_greedy_assignment_matches_sequential_reference(spark, task_links):
    rng = Random(5)
    path_edges = [(f"l{(n + 1) // 2}", f"r{n // 2}") for n in range(30)]
    random_edges = sorted(
        {
            (f"l{rng.randrange(100, 125)}", f"r{rng.randrange(100, 125)}")
            for _ in range(400)
        }
    )
    rng.shuffle(random_edges)
    pairs = [(*pair, rank) for rank, pair in enumerate([*path_edges, *random_edges])]
    assigned_nodes, expected = set(), []
    for left, right, rank in pairs:
        if assigned_nodes.isdisjoint({left, right}):
            assigned_nodes |= {left, right}
            expected.append((left, right, rank))
    candidates_df = create_local_dataframe(
        spark, pairs, "l string, r string, place int"
    )
    accepted_df = greedy_assignment(candidates_df, "l", "r", ["place"], task_links)
    assert collect_sorted_rows(accepted_df, "l", "r", "place") == sorted(expected)


def test_oversized_complete_bipartite_graph_is_assigned_by_rank_in_five_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(
        graph, "number_rows", number_rows_spy := Mock(wraps=graph.number_rows)
    )
    candidates_df = spark.range(200 * 200).selectExpr(
        "printf('l%03d', id DIV 200) AS l", "printf('r%03d', id % 200) AS r"
    )
    accepted_df = greedy_assignment(
        candidates_df, "l", "r", ["l", "r"], task_links=5000
    )
    assert collect_sorted_rows(accepted_df) == [
        (f"l{rank:03d}", f"r{rank:03d}") for rank in range(200)
    ]
    assert number_rows_spy.call_count == 5

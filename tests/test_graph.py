"""Tests for graph metrics on graphs with known results."""

import random
from itertools import combinations, pairwise

import pytest

from loomstat.operators import graph
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    table,
)


def make_edges(*pairs):
    return graph.undirected_edges(table("a int, b int", *pairs), "a", "b")


def test_graph_summary_matches_worked_example():
    summary_df = graph.graph_summary(
        make_edges((1, 2), (2, 1), (2, 3), (1, 3), (3, 4), (None, 4))
    )
    assert tuple(summary_df.first()) == pytest.approx((4, 4, 2, 1, 0.583333))


def test_clustering_coefficients_for_hub_clique_and_isolated_self_loop(either_size):
    coefficients_df = graph.clustering_coefficients(
        make_edges(
            *((0, leaf) for leaf in range(1, 500)),
            *combinations(range(1, 6), 2),
            (900, 900),
        )
    )
    assert collect_sorted_rows(coefficients_df.filter("node IN (0, 1, 6, 900)")) == [
        (0, 499, False, 10, 20 / 499 / 498),
        (1, 5, False, 10, 1),
        (6, 1, False, 0, 0),
        (900, 0, True, 0, 0),
    ]


def test_connected_components_on_long_chains_with_random_node_ids():
    nodes = random.Random(0).sample(range(-300, 300), 600)
    chains = [nodes[:400], nodes[400:599], nodes[599:] * 2]
    result_df = graph.connected_components(
        make_edges(*(edge for chain in chains for edge in pairwise(chain))).repartition(
            7
        ),
        batch_edges=1,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(chain), len(set(chain)), 3)
        for chain in chains
        for node in set(chain)
    )


def test_connected_components_without_local_contraction(spark, as_if_huge):
    nodes = random.Random(1).sample(range(40), 40)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = graph.connected_components(
            make_edges(*pairwise(nodes)), batch_edges=1
        )
    assert collect_sorted_rows(result_df) == [(node, 0, 40, 1) for node in range(40)]


@pytest.mark.parametrize("step", [graph._large_star, graph._small_star])
def test_star_steps_do_not_broadcast_nodes_of_large_graph(spark, step):
    assert "Broadcast" not in get_physical_plan(
        step(spark.range(50_000).selectExpr("id AS low", "id + 1 AS high"))
    )

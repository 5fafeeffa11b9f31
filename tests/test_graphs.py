"""Test connected components and PageRank against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shelflens.definitions import build_sql_definition
from shelflens.operators.graphs import RANK_TOLERANCE, connected_components, page_rank
from shelflens.plans.peers.network import run_competitor_influence
from tests.compare import run_query


@pytest.fixture(scope="module")
def graphs():
    rng = random.Random(3)
    nodes = rng.sample([f"n{n}" for n in range(70)], 70)
    return {
        "chain": set(zip(nodes, nodes[1:])),
        "hub": {(node, "hub") for node in nodes} | {("hub", "n1"), ("alone", "alone")},
        "sparse": {(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)},
        "scripts": {("😀", "Ａ"), ("Ａ", "😀"), ("", "a"), ("a", "a"), ("B", "a")},
        "lonely": {("n1", "n1")},
        "pair": {("n2", "n1")},
    }


def create_edges_df(spark, graphs):
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    return spark.createDataFrame(rows, "graph string, source string, target string")


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [
            [source != target and (source, target) in edges for source in nodes]
            for target in nodes
        ]
    )
    transition_matrix = np.where(
        adjacency.any(axis=0),
        adjacency / np.maximum(adjacency.sum(axis=0), 1),
        1 / len(nodes),
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return {
        node: (in_degree, pytest.approx(score, rel=RANK_TOLERANCE))
        for node, in_degree, score in zip(nodes, adjacency.sum(axis=1), scores)
    }


def group_by_graph(rows):
    nodes_by_graph = defaultdict(dict)
    for *graph_key, node, first_value, second_value in rows:
        assert node not in nodes_by_graph[tuple(graph_key)]
        nodes_by_graph[tuple(graph_key)][node] = (first_value, second_value)
    return nodes_by_graph


def test_connected_components(spark, graphs):
    result_df = connected_components(create_edges_df(spark, graphs), ["graph"])
    assert group_by_graph(result_df.collect()) == {
        (name,): reference_components(edges) for name, edges in graphs.items()
    }


def test_page_rank(spark, graphs):
    result_df = page_rank(create_edges_df(spark, graphs), ["graph"])
    assert group_by_graph(result_df.collect()) == {
        (name,): reference_page_rank(edges) for name, edges in graphs.items()
    }


def test_influence_matches_page_rank_per_client_and_channel(spark, mixed_dir):
    edges_by_shop = defaultdict(set)
    for row in run_query(mixed_dir, build_sql_definition("peer_entries")).to_pylist():
        edges_by_shop[row["client_id"], row["channel_id"]].add(
            (row["sku"], row["peer"])
        )

    result_df = run_competitor_influence(spark, mixed_dir)

    assert group_by_graph(result_df.collect()) == {
        shop_key: reference_page_rank(edges)
        for shop_key, edges in edges_by_shop.items()
    }

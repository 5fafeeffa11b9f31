"""Connected components and PageRank for many independent graphs of any size.

``edges`` has the non-null ``graph_keys`` columns, which identify a graph, and distinct pairs of
``source`` and ``target``. A self-loop only declares that the node exists.

All graphs are processed together with joins and aggregations that never collect a node's adjacency
list. Several iterations run as one plan before the state is materialized and checked for convergence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join, with_group_aggregates
from shelflens.sources.workspace import materialize

DAMPING = 0.85
RANK_TOLERANCE = 0.005  # maximum relative error of any node's PageRank
RANK_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest member, and the component's ``size``."""
    edges = materialize(edges)
    members = _nodes_with_in_degree(edges, graph_keys).join(
        component_roots(edges, graph_keys), [*graph_keys, "node"], "left"
    )
    members = members.selectExpr(
        *graph_keys, "node", "coalesce(component, node) AS component"
    )
    return with_group_aggregates(
        members, [*graph_keys, "component"], size="count(*)"
    ).select(*members.columns, "size")


def component_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return each non-root ``node`` with its root, the smallest reachable node, as ``component``.

    Edges are rewired towards smaller nodes until every component is a star centred on its root. This
    is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The number of rounds grows with the logarithm of a component's size, not with its diameter.
    ``edges`` is read several times.
    """
    links = edges.filter("source <> target").selectExpr(
        *graph_keys,
        "greatest(source, target) AS node",
        "least(source, target) AS smaller",
    )
    while not _is_star_forest(links, graph_keys):
        links = materialize(
            _small_star(_large_star(links, graph_keys), graph_keys).distinct()
        )
    return links.withColumnRenamed("smaller", "component")


def page_rank(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score``. Scores sum to 1 per graph.

    Dangling nodes distribute their score uniformly. That scales all scores of a graph by the same
    factor, so the iterations solve ``score = 1 + damped contributions`` and normalise once at the end.

    Every node starts at 1 and propagates a damped share of its latest delta in each iteration. If no
    node's latest delta exceeds ``e / n`` of the sum of its ``n`` deltas, the remaining deltas add up to
    at most ``e`` of its exact score. This bound is the convergence criterion.
    """
    node_key = [*graph_keys, "node"]
    edges = materialize(edges)
    nodes = _nodes_with_in_degree(edges, graph_keys)
    links = edges.filter("source <> target").selectExpr(
        *graph_keys, "source AS node", "target"
    )
    weighted_links = with_group_aggregates(
        links, node_key, share=f"{DAMPING}D / count(*)"
    )
    # A self-loop carries each node's score forward, so an iteration reads the state only once.
    links = materialize(
        weighted_links.unionByName(
            nodes.selectExpr(*node_key, "node AS target", "0D AS share")
        )
    )
    state = nodes.selectExpr(*node_key, "1D AS score", "1D AS fresh")
    aggregates = named_columns(
        score="sum(IF(node = target, score, fresh * share))", fresh="sum(fresh * share)"
    )
    for iterations in count(RANK_CHECKPOINT_INTERVAL, RANK_CHECKPOINT_INTERVAL):
        for _ in range(RANK_CHECKPOINT_INTERVAL):
            next_state = (
                links.join(prepare_for_skew_join(state), node_key)
                .groupBy(*graph_keys, "target")
                .agg(*aggregates)
            )
            state = next_state.withColumnRenamed("target", "node")
        state = materialize(state)
        if state.filter(
            f"fresh * {iterations + 1} > score * {RANK_TOLERANCE}"
        ).isEmpty():
            break
    scores = with_group_aggregates(state, graph_keys, graph_score="sum(score)").join(
        nodes, node_key
    )
    return scores.selectExpr(*node_key, "in_degree", "score / graph_score AS score")


def _nodes_with_in_degree(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    endpoints_expr = (
        "stack(2, source, 0, target, IF(source = target, 0, 1)) AS (node, incoming)"
    )
    return (
        edges.selectExpr(*graph_keys, endpoints_expr)
        .groupBy(*graph_keys, "node")
        .agg(*named_columns(in_degree="sum(incoming)"))
    )


def _symmetrize_edges(links: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return links.selectExpr(
        *graph_keys, "stack(2, node, smaller, smaller, node) AS (node, neighbour)"
    )


def _large_star(links: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    neighbours = with_group_aggregates(
        _symmetrize_edges(links, graph_keys),
        [*graph_keys, "node"],
        smallest="min(neighbour)",
    )
    return neighbours.filter("neighbour > node").selectExpr(
        *graph_keys, "neighbour AS node", "least(node, smallest) AS smaller"
    )


def _small_star(links: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    neighbours = with_group_aggregates(
        links, [*graph_keys, "node"], smallest="min(smaller)"
    )
    return neighbours.selectExpr(
        *graph_keys,
        "IF(smaller = smallest, node, smaller) AS node",
        "smallest AS smaller",
    )


def _is_star_forest(links: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    aggregates = named_columns(
        neighbours="count(*)", has_smaller="bool_or(neighbour < node)"
    )
    nodes = (
        _symmetrize_edges(links, graph_keys)
        .groupBy(*graph_keys, "node")
        .agg(*aggregates)
    )
    return nodes.filter("has_smaller AND neighbours > 1").isEmpty()

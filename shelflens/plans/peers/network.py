"""Graph analysis of peer lists, with a separate graph for each client and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.operators.graphs import connected_components, page_rank
from shelflens.operators.market import MARKET_KEY, market_listings
from shelflens.operators.peer_lists import (
    MONTH_KEY,
    CLIENT_CHANNEL_KEY,
    monthly_peer_links,
    peer_entries,
)
from shelflens.session import run_concurrently
from shelflens.sources.tables import CATALOG_TABLES, PEER_TABLES, Tables
from shelflens.sources.workspace import materialize


def _build_edges(tables: Tables) -> DataFrame:
    return (
        peer_entries(tables)
        .selectExpr(*CLIENT_CHANNEL_KEY, "sku AS source", "peer AS target")
        .distinct()
    )


def find_competitor_clusters(tables: Tables) -> DataFrame:
    """Group products into connected components of the undirected peer graph, across all months."""
    clusters = connected_components(_build_edges(tables), CLIENT_CHANNEL_KEY)
    return clusters.selectExpr(
        *CLIENT_CHANNEL_KEY,
        "node AS sku",
        "component AS cluster_sku",
        "size AS cluster_size",
    )


def compute_competitor_influence(tables: Tables) -> DataFrame:
    """Score products by PageRank, which favours those listed as peers by other frequently listed products."""
    scores = page_rank(_build_edges(tables), CLIENT_CHANNEL_KEY)
    return scores.selectExpr(
        *CLIENT_CHANNEL_KEY,
        "node AS sku",
        "in_degree AS named_by",
        "score AS influence",
    )


def compute_competitor_reach(tables: Tables, max_hops: int = 4) -> DataFrame:
    """Find the products within ``max_hops`` peer-graph hops of any product of each request's brand.

    Runs a multi-source breadth-first search from all of a brand's products, shared by all requests
    for the same brand and month. A product is expanded only on its first visit, so cycles and
    parallel paths add no work.
    """
    search_key = f"struct({', '.join(MARKET_KEY)}, brand, year(period_start) AS year, month(period_start) AS month)"
    requests = tables.requests.selectExpr(
        "request_id", *MARKET_KEY, "brand", f"{search_key} AS search"
    )
    source_nodes = (
        market_listings(tables)
        .join(requests.drop("request_id").distinct(), [*MARKET_KEY, "brand"])
        .selectExpr("search", "sku", "struct(0 AS hops, sku AS origin_sku) AS route")
    )
    edges, visited = run_concurrently(
        requests.sparkSession,
        lambda: materialize(monthly_peer_links(tables)),
        lambda: materialize(source_nodes),
    )
    for hops in range(1, max_hops + 1):
        neighbours = (
            visited.filter(f"route.hops = {hops - 1}")
            .selectExpr(
                "*", *(f"search.{column}" for column in CLIENT_CHANNEL_KEY + MONTH_KEY)
            )
            .join(edges, [*CLIENT_CHANNEL_KEY, *MONTH_KEY, "sku"])
            .selectExpr(
                "search",
                "peer AS sku",
                f"struct({hops} AS hops, route.origin_sku) AS route",
            )
        )
        visited = materialize(
            visited.unionByName(neighbours)
            .groupBy("search", "sku")
            .agg(*named_columns(route="min(route)"))
        )
    return visited.join(requests, "search").select("request_id", "sku", "route.*")


def run_competitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of products linked directly or transitively through peer lists."""
    return find_competitor_clusters(Tables.read(spark, data_dir, *PEER_TABLES))


def run_competitor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by influence to identify the benchmark products for each client and channel."""
    return compute_competitor_influence(Tables.read(spark, data_dir, *PEER_TABLES))


def run_competitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested brand's indirect competitors, up to four hops away in the peer graph."""
    return compute_competitor_reach(
        Tables.read(spark, data_dir, "requests", "peers", *CATALOG_TABLES)
    )

"""Peer lists modeled as links from a product (``sku``) to a ``peer`` within the same client and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflens.operators.market import LISTING_KEY, filter_to_client_country
from shelflens.sources.tables import Tables

CLIENT_CHANNEL_KEY = ["client_id", "channel_id"]
MONTH_KEY = ["year", "month"]
CRAWL_MONTH_EXPRS = ["year(crawl_date) AS year", "month(crawl_date) AS month"]


def peer_entries(tables: Tables) -> DataFrame:
    """Return entries in the client's country with a non-null channel, SKU and peer, including self-links and duplicates."""
    return (
        filter_to_client_country(tables.peers, tables.clients)
        .filter(
            "channel_id IS NOT NULL AND asin IS NOT NULL AND prod_target IS NOT NULL"
        )
        .selectExpr(
            *CLIENT_CHANNEL_KEY, *MONTH_KEY, "asin AS sku", "prod_target AS peer"
        )
    )


def entries_with_valid_month(tables: Tables) -> DataFrame:
    """Return the peer entries that have a valid year and month."""
    return peer_entries(tables).filter("year IS NOT NULL AND month BETWEEN 1 AND 12")


def monthly_peer_links(tables: Tables) -> DataFrame:
    """Return the distinct peer links per month, excluding self-links."""
    return entries_with_valid_month(tables).filter("peer <> sku").distinct()


def peer_links_with_self(tables: Tables) -> DataFrame:
    """Return the distinct peer links per month, plus a self-link for every product that has a peer list.

    This lets a single join on ``peer`` fetch the metrics of both a product and its peers.
    """
    return (
        entries_with_valid_month(tables)
        .selectExpr(*LISTING_KEY, *MONTH_KEY, "explode(array(sku, peer)) AS peer")
        .distinct()
    )

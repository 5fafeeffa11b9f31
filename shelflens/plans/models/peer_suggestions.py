"""Suggest competitors for products that have no peer list, and therefore no visibility index.

The ``shelf`` column holds a product's sub-category within its market. Candidates come from three
sources: nearest neighbours by price rank in the sub-category, sub-category best-sellers and market
best-sellers. The link probability for each source and rank distance is learned from existing peer lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, broadcast

from shelflens.functions.arithmetic import filtered_agg, total
from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.listing_days import HAS_LISTING_DAY_KEY
from shelflens.operators.market import LISTING_KEY, MARKET_KEY, market_listings
from shelflens.operators.peer_lists import CLIENT_CHANNEL_KEY, peer_entries
from shelflens.operators.ranking import with_dense_ranks, top_n_rows
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize

_SUBCATEGORY_KEY = [*MARKET_KEY, "shelf"]


def suggest_peers(tables: Tables, suggestions: int = 5) -> DataFrame:
    """Return the most likely peers for each product in a market that lists no competitor in any month.

    ``score`` is the rate at which existing peer lists include candidates with the same ``reason`` and
    distance. It is non-increasing in distance, so only the nearest ``suggestions`` candidates per
    reason can make the overall top results, and no other pairs need to be generated.
    """
    products = _build_product_profiles(tables)
    known_links = (
        peer_entries(tables)
        .filter("peer <> sku")
        .select(*LISTING_KEY, "peer")
        .distinct()
    )
    candidates = materialize(
        _find_price_neighbours(products, suggestions)
        .unionByName(
            _find_best_sellers(
                products, _SUBCATEGORY_KEY, "shelf_best_seller", suggestions
            )
        )
        .unionByName(
            _find_best_sellers(products, MARKET_KEY, "market_best_seller", suggestions)
        )
        .join(
            known_links.selectExpr(*LISTING_KEY, "true AS has_list").distinct(),
            LISTING_KEY,
            "left",
        )
    )
    link_rates = (
        candidates.join(
            known_links.selectExpr("*", "true AS is_named"),
            [*LISTING_KEY, "peer"],
            "left",
        )
        .groupBy("reason", "distance")
        .agg(*named_columns(rate="(count(is_named) + 1) / (count(has_list) + 2)"))
        .selectExpr(
            "reason",
            "distance",
            "min(rate) OVER (PARTITION BY reason ORDER BY distance) AS score",
        )
    )
    # Safe to broadcast: one rate per reason and distance, so at most 3 * (suggestions + 1) rows.
    scored = candidates.filter("has_list IS NULL").join(
        broadcast(link_rates), ["reason", "distance"]
    )
    best_per_pair = top_n_rows(
        scored, [*LISTING_KEY, "peer"], "score DESC, distance, reason", 1
    ).drop("place")
    peer_brands = products.selectExpr(
        *CLIENT_CHANNEL_KEY, "sku AS peer", "brand AS peer_brand"
    )
    return (
        top_n_rows(
            best_per_pair, LISTING_KEY, "score DESC, distance, peer", suggestions
        )
        .join(peer_brands, [*CLIENT_CHANNEL_KEY, "peer"])
        .selectExpr(
            *LISTING_KEY,
            "place AS suggestion_rank",
            "peer AS peer_sku",
            "peer_brand",
            "reason",
            "score",
        )
    )


def _build_product_profiles(tables: Tables) -> DataFrame:
    """Return one row per observed market listing, with its sub-category, brand, mean log price and units."""
    subcategory_expr = f"coalesce({normalize_name('sub_category')}, '')"
    listing_attributes = (
        market_listings(tables, "sub_category")
        .groupBy(*LISTING_KEY)
        .agg(
            *named_columns(
                placing=f"max(struct(category, {subcategory_expr} AS shelf, brand))"
            )
        )
        .select(*LISTING_KEY, "placing.*")
    )
    # Averaging log prices limits the effect of occasional 100x price outliers.
    metrics = named_columns(
        log_price=f"round({filtered_agg('avg(ln(price))', 'price > 0')}, 6)",
        units=total("upd"),
    )
    return materialize(
        tables.observations.filter(HAS_LISTING_DAY_KEY)
        .groupBy(*LISTING_KEY)
        .agg(*metrics)
        .join(listing_attributes, LISTING_KEY)
    )


def _find_price_neighbours(products: DataFrame, max_distance: int) -> DataFrame:
    priced = products.filter("log_price IS NOT NULL")
    ranked = with_dense_ranks(
        priced, _SUBCATEGORY_KEY, {"position": [asc("log_price"), asc("sku")]}
    )
    return (
        ranked.selectExpr(
            "*",
            f"explode(array_remove(sequence(-{max_distance}, {max_distance}), 0)) AS step",
        )
        .selectExpr(
            *_SUBCATEGORY_KEY,
            "sku",
            "position + step AS position",
            "abs(step) AS distance",
        )
        .join(
            ranked.selectExpr(*_SUBCATEGORY_KEY, "position", "sku AS peer"),
            [*_SUBCATEGORY_KEY, "position"],
        )
        .selectExpr(*LISTING_KEY, "peer", "'similar_price' AS reason", "distance")
    )


def _find_best_sellers(
    products: DataFrame, group_key: list[str], reason: str, top_n: int
) -> DataFrame:
    """Pair each product with its group's best-sellers, taking ``top_n + 1`` because self-pairs are dropped."""
    best_sellers = top_n_rows(
        products, group_key, "units DESC, sku", top_n + 1
    ).selectExpr(*group_key, "sku AS peer", "place")
    pairs = products.join(prepare_for_skew_join(best_sellers), group_key).filter(
        "peer <> sku"
    )
    return pairs.selectExpr(
        *LISTING_KEY, "peer", f"'{reason}' AS reason", "place AS distance"
    )


def run_peer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five likely competitors for each product that has none listed."""
    return suggest_peers(Tables.read(spark, data_dir, "peers", *MARKET_TABLES))

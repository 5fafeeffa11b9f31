"""Identify buy-box winners and check them against each client's authorized sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name, object_keys
from shelflens.operators.joins import prepare_for_skew_join


def authorized_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per client and authorized ``seller``, with the number of ``source_rows`` that list it.

    Sellers are the top-level keys of ``seller_details``. Values that are not well-formed JSON objects
    yield no sellers, so one malformed row cannot fail the reports for all clients.
    """
    seller_names_expr = f"array_distinct(transform({object_keys('seller_details')}, key -> {normalize_name('key')}))"
    return (
        sellers.filter("client_id IS NOT NULL")
        .selectExpr("client_id", f"explode({seller_names_expr}) AS seller")
        .groupBy("client_id", "seller")
        .agg(*named_columns(source_rows="count(*)"))
    )


def with_seller(observations: DataFrame) -> DataFrame:
    """Add ``seller``, the normalized name of the buy-box winner, or null if none was recorded."""
    return observations.withColumn("seller", expr(normalize_name("buybox")))


def with_authorization(df: DataFrame, authorized: DataFrame) -> DataFrame:
    """Add a non-null ``is_authorized`` flag by joining on ``client_id`` and ``seller``."""
    lookup = authorized.selectExpr("client_id", "seller", "true AS is_authorized")
    return df.join(
        prepare_for_skew_join(lookup), ["client_id", "seller"], "left"
    ).fillna({"is_authorized": False})

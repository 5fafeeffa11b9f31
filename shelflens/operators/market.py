"""Map observations to markets through the catalog.

A *listing* is identified by client, channel and SKU. A *market* is identified by client, channel and
lowercased category. An observation counts towards a market once for every pair of a catalog row and a
brand mapping row of its listing; listings missing either belong to no market.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.weeks import WEEKDAYS
from shelflens.sources.tables import Tables

LISTING_KEY = ["client_id", "channel_id", "sku"]
MARKET_KEY = ["client_id", "channel_id", "category"]


def filter_to_client_country(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Keep rows whose ``country_code`` matches their client's country, ignoring case."""
    client_countries = clients.selectExpr(
        "id AS home_client", "lower(country) AS home_country"
    )
    join_condition = expr(
        "client_id = home_client AND lower(country_code) = home_country"
    )
    return df.join(client_countries, join_condition, "left_semi")


def client_country_catalog(tables: Tables) -> DataFrame:
    """Return the catalog rows for each client's own country, the only ones that apply to observations."""
    return filter_to_client_country(tables.catalog, tables.clients).selectExpr(
        "client_id",
        "channel_id",
        "channel_sku_id AS sku",
        "sku_title",
        "category",
        "sub_category",
    )


def normalized_brand_mapping(brands: DataFrame) -> DataFrame:
    """Return the brand mapping with normalized brand names. Null and empty brands are kept."""
    return brands.selectExpr(
        "client_id",
        "channel_id",
        "channel_sku_id AS sku",
        f"{normalize_name('brand')} AS brand",
    )


def branded_catalog(tables: Tables) -> DataFrame:
    """Join the client-country catalog to the brand mapping by listing, returning one row per matching pair."""
    return client_country_catalog(tables).join(
        normalized_brand_mapping(tables.brands), LISTING_KEY
    )


def market_listings(tables: Tables, *attributes: str) -> DataFrame:
    """Return each listing with its market ``category``, its ``brand`` and the requested catalog columns.

    Duplicate rows of the branded catalog collapse into one, with their count in ``copies``. Weighting
    sums by ``copies`` gives the same totals while avoiding the join fan-out.
    """
    catalog_counts = (
        client_country_catalog(tables)
        .filter("category IS NOT NULL")
        .groupBy(*LISTING_KEY, *named_columns(category="lower(category)"), *attributes)
        .agg(*named_columns(catalog_rows="count(*)"))
    )
    mapping_counts = (
        normalized_brand_mapping(tables.brands)
        .groupBy(*LISTING_KEY, "brand")
        .agg(*named_columns(mapping_rows="count(*)"))
    )
    return catalog_counts.join(mapping_counts, LISTING_KEY).selectExpr(
        *LISTING_KEY,
        "category",
        *attributes,
        "brand",
        "catalog_rows * mapping_rows AS copies",
    )


def join_listings(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Join observations with a non-null ``crawl_date`` to a table with a few rows per listing.

    The join key distributes even the largest market evenly. Listings grow with the data, so there is no
    join hint: Spark uses a broadcast or hash join only when their measured size allows it.
    """
    return observations.filter("crawl_date IS NOT NULL").join(
        prepare_for_skew_join(listings), LISTING_KEY
    )


def market_observations(tables: Tables, *attributes: str) -> DataFrame:
    """Return dated observations enriched with the columns of ``market_listings``."""
    return join_listings(tables.observations, market_listings(tables, *attributes))


def weighted_by_copies(measure: str) -> str:
    """Return a SQL expression that weights a market row's measure by ``copies``."""
    return f"IF(copies = 1, {measure}, {measure} * copies)"  # decimal multiplication is slow


def weighted_market_sum(measure: str, where: str | None = None) -> str:
    """Return a SQL expression that sums a measure over market rows, weighted by ``copies``."""
    return total(weighted_by_copies(measure), where)


def daily_sales(
    df: DataFrame, group_keys: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Sum market rows per market, ``group_keys`` and day. Each sum keeps its measure's column name."""
    sums = {measure: weighted_market_sum(measure) for measure in measures}
    return df.groupBy(*MARKET_KEY, *group_keys, "crawl_date").agg(
        *named_columns(**sums)
    )


def roll_up_daily_sums(
    days: DataFrame, group_keys: Sequence[str], **measures: str
) -> DataFrame:
    """Roll up daily sums pivoted by ``week`` to coarser ``group_keys``. Each keyword maps an output name to a measure."""
    sums = {
        f"{name}_{day}": f"sum({measure}_{day})"
        for name, measure in measures.items()
        for day in WEEKDAYS
    }
    return (
        days.filter("week IS NOT NULL")
        .groupBy(*MARKET_KEY, *group_keys, "week")
        .agg(*named_columns(**sums))
    )

"""Match products across a client's channels by title similarity and compare their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent_or_null
from shelflens.functions.columns import named_columns
from shelflens.functions.text import WORD_CHARACTER
from shelflens.operators.joins import (
    salted_join,
    prepare_for_skew_join,
    with_group_aggregates,
)
from shelflens.operators.listing_days import daily_min_prices
from shelflens.operators.market import LISTING_KEY, client_country_catalog
from shelflens.sources.tables import Tables
from shelflens.sources.workspace import materialize

_TITLE_KEY = ["client_id", "channel_id", "words"]
_MATCH_COLUMNS = [*LISTING_KEY, "other_channel_id", "other_sku", "similarity"]


def match_titles(tables: Tables, min_similarity_percent: int = 70) -> DataFrame:
    """Return each product's best match on every other channel, by Jaccard similarity of title tokens.

    Matches must reach ``min_similarity_percent``. Prefix filtering avoids an all-pairs comparison: with tokens
    sorted by ascending frequency, sufficiently similar titles must share a prefix token, so joining on rare tokens
    alone has no false negatives. The join carries only IDs and token counts, and each candidate pair that passes
    the length filter is verified once. Products with identical token sets are deduplicated to their smallest SKU.
    """
    token_expr = f"explode(regexp_extract_all(lower(sku_title), r'{WORD_CHARACTER}+', 0)) AS word"
    tokens = (
        client_country_catalog(tables)
        .dropna(subset=LISTING_KEY)
        .selectExpr(*LISTING_KEY, token_expr)
        .distinct()
    )
    sorted_tokens_agg = named_columns(
        words="sort_array(collect_list(struct(holders, word))).word"
    )
    tokens = with_group_aggregates(tokens, ["client_id", "word"], holders="count(*)")
    products = materialize(tokens.groupBy(*LISTING_KEY).agg(*sorted_tokens_agg))
    prefix_expr = f"explode(slice(words, 1, size(words) * {100 - min_similarity_percent} DIV 100 + 1)) AS word"
    titles = materialize(
        products.groupBy(*_TITLE_KEY).agg(
            *named_columns(sku="min(sku)", size="size(words)")
        )
    )
    prefixes = titles.selectExpr(*LISTING_KEY, "size", prefix_expr)
    length_filter = f"100 * least(size, other_size) >= {min_similarity_percent} * greatest(size, other_size)"
    forward_columns = "channel_id, words, other_channel_id, other_sku"
    reverse_columns = "other_channel_id, other_words, channel_id, sku"
    best_matches = (
        salted_join(prefixes, _with_other_prefix(prefixes), ["client_id", "word"])
        .filter(f"channel_id < other_channel_id AND {length_filter}")
        .select(*LISTING_KEY, "other_channel_id", "other_sku")
        .distinct()
        .join(titles, LISTING_KEY)
        .join(
            _with_other_prefix(titles), ["client_id", "other_channel_id", "other_sku"]
        )
        .select(
            "*",
            *named_columns(
                shared="size(array_intersect(words, other_words))",
                sizes="size + other_size",
            ),
        )
        .filter(
            f"{100 + min_similarity_percent} * shared >= {min_similarity_percent} * sizes"
        )
        .selectExpr(
            "client_id",
            "-shared / (sizes - shared) AS distance",
            f"stack(2, {forward_columns}, {reverse_columns}) AS ({forward_columns})",
        )
        .groupBy(*_TITLE_KEY, "other_channel_id")
        .agg(*named_columns(best="min(struct(distance, other_sku))"))
    )
    matched = products.join(prepare_for_skew_join(best_matches), _TITLE_KEY)
    return matched.selectExpr(
        *LISTING_KEY,
        "other_channel_id",
        "best.other_sku",
        "-best.distance AS similarity",
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("channel_id", "sku", "words", "size", "price")
        }
    )


def find_cross_channel_matches(tables: Tables) -> DataFrame:
    """Extend ``match_titles`` with the number of days both products have a price and the match's price index in percent."""
    matches = materialize(match_titles(tables))
    prices = daily_min_prices(tables.observations)
    price_pairs = (
        matches.join(prices, LISTING_KEY)
        .join(
            _with_other_prefix(prices),
            ["client_id", "other_channel_id", "other_sku", "crawl_date"],
        )
        .select(*_MATCH_COLUMNS, "price", "other_price")
    )
    metrics = named_columns(
        shared_days="count(price)",
        price_index=percent_or_null("sum(other_price)", "sum(price)"),
    )
    return (
        matches.unionByName(price_pairs, allowMissingColumns=True)
        .groupBy(*_MATCH_COLUMNS)
        .agg(*metrics)
    )


def run_cross_channel_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's matches on the client's other channels, with their price indexes."""
    return find_cross_channel_matches(
        Tables.read(spark, data_dir, "catalog", "clients", "observations")
    )

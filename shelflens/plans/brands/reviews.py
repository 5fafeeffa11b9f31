"""Find review phrases that are more frequent for a brand than for its market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent
from shelflens.functions.columns import named_columns
from shelflens.functions.text import WORD_CHARACTER
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.market import LISTING_KEY, MARKET_KEY, market_listings
from shelflens.operators.ranking import top_n_rows
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize

_BRAND_KEY = [*MARKET_KEY, "brand"]
# A lookahead at the start of each word captures overlapping trigrams.
_TRIGRAM_PATTERN = f"(?=({WORD_CHARACTER}++ ++{WORD_CHARACTER}++ ++{WORD_CHARACTER}++)?){WORD_CHARACTER}++"
_TRIGRAMS_EXPR = f"transform(regexp_extract_all(lower(review), r'{_TRIGRAM_PATTERN}', 1), one -> regexp_replace(one, ' +', ' '))"


def extract_review_phrases(
    tables: Tables, min_mentions: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the trigrams whose share of a brand's reviews most exceeds their share of the market's reviews.

    Reviews are deduplicated per product across crawls, and each phrase counts once per review. The words of a
    phrase must be separated by spaces only.
    """
    raw_reviews = tables.observations.filter(
        "crawl_date IS NOT NULL AND review IS NOT NULL"
    ).select(*LISTING_KEY, "review")
    reviews = raw_reviews.distinct().join(
        prepare_for_skew_join(market_listings(tables).filter("brand IS NOT NULL")),
        LISTING_KEY,
    )
    # Add an empty sentinel phrase to every review so that the same aggregation also counts the reviews.
    mentions = reviews.selectExpr(
        *_BRAND_KEY, f"explode(array_union({_TRIGRAMS_EXPR}, array(''))) AS phrase"
    )
    brand_counts = materialize(
        mentions.groupBy(*_BRAND_KEY, "phrase").agg(*named_columns(mentions="count(*)"))
    )
    market_counts = brand_counts.groupBy(*MARKET_KEY, "phrase").agg(
        *named_columns(market_mentions="sum(mentions)")
    )
    share_columns = named_columns(
        brand_percent=percent("mentions", "reviews"),
        market_percent=percent("market_mentions", "in_market"),
    )
    phrases = (
        brand_counts.filter(f"phrase <> '' AND mentions >= {min_mentions}")
        .join(prepare_for_skew_join(market_counts), [*MARKET_KEY, "phrase"])
        .join(
            brand_counts.filter("phrase = ''").selectExpr(
                *_BRAND_KEY, "mentions AS reviews"
            ),
            _BRAND_KEY,
        )
        .join(
            market_counts.filter("phrase = ''").selectExpr(
                *MARKET_KEY, "market_mentions AS in_market"
            ),
            MARKET_KEY,
        )
        .select(*_BRAND_KEY, "phrase", "mentions", *share_columns)
        .filter("brand_percent > market_percent")
    )
    ranked = top_n_rows(
        phrases, _BRAND_KEY, "brand_percent - market_percent DESC, phrase", top_n
    )
    return ranked.selectExpr(
        *_BRAND_KEY,
        "phrase",
        "place AS phrase_rank",
        "mentions",
        "brand_percent",
        "market_percent",
    )


def run_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's five most distinctive review phrases relative to its market."""
    return extract_review_phrases(Tables.read(spark, data_dir, *MARKET_TABLES))

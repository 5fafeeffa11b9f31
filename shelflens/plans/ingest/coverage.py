"""Measure crawl completeness and how much of the crawled data reaches the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    LISTING_DATE_WINDOW,
    listing_days,
)
from shelflens.operators.market import (
    LISTING_KEY,
    normalized_brand_mapping,
    client_country_catalog,
)
from shelflens.sources.tables import MARKET_TABLES, Tables, read_table

_COVERAGE_STATUS_EXPR = """
    CASE WHEN catalog_rows IS NULL THEN 'no_catalog'
         WHEN mapping_rows IS NULL THEN 'no_mapping'
         WHEN catalog_rows = 1 AND mapping_rows = 1 THEN 'once'
         ELSE 'multiplied' END"""


def compute_market_coverage(tables: Tables) -> DataFrame:
    """Compare observed and reported units per client, channel and join status (unmatched, matched once or fanned out)."""
    listing_totals = (
        tables.observations.filter(HAS_LISTING_DAY_KEY)
        .groupBy(*LISTING_KEY)
        .agg(*named_columns(crawls="count(*)", units=total("upd")))
    )
    catalog_by_listing = (
        client_country_catalog(tables)
        .filter("category IS NOT NULL")
        .groupBy(*LISTING_KEY)
    )
    mapping_by_listing = normalized_brand_mapping(tables.brands).groupBy(*LISTING_KEY)
    metrics = named_columns(
        listings="count(*)",
        observations="sum(crawls)",
        observed_units="sum(units)",
        counted_units=total("units * catalog_rows * mapping_rows"),
    )
    return (
        listing_totals.join(
            catalog_by_listing.agg(*named_columns(catalog_rows="count(*)")),
            LISTING_KEY,
            "left",
        )
        .join(
            mapping_by_listing.agg(*named_columns(mapping_rows="count(*)")),
            LISTING_KEY,
            "left",
        )
        .groupBy(
            "client_id", "channel_id", *named_columns(status=_COVERAGE_STATUS_EXPR)
        )
        .agg(*metrics)
    )


def compute_crawl_coverage(
    observations: DataFrame, late_after_days: int = 2
) -> DataFrame:
    """Return each listing's crawl date range, with counts of missing days, duplicate crawls and late-arriving days."""
    daily_crawls = listing_days(
        observations, crawls="count(*)", first_load="CAST(min(loaded_at) AS DATE)"
    )
    gaps = daily_crawls.selectExpr(
        "*",
        f"datediff(crawl_date, lag(crawl_date) OVER ({LISTING_DATE_WINDOW})) - 1L AS gap",
    )
    return gaps.groupBy(*LISTING_KEY).agg(
        *named_columns(
            first_date="min(crawl_date)",
            last_date="max(crawl_date)",
            days_seen="count(*)",
            days_missing=total("gap"),
            longest_gap="coalesce(max(gap), 0)",
            extra_rows="sum(crawls - 1)",
            late_days=f"count_if(datediff(first_load, crawl_date) >= {late_after_days})",
        )
    )


def run_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units that the catalog and brand joins drop or count more than once."""
    return compute_market_coverage(Tables.read(spark, data_dir, *MARKET_TABLES))


def run_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and timeliness of each listing's observations."""
    return compute_crawl_coverage(read_table(spark, data_dir, "observations"))

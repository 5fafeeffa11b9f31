"""Detect buy box takeovers by unauthorized sellers and measure their price impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg, percent_or_null
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import (
    PRECEDING_DAYS_WINDOW,
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    listing_days,
)
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.sellers import (
    authorized_sellers,
    with_authorization,
    with_seller,
)
from shelflens.sources.tables import Tables


def detect_buybox_takeovers(tables: Tables) -> DataFrame:
    """Return each run of days on which only unauthorized sellers won a buy box previously held by authorized ones.

    The report only counts lost buy boxes; this adds the start and end date of each loss and how far the
    last authorized price was undercut. Days without a recorded winner are ignored.
    """
    wins = with_seller(
        tables.observations.filter(f"{HAS_LISTING_DAY_KEY} AND buybox IS NOT NULL")
    )
    daily_buybox = listing_days(
        with_authorization(wins, authorized_sellers(tables.sellers)),
        is_held="bool_or(is_authorized)",
        price=filtered_agg("min(price)", "price > 0"),
        held_price=filtered_agg("min(price)", "price > 0 AND is_authorized"),
    )
    window_columns = named_columns(
        days_held=f"count_if(is_held) OVER ({PRECEDING_DAYS_WINDOW})",
        last_held_price=f"last(held_price, true) OVER ({PRECEDING_DAYS_WINDOW})",
    )
    metrics = named_columns(
        start_date=filtered_agg("min(crawl_date)", "NOT is_held"),
        end_date=filtered_agg("max(crawl_date)", "NOT is_held"),
        lost_days="count_if(NOT is_held)",
        regained_date=filtered_agg("min(crawl_date)", "is_held"),
        price_before="max(last_held_price)",
        lowest_price=filtered_agg("min(price)", "NOT is_held"),
    )
    return (
        daily_buybox.select(*LISTING_DAY_KEY, "is_held", "price", *window_columns)
        .groupBy(*LISTING_KEY, "days_held")
        .agg(*metrics)
        .filter("days_held > 0 AND lost_days > 0")
        .select(
            "*",
            *named_columns(
                undercut_percent=percent_or_null(
                    "price_before - lowest_price", "price_before"
                )
            ),
        )
        .drop("days_held")
    )


def run_buybox_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every buy box loss to unauthorized sellers, with its duration and price undercut."""
    return detect_buybox_takeovers(
        Tables.read(spark, data_dir, "observations", "sellers")
    )

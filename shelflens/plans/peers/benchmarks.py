"""Monthly benchmarks of each listed product against its direct peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg, percent, total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    daily_min_prices,
)
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.peer_lists import (
    CRAWL_MONTH_EXPRS,
    MONTH_KEY,
    CLIENT_CHANNEL_KEY,
    entries_with_valid_month,
    peer_links_with_self,
)
from shelflens.sources.tables import PEER_TABLES, Tables


def compute_monthly_peer_visibility(tables: Tables) -> DataFrame:
    """Compute each product's monthly impressions as a percentage of the maximum across itself and its peers.

    Unlike in the report, paid impressions are measured against the paid maximum.
    """
    impressions = (
        tables.observations.filter(HAS_LISTING_DAY_KEY)
        .selectExpr("*", *CRAWL_MONTH_EXPRS, "sku AS peer")
        .groupBy(*CLIENT_CHANNEL_KEY, *MONTH_KEY, "peer")
        .agg(
            *named_columns(
                organic=total("organic_impressions"), paid=total("paid_impressions")
            )
        )
    )
    own_organic = total("organic", "peer = sku")
    own_paid = total("paid", "peer = sku")
    metrics = named_columns(
        peers="count_if(peer <> sku)",
        org_impr=own_organic,
        paid_impr=own_paid,
        org_index=percent(own_organic, "max(coalesce(organic, 0))"),
        paid_index=percent(own_paid, "max(coalesce(paid, 0))"),
    )
    peer_impressions = peer_links_with_self(tables).join(
        prepare_for_skew_join(impressions),
        [*CLIENT_CHANNEL_KEY, *MONTH_KEY, "peer"],
        "left",
    )
    return peer_impressions.groupBy(*CLIENT_CHANNEL_KEY, *MONTH_KEY, "sku").agg(
        *metrics
    )


def compute_peer_price_index(tables: Tables) -> DataFrame:
    """Compute each product's daily price as a percentage of the exact median price of its peers.

    Spark's ``percentile`` merges per-value counts across tasks, so long peer lists are never collected
    into one task. It uses doubles, so prices are converted to integer cents to stay exact.
    """
    prices = daily_min_prices(tables.observations).selectExpr(
        *CLIENT_CHANNEL_KEY, *CRAWL_MONTH_EXPRS, "sku AS peer", "crawl_date", "price"
    )
    median_cents = filtered_agg(
        "percentile(CAST(price * 100 AS BIGINT), 0.5)", "peer <> sku"
    )
    metrics = named_columns(
        price=filtered_agg("max(price)", "peer = sku"),
        priced_peers="count_if(peer <> sku)",
        peer_median=f"CAST(CAST({median_cents} AS DECIMAL(20, 1)) * 0.01 AS DECIMAL(19, 3))",
    )
    return (
        peer_links_with_self(tables)
        .join(prices, [*CLIENT_CHANNEL_KEY, *MONTH_KEY, "peer"])
        .groupBy(*LISTING_DAY_KEY)
        .agg(*metrics)
        .filter("price IS NOT NULL AND priced_peers > 0")
        .selectExpr("*", f"{percent('price', 'peer_median')} AS price_index")
    )


def detect_peer_list_changes(tables: Tables) -> DataFrame:
    """Return the peers added to or dropped from each product's list since the previous month.

    Each entry is used in two comparisons: as the current snapshot in its own month, and as the
    previous snapshot in the next. A missing list means no snapshot, not that all peers were dropped.
    """
    month_index = "year * 12L + month - 1"
    stacked_entries = entries_with_valid_month(tables).selectExpr(
        *LISTING_KEY,
        "peer",
        f"stack(2, {month_index}, true, {month_index} + 1, false) AS (comparison, is_later)",
    )
    presence_flags = named_columns(
        in_later="bool_or(is_later)", in_earlier="bool_or(NOT is_later)"
    )
    comparable_months = (
        stacked_entries.groupBy(*LISTING_KEY, "comparison")
        .agg(*presence_flags)
        .filter("in_later AND in_earlier")
    )
    return (
        stacked_entries.filter("peer <> sku")
        .groupBy(*LISTING_KEY, "comparison", "peer")
        .agg(*presence_flags)
        .filter("in_later <> in_earlier")
        .join(
            prepare_for_skew_join(comparable_months),
            [*LISTING_KEY, "comparison"],
            "left_semi",
        )
        .selectExpr(
            *CLIENT_CHANNEL_KEY,
            "sku AS asin",
            "CAST(floor(comparison / 12) AS INT) AS year",
            "CAST(pmod(comparison, 12) + 1 AS INT) AS month",
            "peer AS prod_target",
            "IF(in_later, 'added', 'dropped') AS change_kind",
        )
    )


def run_monthly_peer_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed product's monthly visibility relative to its peers."""
    return compute_monthly_peer_visibility(
        Tables.read(spark, data_dir, "observations", *PEER_TABLES)
    )


def run_peer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily price with the median price of its peers."""
    return compute_peer_price_index(
        Tables.read(spark, data_dir, "observations", *PEER_TABLES)
    )


def run_peer_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-over-month additions to and removals from each product's peer list."""
    return detect_peer_list_changes(Tables.read(spark, data_dir, *PEER_TABLES))

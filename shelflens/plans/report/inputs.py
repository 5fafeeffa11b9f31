"""Report inputs exposed as standalone tables, for tracing a metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.operators.market import (
    MARKET_KEY,
    branded_catalog,
    filter_to_client_country,
)
from shelflens.operators.sellers import (
    authorized_sellers,
    with_authorization,
    with_seller,
)
from shelflens.plans.report.batch import ReportBatch
from shelflens.plans.report.extent import RequestBounds
from shelflens.sources.schemas import SCORES
from shelflens.sources.tables import CATALOG_TABLES, PEER_TABLES, Tables, read_table


def build_market_facts(batch: ReportBatch) -> DataFrame:
    """Return all market rows for each request. Null counts and amounts become 0; scores stay null."""
    return _join_requests_to_observations(batch).selectExpr(
        "request_id",
        "sku_title",
        "stored_category AS category",
        "sub_category",
        "brand",
        "sku",
        "channel_id",
        "crawl_date",
        *SCORES,
        "coalesce(organic_impressions, 0) AS organic_impressions",
        "coalesce(paid_impressions, 0) AS paid_impressions",
        "coalesce(overall_impressions, 0) AS overall_impressions",
        "coalesce(upd, 0) AS unit_per_day",
        "coalesce(price, 0) AS price",
        "coalesce(revenue, 0) AS revenue",
        "availability",
        "bsr_2",
        "rating",
        "coalesce(rating_count, 0) AS rating_count",
        "buybox",
        "review",
    )


def classify_sellers(batch: ReportBatch) -> DataFrame:
    """Label each market row that has a buy-box winner as 'a' (authorized) or 'u' (unauthorized)."""
    buybox_wins = with_seller(
        _join_requests_to_observations(batch).filter("buybox IS NOT NULL")
    )
    return with_authorization(
        buybox_wins, authorized_sellers(batch.tables.sellers)
    ).selectExpr(
        "request_id", "sku", "crawl_date", "IF(is_authorized, 'a', 'u') AS bb_type"
    )


def _join_requests_to_observations(batch: ReportBatch) -> DataFrame:
    """Join requests to the catalog and then to observations, so observations are shuffled only once, by listing."""
    catalog = (
        branded_catalog(batch.tables)
        .withColumnRenamed("category", "stored_category")
        .selectExpr("*", "lower(stored_category) AS category")
    )
    return batch.observe(catalog.join(batch.arguments.drop("brand"), MARKET_KEY))


def get_competitor_set(tables: Tables) -> DataFrame:
    """Return each request's peer-list rows for the month of its ``period_start``."""
    tables = RequestBounds(tables.requests, "period_start").narrow(tables)
    requests = tables.requests.selectExpr(
        "request_id",
        "client_id",
        "channel_id",
        "year(period_start) AS year",
        "month(period_start) AS month",
    )
    return (
        filter_to_client_country(tables.peers, tables.clients)
        .join(requests, ["client_id", "channel_id", "year", "month"])
        .select("request_id", "client_id", "channel_id", "asin", "prod_target", "type")
    )


def run_branded_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's catalog for its own country, with cleaned brands."""
    catalog = branded_catalog(Tables.read(spark, data_dir, *CATALOG_TABLES))
    return catalog.withColumnRenamed("sku", "channel_sku_id")


def run_market_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's observations, enriched with title, sub-category and brand."""
    return build_market_facts(ReportBatch.read(spark, data_dir))


def run_competitor_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly peer list used by each report."""
    return get_competitor_set(Tables.read(spark, data_dir, "requests", *PEER_TABLES))


def run_authorized_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's authorized sellers, parsed from its JSON lists."""
    return authorized_sellers(read_table(spark, data_dir, "sellers"))


def run_seller_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each buy-box win in a report's market as authorized or unauthorized."""
    return classify_sellers(ReportBatch.read(spark, data_dir, "sellers"))

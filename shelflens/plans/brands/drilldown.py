"""Drill-down analyses that run on the same requests as the main report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, monotonically_increasing_id

from shelflens.functions.arithmetic import (
    filtered_agg,
    divide_or_zero,
    percent,
    percent_or_null,
    rounded_divide,
    total,
)
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join, with_group_aggregates
from shelflens.operators.listing_days import listing_days_for_join
from shelflens.operators.market import (
    LISTING_KEY,
    client_country_catalog,
    join_listings,
    weighted_market_sum,
)
from shelflens.operators.ranking import with_dense_ranks
from shelflens.operators.sellers import authorized_sellers, with_seller
from shelflens.plans.report.batch import PERIODS, ReportBatch, build_period_sums
from shelflens.plans.report.options import ReportOptions
from shelflens.plans.report.subcategory import (
    aggregate_subcategory_sales,
    compute_subcategory_units,
)
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize


def cross_channel_share(tables: Tables) -> DataFrame:
    """Compute the brand's current unit share across all of the client's channels, regardless of the requested channel.

    ``grain`` identifies each row's grouping set, which distinguishes a null sub-category from a subtotal.
    """
    markets = (
        client_country_catalog(tables)
        .selectExpr("client_id", "lower(category) AS category", "channel_id")
        .distinct()
    )
    channel_requests = materialize(
        tables.requests.drop("channel_id")
        .join(markets, ["client_id", "category"])
        .withColumnRenamed("request_id", "asked_by")
        .withColumn("request_id", monotonically_increasing_id())
    )
    batch = ReportBatch(replace(tables, requests=channel_requests))
    units = (
        compute_subcategory_units(batch, aggregate_subcategory_sales(batch))
        .filter("all_curr IS NOT NULL")
        .join(
            channel_requests.select("request_id", "asked_by", "channel_id"),
            "request_id",
        )
        .selectExpr(
            "asked_by AS request_id",
            "channel_id",
            "sub_category",
            "own_curr",
            "all_curr",
        )
    )
    grains = [["channel_id", "sub_category"], ["channel_id"], ["sub_category"], []]
    metrics = named_columns(
        grain="array('both', 'channel', 'sub_category', 'total')[grouping_id()]",
        market_units="sum(all_curr)",
        own_units="sum(own_curr)",
        unit_share=percent("sum(own_curr)", "sum(all_curr)"),
    )
    return (
        units.groupingSets(
            [["request_id", *grain] for grain in grains],
            "request_id",
            "channel_id",
            "sub_category",
        )
        .agg(*metrics)
        .select(
            "request_id",
            "grain",
            "channel_id",
            "sub_category",
            "market_units",
            "own_units",
            "unit_share",
        )
    )


def equal_period_growth(tables: Tables) -> DataFrame:
    """Compute each brand's unit growth against a previous period of equal length.

    The main report always compares against a seven-day period, which inflates growth for monthly requests.
    """
    batch = ReportBatch(tables, ReportOptions(equal_periods=True))
    units = batch.sales(["brand"], ["curr_upd", "prev_upd"]).fillna(0)
    growth_expr = percent_or_null("curr_upd - prev_upd", "prev_upd")
    return batch.per_request(
        units,
        "brand",
        "curr_upd AS current_upd",
        "prev_upd",
        f"{growth_expr} AS brand_change",
    )


def decompose_share_change(batch: ReportBatch) -> DataFrame:
    """Decompose the change in the brand's unit share into mix and rate effects per sub-category, in percentage points.

    ``mix_effect`` comes from the change in the sub-category's share of the market, and
    ``rate_effect`` from the change in the brand's share of the sub-category.
    """
    ratio_exprs = {}
    for period in PERIODS:
        ratio_exprs[f"{period}_weight"] = divide_or_zero(
            f"all_{period}", f"market_{period}"
        )
        ratio_exprs[f"{period}_share"] = divide_or_zero(
            f"own_{period}", f"all_{period}"
        )
    units = compute_subcategory_units(batch, aggregate_subcategory_sales(batch)).filter(
        "all_curr IS NOT NULL OR all_prev IS NOT NULL"
    )
    return (
        with_group_aggregates(
            materialize(units),
            ["request_id"],
            market_curr="sum(all_curr)",
            market_prev="sum(all_prev)",
        )
        .select("request_id", "sub_category", *named_columns(**ratio_exprs))
        .selectExpr(
            "request_id",
            "sub_category",
            # Adding zero normalizes -0.0 to 0.0.
            "100 * (curr_weight - prev_weight) * prev_share + 0 AS mix_effect",
            "100 * curr_weight * (curr_share - prev_share) + 0 AS rate_effect",
        )
    )


def compute_revenue_bridge(batch: ReportBatch) -> DataFrame:
    """Decompose the brand's period-over-period revenue change into four effects that reconcile to the cent.

    For products sold in both periods, ``volume_effect`` is the change in units valued at the previous
    price. Products sold in only one period contribute to ``started_effect`` or ``stopped_effect``. The
    residual is ``price_effect``.
    """
    period_sums = build_period_sums(
        ["curr_upd", "prev_upd", "curr_revenue", "prev_revenue"]
    )
    spans = batch.in_own_scopes(
        batch.own_spans(
            {measure: weighted_market_sum(measure) for measure in ("upd", "revenue")}
        )
    )
    products = (
        spans.groupBy("scope", "brand", "sku")
        .agg(*named_columns(**period_sums))
        .dropna(how="all", subset=list(period_sums))
        .fillna(0)
    )
    revenue_change = "curr_revenue - prev_revenue"
    volume_effect = total(
        rounded_divide("(curr_upd - prev_upd) * prev_revenue", "prev_upd"),
        "prev_upd > 0 AND curr_upd > 0",
    )
    components = {
        "prev_revenue": total("prev_revenue"),
        "volume_effect": volume_effect,
        "price_effect": f"{total(revenue_change, '(prev_upd > 0) = (curr_upd > 0)')} - {volume_effect}",
        "started_effect": total(revenue_change, "prev_upd <= 0 AND curr_upd > 0"),
        "stopped_effect": total(revenue_change, "prev_upd > 0 AND curr_upd <= 0"),
        "curr_revenue": total("curr_revenue"),
    }
    bridges = products.groupBy("scope", "brand").agg(*named_columns(**components))
    return batch.per_own_request(
        bridges,
        *(f"CAST({column} AS DECIMAL(28, 2)) AS {column}" for column in components),
    )


def rank_unauthorized_sellers(batch: ReportBatch) -> DataFrame:
    """Rank by revenue all unauthorized sellers that won the brand's buy boxes in the current period."""
    metrics = named_columns(
        wins="sum(copies)",
        skus="count(DISTINCT sku)",
        revenue=f"CAST({weighted_market_sum('revenue')} AS DECIMAL(28, 2))",
    )
    unauthorized = materialize(
        with_seller(
            batch.observe_current(batch.own_listings()).filter("buybox IS NOT NULL")
        )
        .groupBy("scope", "brand", "client_id", "seller")
        .agg(*metrics)
        .join(
            prepare_for_skew_join(authorized_sellers(batch.tables.sellers)),
            ["client_id", "seller"],
            "left_anti",
        )
    )
    ranked = with_dense_ranks(
        unauthorized, ["scope", "brand"], {"seller_rank": [desc("revenue")]}
    )
    return batch.per_own_request(
        ranked, "seller", "wins", "skus", "revenue", "seller_rank"
    )


def compute_review_growth_asof(batch: ReportBatch) -> DataFrame:
    """Compute new ratings for the brand's products from the latest rating counts as of the end of each period.

    The main report reads the counts on those exact dates, so a single missed crawl leaves its value blank.
    """

    def latest_rating_count(condition: str) -> str:
        return filtered_agg(
            "max(struct(crawl_date, rating_count))",
            f"rating_count IS NOT NULL AND {condition}",
        )

    rating_aggs = named_columns(
        in_market=f"bool_or({batch.in_window})",
        latest=latest_rating_count("crawl_date <= as_of"),
        prev=latest_rating_count("crawl_date < period_start"),
    )
    daily_ratings = listing_days_for_join(
        batch.tables.observations, rating_count="max(rating_count)"
    )
    products = (
        join_listings(daily_ratings, batch.own_listings())
        .groupBy("scope", "brand", "sku")
        .agg(*rating_aggs)
    )
    return batch.per_own_request(
        products.filter("in_market"),
        "sku",
        "latest.crawl_date AS latest_date",
        "prev.crawl_date AS prev_date",
        "latest.rating_count AS latest_review",
        "prev.rating_count AS prev_review",
        "latest.rating_count - prev.rating_count AS new_ratings",
    )


def run_cross_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand's unit share across channels: by channel, by sub-category, by both and in total."""
    return cross_channel_share(Tables.read(spark, data_dir, "requests", *MARKET_TABLES))


def run_equal_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's growth against a previous period of equal length."""
    return equal_period_growth(Tables.read(spark, data_dir, "requests", *MARKET_TABLES))


def run_share_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the brand's share change into sub-category mix and rate effects."""
    return decompose_share_change(ReportBatch.read(spark, data_dir))


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the brand's revenue change to volume, price, and products that started or stopped selling."""
    return compute_revenue_bridge(ReportBatch.read(spark, data_dir))


def run_unauthorized_seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unauthorized sellers of the brand's products by revenue."""
    return rank_unauthorized_sellers(ReportBatch.read(spark, data_dir, "sellers"))


def run_review_growth_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new ratings for each of the brand's products, using as-of counts to handle missed crawls."""
    return compute_review_growth_asof(ReportBatch.read(spark, data_dir))

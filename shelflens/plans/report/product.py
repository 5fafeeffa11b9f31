"""Report section 3: the brand's best-selling products.

Intermediate results are keyed by ``scope`` and ``brand``, and are joined to requests only in the last step.
``spans`` is the output of ``ProductBatch.product_spans`` with the partial aggregates that each function needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr

from shelflens.functions.arithmetic import filtered_agg, percent, rounded_divide, total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join, with_group_aggregates
from shelflens.operators.listing_days import IS_OUT_OF_STOCK
from shelflens.operators.market import (
    MARKET_KEY,
    filter_to_client_country,
    weighted_market_sum,
)
from shelflens.operators.nesting import ArraySpec
from shelflens.operators.ranking import with_dense_ranks, top_n_rows
from shelflens.operators.sellers import authorized_sellers, with_authorization
from shelflens.plans.report.batch import (
    PERIODS,
    SCOPE_ARGUMENTS,
    ProductBatch,
    ReportBatch,
)
from shelflens.plans.report.quality import IMPRESSION_PARTIAL_AGGS, IMPRESSION_SUMS
from shelflens.sources.workspace import materialize

_PRODUCT_KEY = ["scope", "brand", "sku"]
_OWN_ROW_TYPE = "S"  # marks a product's own row in its peer list

# Only days with a marketplace rank (bsr_2) count towards a product's computed sales rank.
RANK_PARTIAL_AGGS = {
    "ranked_upd": filtered_agg("sum(coalesce(upd, 0))", "bsr_2 IS NOT NULL")
}
# Partial aggregates for the four metric groups below.
METRIC_PARTIAL_AGGS = {
    "observed": "count(*)",
    "stars": "sum(rating)",
    "ratings": "count(rating)",
    "prices": "sum(price)",
    "sold_out": f"count_if({IS_OUT_OF_STOCK})",
    "stock_known": "count(availability)",
    "reviews": filtered_agg("max(coalesce(rating_count, 0))", "ends_span"),
}

# Means, rates and maxima don't change when all of a SKU's rows are duplicated, so these aren't weighted by ``copies``.
# Prices are means that treat a null price as 0; the rating is averaged over the whole lookback window.
PRICE_AND_RATING_AGGS = {
    "rating": f"coalesce({rounded_divide('sum(stars)', 'sum(ratings)', places=1)}, 0)",
    "curr_lates_price": f"coalesce({rounded_divide(total('prices', 'is_curr'), total('observed', 'is_curr'))}, 0)",
    "prev_lates_price": rounded_divide(
        f"nullif({total('prices', 'is_prev')}, 0)", total("observed", "is_prev")
    ),
}
OUT_OF_STOCK_AGGS = {
    f"{period}_oos": percent(
        total("sold_out", f"is_{period}"), total("stock_known", f"is_{period}")
    )
    for period in PERIODS
}
REVIEW_AGGS = {
    "latest_review": filtered_agg("max(reviews)", "crawl_date = as_of"),
    "prev_review": filtered_agg(
        "max(reviews)", "crawl_date = date_sub(period_start, 1)"
    ),
}
# Each observation is weighted by its number of market rows (``copies``) and its SKU's top-N row count (``places``).
BUYBOX_AGGS = {
    f"bb_{period}_{kind}": total(
        "observed * copies * places", f"is_{period} AND {condition}"
    )
    for kind, condition in (
        ("authorized", "is_authorized"),
        ("tot", "seller IS NOT NULL"),
    )
    for period in PERIODS
}

_IDENTITY_FIELDS = ["sku_title", "sku", "curr_bsr", "prev_bsr", "sku_url"]
MARKET_PARTIAL_AGGS = (
    RANK_PARTIAL_AGGS | IMPRESSION_PARTIAL_AGGS
)  # the only aggregates needed for other brands' products
SCORECARD_PARTIAL_AGGS = MARKET_PARTIAL_AGGS | METRIC_PARTIAL_AGGS
SCORECARD_FIELDS = [
    *_IDENTITY_FIELDS,
    *PRICE_AND_RATING_AGGS,
    *OUT_OF_STOCK_AGGS,
    *REVIEW_AGGS,
    *IMPRESSION_SUMS,
    *BUYBOX_AGGS,
]


def compute_sales_ranks(batch: ProductBatch, spans: DataFrame) -> DataFrame:
    """Rank each scope's products across all brands by units sold, as ``curr_bsr`` and ``prev_bsr``."""
    identity_columns = ["sku", "title_order", "brand"]
    unit_sums = named_columns(
        **{
            f"{period}_upd": weighted_market_sum("ranked_upd", f"is_{period}")
            for period in PERIODS
        }
    )
    products = (
        batch.in_scopes(spans.filter("ranked_upd IS NOT NULL"))
        .groupBy("scope", *identity_columns)
        .agg(*unit_sums)
    )
    tiebreakers = [asc_nulls_last(column) for column in identity_columns]
    orderings = {
        f"{period}_bsr": [desc(f"{period}_upd"), *tiebreakers] for period in PERIODS
    }
    return with_dense_ranks(
        products, ["scope"], orderings, largest_group=batch.most_products
    )


def top_products(batch: ProductBatch, spans: DataFrame) -> DataFrame:
    """Return each requested brand's top-ranked products, with their ``sku_url`` and scope arguments.

    The top-N limit is applied after the join to domains, so a product takes one slot per matching domain row.
    """
    countries = batch.tables.clients.selectExpr(
        "id AS client_id", "lower(country) AS country"
    )
    url_prefixes = batch.tables.domains.selectExpr(
        "channel_id", "lower(country_code) AS country", "url_format"
    )
    brand_domains = (
        batch.subjects.join(countries, "client_id")
        .join(url_prefixes, ["channel_id", "country"], "left")
        .drop("country")
    )
    ranked_with_urls = (
        compute_sales_ranks(batch, spans)
        .join(brand_domains, ["scope", "brand"])
        .withColumn("sku_url", expr("concat(coalesce(url_format, ''), sku, '/')"))
    )
    top_df = top_n_rows(
        ranked_with_urls,
        ["scope", "brand"],
        "curr_bsr, sku_url",
        batch.options.products,
    )
    return batch.with_titles(top_df).select(
        "scope", "brand", *SCOPE_ARGUMENTS, *_IDENTITY_FIELDS
    )


def _count_ranks_per_sku(top_df: DataFrame) -> DataFrame:
    """Return one row per top SKU, with its number of top-N rows as ``places``."""
    return top_df.groupBy(*_PRODUCT_KEY, *SCOPE_ARGUMENTS).agg(
        *named_columns(places="count(*)")
    )


def compute_peer_impressions(
    batch: ProductBatch, top_df: DataFrame, spans: DataFrame
) -> DataFrame:
    """Sum impressions for each top product's listed peers (``comp_sku``), by entry ``type``.

    Uses the peer list for the month in which the current period starts. Peers outside the market are
    dropped. Duplicate peer entries and duplicate top-N rows multiply the sums.
    """
    peer_list_key = ["client_id", "channel_id", "year", "month", "asin"]
    top_skus = _count_ranks_per_sku(top_df).select(
        "*",
        *named_columns(
            year="year(period_start)", month="month(period_start)", asin="sku"
        ),
    )
    peer_entries = (
        filter_to_client_country(
            batch.tables.peers.join(top_skus, peer_list_key), batch.tables.clients
        )
        .groupBy(
            *_PRODUCT_KEY,
            *SCOPE_ARGUMENTS,
            *named_columns(comp_sku="prod_target"),
            "type",
        )
        .agg(*named_columns(repeats="sum(places)"))
    )
    peer_spans = spans.select(
        *MARKET_KEY,
        *named_columns(comp_sku="sku"),
        "crawl_date",
        "copies",
        *IMPRESSION_PARTIAL_AGGS,
    )
    rows = batch.in_periods(peer_entries.join(peer_spans, [*MARKET_KEY, "comp_sku"]))
    weighted_sums = named_columns(
        **{name: f"{sum_expr} * repeats" for name, sum_expr in IMPRESSION_SUMS.items()}
    )
    return (
        rows.groupBy(*_PRODUCT_KEY, "comp_sku", "type", "repeats")
        .agg(*weighted_sums)
        .drop("repeats")
    )


def compute_visibility_index(
    batch: ProductBatch, peer_impressions: DataFrame
) -> DataFrame:
    """Express each product's own rows from ``compute_peer_impressions`` as percentages of its peer list's maximum."""
    paid_base = "org" if batch.options.paid_index_base == "organic" else "paid"
    index_exprs = {
        f"{period}_{kind}_impr": percent(
            f"{period}_{kind}_impr", f"max_{period}_{base}_impr"
        )
        for kind, base in (("org", "org"), ("paid", paid_base))
        for period in PERIODS
    }
    max_aggs = {f"max_{name}": f"max({name})" for name in IMPRESSION_SUMS}
    return (
        with_group_aggregates(materialize(peer_impressions), _PRODUCT_KEY, **max_aggs)
        .filter(f"type = '{_OWN_ROW_TYPE}'")
        .select(*_PRODUCT_KEY, "comp_sku", *max_aggs, *named_columns(**index_exprs))
    )


def compute_top_product_metrics(
    batch: ProductBatch, top_df: DataFrame, spans: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``metrics`` for the top products from per-seller ``spans``, matching SKUs regardless of brand or title."""
    rows = batch.in_periods(
        _count_ranks_per_sku(top_df).join(spans.drop("brand"), [*MARKET_KEY, "sku"])
    )
    return (
        with_authorization(rows, authorized_sellers(batch.tables.sellers))
        .groupBy(*_PRODUCT_KEY)
        .agg(*named_columns(**metrics))
    )


def compute_market_product_metrics(
    batch: ReportBatch, metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``metrics`` for every product in each request's market. The metrics must not depend on ``copies``."""
    rows = batch.in_scopes(batch.sku_spans(METRIC_PARTIAL_AGGS))
    return batch.per_request(
        rows.groupBy("scope", "sku").agg(*named_columns(**metrics)), "sku", *metrics
    )


def product_scorecard(
    batch: ProductBatch, spans: DataFrame, own_spans: DataFrame | None = None
) -> DataFrame:
    """Compute all metrics for each request's top products, dropping exact duplicate rows.

    If ``own_spans`` (``requested_spans`` with ``METRIC_PARTIAL_AGGS``) is given, ``spans`` needs only ``MARKET_PARTIAL_AGGS``.
    """
    top_df = materialize(top_products(batch, spans))
    own_spans = spans if own_spans is None else own_spans
    metrics_df = compute_top_product_metrics(
        batch,
        top_df,
        own_spans,
        PRICE_AND_RATING_AGGS | OUT_OF_STOCK_AGGS | REVIEW_AGGS | BUYBOX_AGGS,
    )
    visibility = compute_visibility_index(
        batch, compute_peer_impressions(batch, top_df, spans)
    )
    scorecards = top_df.join(metrics_df, _PRODUCT_KEY).join(
        visibility, _PRODUCT_KEY, "left"
    )
    return batch.per_own_request(
        scorecards.select("scope", "brand", *SCORECARD_FIELDS).distinct(),
        *SCORECARD_FIELDS,
    )


def build_product_arrays(
    batch: ProductBatch, spans: DataFrame, own_spans: DataFrame | None = None
) -> dict[str, ArraySpec]:
    """Build the section's ``top_products`` array spec. Rows with the same rank can differ only in URL and visibility."""
    scorecard_spec = ArraySpec(
        product_scorecard(batch, spans, own_spans),
        SCORECARD_FIELDS,
        ["curr_bsr", "sku_url", *IMPRESSION_SUMS],
    )
    return {"top_products": scorecard_spec}


def run_sku_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product in each report's market by units sold, for both periods."""
    batch = ProductBatch.read(spark, data_dir)
    ranks = prepare_for_skew_join(
        compute_sales_ranks(batch, batch.product_spans(RANK_PARTIAL_AGGS))
    )
    ranks = batch.with_titles(ranks.join(batch.arguments.drop("brand"), "scope"))
    return ranks.select(
        "request_id", "sku", "sku_title", "brand", "curr_upd", "curr_bsr", "prev_bsr"
    )


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's five best-selling products, with their market-wide ranks and URLs."""
    batch = ProductBatch.read(spark, data_dir, "domains")
    top_df = top_products(batch, batch.product_spans(RANK_PARTIAL_AGGS))
    return batch.per_own_request(
        top_df, "sku_title", "brand", "sku", "curr_bsr", "prev_bsr", "sku_url"
    )


def run_peer_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the organic and paid impressions of each top product's listed peers, for both periods."""
    batch = ProductBatch.read(spark, data_dir, "domains", "peers")
    spans = batch.product_spans(RANK_PARTIAL_AGGS | IMPRESSION_PARTIAL_AGGS)
    peer_impressions = compute_peer_impressions(
        batch, top_products(batch, spans), spans
    )
    return batch.per_own_request(
        peer_impressions, "sku", "comp_sku", "type", *IMPRESSION_SUMS
    )


def run_visibility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top product's impressions as a percentage of the maximum in its peer list."""
    batch = ProductBatch.read(spark, data_dir, "domains", "peers")
    spans = batch.product_spans(RANK_PARTIAL_AGGS | IMPRESSION_PARTIAL_AGGS)
    visibility = compute_visibility_index(
        batch, compute_peer_impressions(batch, top_products(batch, spans), spans)
    )
    max_columns = ["max_curr_org_impr AS max_org_impr", "max_prev_org_impr"]
    return batch.per_own_request(
        visibility, "sku", "comp_sku", *max_columns, *IMPRESSION_SUMS
    )


def run_buybox_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorized and total buy-box wins for each top product, for both periods."""
    batch = ProductBatch.read(spark, data_dir, "domains", "sellers")
    spans = batch.product_spans(RANK_PARTIAL_AGGS | METRIC_PARTIAL_AGGS, by_seller=True)
    counts = compute_top_product_metrics(
        batch, top_products(batch, spans), spans, BUYBOX_AGGS
    )
    return batch.per_own_request(counts, "sku", *BUYBOX_AGGS)


def run_price_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and per-period mean price of every product in each report's market."""
    return compute_market_product_metrics(
        ReportBatch.read(spark, data_dir), PRICE_AND_RATING_AGGS
    )


def run_out_of_stock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-stock rate of every product in each report's market, for both periods."""
    return compute_market_product_metrics(
        ReportBatch.read(spark, data_dir), OUT_OF_STOCK_AGGS
    )


def run_review_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating count on the last day of each period."""
    return compute_market_product_metrics(
        ReportBatch.read(spark, data_dir), REVIEW_AGGS
    )


def run_product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build section 3 of each report: the top five products with all their metrics."""
    batch = ProductBatch.read(spark, data_dir, "domains", "peers", "sellers")
    return product_scorecard(
        batch, batch.product_spans(SCORECARD_PARTIAL_AGGS, by_seller=True)
    )

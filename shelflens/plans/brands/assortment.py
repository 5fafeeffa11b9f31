"""Find assortment gaps: sub-category price tiers where competitors earn revenue and the requested brand has no products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg, total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join, with_group_aggregates
from shelflens.operators.market import MARKET_KEY, market_listings, weighted_market_sum
from shelflens.operators.ranking import with_dense_ranks
from shelflens.plans.report.batch import ReportBatch
from shelflens.sources.workspace import materialize

_SUB_CATEGORY_KEY = ["scope", "sub_category"]
_TIER_KEY = [*_SUB_CATEGORY_KEY, "price_tier"]


def products_with_median_price(batch: ReportBatch) -> DataFrame:
    """Return the observed SKUs per scope and sub-category, with their ``brands``, current ``revenue`` and median ``price``.

    The median covers positive prices in the report window and is null if there are none. It is computed from the
    cumulative counts of each SKU's distinct prices, which avoids sorting individual observations.
    """
    listing_aggs = named_columns(
        brands="sort_array(collect_set(brand))", copies="sum(copies)"
    )
    listings = (
        market_listings(batch.tables, "sub_category")
        .groupBy(*MARKET_KEY, "sku", "sub_category")
        .agg(*listing_aggs)
    )
    partial_aggs = {"priced": "count_if(price > 0)", "revenue": "sum(revenue)"}
    product_cols = [*_SUB_CATEGORY_KEY, "sku", "brands"]
    product_partition = f"PARTITION BY {', '.join(_SUB_CATEGORY_KEY)}, sku"
    lower_median, upper_median = (
        filtered_agg("min(level)", f"2 * up_to {op} overall") for op in (">=", ">")
    )
    return (
        batch.in_scopes(
            batch.spans(listings, partial_aggs, level="IF(price > 0, price, NULL)")
        )
        .groupBy(*product_cols, "level")
        .agg(
            *named_columns(
                priced="sum(priced)", revenue=weighted_market_sum("revenue", "is_curr")
            )
        )
        .selectExpr(
            "*", f"sum(priced) OVER ({product_partition} ORDER BY level) AS up_to"
        )
        .selectExpr("*", f"sum(priced) OVER ({product_partition}) AS overall")
        .groupBy(*product_cols)
        .agg(
            *named_columns(
                price=f"CAST(({lower_median} + {upper_median}) * 0.5 AS DECIMAL(19, 3))",
                revenue=total("revenue"),
            )
        )
    )


def with_price_tiers(products: DataFrame, num_tiers: int = 3) -> DataFrame:
    """Bucket each sub-category's priced products into equal-sized tiers, where tier 1 is the cheapest.

    Products tied on price are all assigned the tier of the first tied product.
    """
    ranked = materialize(
        with_dense_ranks(products, _SUB_CATEGORY_KEY, {"place": ["price", "sku"]})
    )
    ranked = with_group_aggregates(
        ranked, [*_SUB_CATEGORY_KEY, "price"], cheaper="min(place) - 1"
    )
    with_counts = ranked.join(
        prepare_for_skew_join(products.groupBy(*_SUB_CATEGORY_KEY).count()),
        _SUB_CATEGORY_KEY,
    )
    return with_counts.select(
        *products.columns,
        *named_columns(price_tier=f"INT(1 + {num_tiers} * cheaper DIV count)"),
    )


def find_assortment_gaps(batch: ReportBatch, num_tiers: int = 3) -> DataFrame:
    """Return each request's price tiers that have revenue but no product from its brand, with each tier's top-revenue SKU.

    Brands that were not observed in the market have no gaps. Tiers are computed once per scope.
    """
    products = materialize(products_with_median_price(batch))
    tiered = materialize(
        with_price_tiers(products.dropna(subset=["sub_category", "price"]), num_tiers)
    )
    metrics = {
        "skus": "count(*)",
        "low_price": "min(price)",
        "high_price": "max(price)",
        "revenue": "CAST(sum(revenue) AS DECIMAL(28, 2))",
        "leading_sku": "min(struct(-revenue, sku)).sku",
        "leading_revenue": "CAST(max(revenue) AS DECIMAL(28, 2))",
    }
    tiers_with_revenue = (
        tiered.groupBy(*_TIER_KEY).agg(*named_columns(**metrics)).filter("revenue > 0")
    )
    observed_brands = products.selectExpr(
        "scope", "explode(brands) AS brand"
    ).distinct()
    brand_tiers = tiered.selectExpr(*_TIER_KEY, "explode(brands) AS brand").distinct()
    return (
        prepare_for_skew_join(tiers_with_revenue)
        .join(
            batch.requests.join(observed_brands, ["scope", "brand"], "left_semi"),
            "scope",
        )
        .join(brand_tiers, [*_TIER_KEY, "brand"], "left_anti")
        .select("request_id", "sub_category", "price_tier", *metrics)
    )


def run_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price tiers where competitors earn revenue and the brand has no products, with each tier's top-revenue SKU."""
    return find_assortment_gaps(ReportBatch.read(spark, data_dir))

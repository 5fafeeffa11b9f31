"""Predict brands and sub-categories from product titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.title_labels import UNANIMOUS_LABEL_EXPR, predict_labels
from shelflens.sources.tables import Tables, read_table

_HAS_LISTING_KEY = (
    "client_id IS NOT NULL AND channel_id IS NOT NULL AND channel_sku_id IS NOT NULL"
)


def predict_brands(tables: Tables) -> DataFrame:
    """Return each listing's ``mapped_brand`` and the brand predicted from the client's other listings.

    Reports drop unmapped listings. A high-confidence prediction that differs flags a suspect mapping.
    """
    key_exprs = [
        "client_id AS pool",
        "struct(channel_id, channel_sku_id AS sku) AS product",
    ]
    titles = tables.catalog.filter(
        f"{_HAS_LISTING_KEY} AND sku_title IS NOT NULL"
    ).selectExpr(*key_exprs, "sku_title AS title")
    labels = (
        tables.brands.filter(_HAS_LISTING_KEY)
        .selectExpr(*key_exprs, f"{normalize_name('brand')} AS label")
        .filter("label <> ''")
    )
    mapped_brands = labels.groupBy("pool", "product").agg(
        *named_columns(mapped_brand=UNANIMOUS_LABEL_EXPR)
    )
    return (
        predict_labels(titles, labels)
        .join(mapped_brands, ["pool", "product"], "left")
        .selectExpr(
            "pool AS client_id",
            "product.*",
            "mapped_brand",
            "predicted AS predicted_brand",
            "confidence",
        )
    )


def predict_subcategories(catalog: DataFrame) -> DataFrame:
    """Return each listing's known sub-category and the one predicted from the category's other SKUs.

    Sub-categories are shared across clients, so the model trains on all clients' catalogs. When
    predicting a SKU, all of its labels are held out, including those under other clients or channels.
    """
    examples = catalog.filter(
        f"{_HAS_LISTING_KEY} AND sku_title IS NOT NULL AND category IS NOT NULL"
    ).selectExpr(
        "client_id",
        "channel_id",
        "channel_sku_id AS product",
        "lower(category) AS pool",
        "sku_title AS title",
        f"nullif({normalize_name('sub_category')}, '') AS label",
    )
    listings = examples.groupBy("client_id", "channel_id", "pool", "product").agg(
        *named_columns(known_sub_category=UNANIMOUS_LABEL_EXPR)
    )
    return (
        listings.join(
            predict_labels(examples, examples.filter("label IS NOT NULL")),
            ["pool", "product"],
        )
        .withColumnsRenamed(
            {
                "product": "sku",
                "pool": "category",
                "predicted": "predicted_sub_category",
            }
        )
        .select(
            *LISTING_KEY, "category", "known_sub_category", "predicted_sub_category"
        )
    )


def run_brand_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict brands from titles to label unmapped products and flag suspect mappings."""
    return predict_brands(Tables.read(spark, data_dir, "catalog", "brands"))


def run_subcategory_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sub-categories from titles to impute nulls, which otherwise take up a slot in reports."""
    return predict_subcategories(read_table(spark, data_dir, "catalog"))

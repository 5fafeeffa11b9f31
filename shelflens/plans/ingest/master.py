"""Build one master record per listing, so that duplicates don't inflate metrics and misspellings don't split them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg
from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name
from shelflens.operators.graphs import component_roots
from shelflens.operators.joins import prepare_for_skew_join, with_group_aggregates
from shelflens.operators.market import (
    LISTING_KEY,
    normalized_brand_mapping,
    client_country_catalog,
)
from shelflens.plans.ingest.spelling import find_brand_spelling_variants
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import CATALOG_TABLES, Tables
from shelflens.sources.workspace import materialize, new_workspace_path

_CATALOG_FIELDS = {
    "sku_title": "sku_title",
    **{name: normalize_name(name) for name in ("category", "sub_category")},
}
_MASTER_FIELDS = [*_CATALOG_FIELDS, "brand"]


def resolve_canonical_spellings(brands: DataFrame) -> DataFrame:
    """Map each ``brand`` with spelling variants to ``usual``, the most frequent name in its connected component."""
    variant_pairs = materialize(find_brand_spelling_variants(brands))
    roots = component_roots(
        variant_pairs.selectExpr("client_id", "brand AS source", "variant AS target"),
        ["client_id"],
    )
    nodes = variant_pairs.selectExpr(
        "client_id",
        "stack(2, brand, brand_rows, variant, variant_rows) AS (node, uses)",
    )
    components = nodes.distinct().join(roots, ["client_id", "node"], "left")
    components = components.selectExpr(
        "client_id", "node AS brand", "uses", "coalesce(component, node) AS family"
    )
    spellings = with_group_aggregates(
        components, ["client_id", "family"], usual="min(struct(-uses, brand)).brand"
    )
    return spellings.select("client_id", "brand", "usual")


def listing_master(tables: Tables) -> DataFrame:
    """Return each catalogued listing with its most frequent title, category, sub-category and brand.

    Null and empty values are ignored, and ties go to the smallest value. ``respelled`` flags a brand that was
    replaced by its canonical spelling before counting, and ``conflict`` flags a field with multiple distinct values.
    """
    stack_args = ", ".join(
        f"'{name}', {value}" for name, value in _CATALOG_FIELDS.items()
    )
    catalog_values = client_country_catalog(tables).selectExpr(
        *LISTING_KEY, f"stack({len(_CATALOG_FIELDS)}, {stack_args}) AS (field, value)"
    )
    brand_values = (
        normalized_brand_mapping(tables.brands)
        .join(
            prepare_for_skew_join(resolve_canonical_spellings(tables.brands)),
            ["client_id", "brand"],
            "left",
        )
        .select(
            *LISTING_KEY,
            *named_columns(
                field="'brand'",
                value="coalesce(usual, brand)",
                respelled="usual <> brand",
            ),
        )
    )
    value_counts = (
        catalog_values.unionByName(brand_values, allowMissingColumns=True)
        .dropna(subset=LISTING_KEY)
        .groupBy(*LISTING_KEY, "field", "value")
        .agg(*named_columns(votes="count(*)", respelled="bool_or(respelled)"))
    )
    field_predicates = {
        name: f"field = '{name}' AND value <> ''" for name in _MASTER_FIELDS
    }
    master_columns = named_columns(
        **{
            name: f"({filtered_agg('min(struct(-votes, value))', predicate)}).value"
            for name, predicate in field_predicates.items()
        },
        respelled="count_if(respelled) > 0",
        conflict=" OR ".join(
            f"count_if({predicate}) > 1" for predicate in field_predicates.values()
        ),
        is_catalogued="bool_or(field <> 'brand')",
    )
    return (
        value_counts.groupBy(*LISTING_KEY)
        .agg(*master_columns)
        .filter("is_catalogued")
        .drop("is_catalogued")
    )


def run_listing_master(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resolve the catalog and brand mapping into one row per listing and overwrite the master table."""
    listings = listing_master(Tables.read(spark, data_dir, *CATALOG_TABLES))
    table = StoredTable(
        spark, folder or new_workspace_path(spark, "listing-master"), listings.schema
    )
    table.replace(listings)
    return table.read()

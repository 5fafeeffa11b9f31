"""Detect likely misspellings in the brand mapping, which reports would show as separate competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.operators.market import normalized_brand_mapping
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import materialize


def find_brand_spelling_variants(brands: DataFrame, min_length: int = 4) -> DataFrame:
    """Return every pair of a client's brand names with a Levenshtein distance of 1.

    ``brand`` is the name with more mapping rows and ``variant`` is the other one.

    Blocking avoids an all-pairs comparison. Two names are one edit apart exactly when the prefix and suffix
    around a character of the first match those around a character (substitution) or a gap (insertion) of
    the second. Joining on a hash of the prefix and suffix yields few false candidates.
    """
    brand_counts = materialize(
        normalized_brand_mapping(brands)
        .filter(f"client_id IS NOT NULL AND length(brand) >= {min_length}")
        .groupBy("client_id", "brand")
        .agg(*named_columns(mapping_rows="count(*)"))
    )

    def build_blocking_keys(gap_width: int, alias: str) -> DataFrame:
        split_positions = brand_counts.selectExpr(
            "*", f"explode(sequence(0, length(brand) - {gap_width})) AS cut"
        )
        blocking_key_expr = f"xxhash64(cut, substr(brand, 1, cut), substr(brand, cut + {gap_width + 1}))"
        return split_positions.selectExpr(
            "client_id",
            f"{blocking_key_expr} AS around",
            f"struct(-mapping_rows AS rarity, brand) AS {alias}",
        )

    return (
        build_blocking_keys(1, "one")
        .join(
            build_blocking_keys(1, "other").unionByName(
                build_blocking_keys(0, "other")
            ),
            ["client_id", "around"],
        )
        .filter(
            "one.brand <> other.brand AND levenshtein(one.brand, other.brand, 1) = 1"
        )
        .selectExpr(
            "client_id", "least(one, other) AS usual", "greatest(one, other) AS rare"
        )
        .distinct()
        .selectExpr(
            "client_id",
            "usual.brand",
            "rare.brand AS variant",
            "-usual.rarity AS brand_rows",
            "-rare.rarity AS variant_rows",
        )
    )


def run_brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of a client's brand names that differ by a single character."""
    return find_brand_spelling_variants(read_table(spark, data_dir, "brands"))

"""Find the top competitors of each brand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.operators.ranking import top_n_with_ties


def find_top_competitors(
    target_brands: DataFrame,
    strengths: DataFrame,
    group_cols: Sequence[str],
    max_rank: int,
) -> DataFrame:
    """Return each target brand's competitors as ``rival``, ``rival_strength`` and dense ``ranks`` up to ``max_rank``.

    ``target_brands`` has the group columns and ``brand``; ``strengths`` has one ``strength`` per group
    and brand. Null brands are excluded both as targets and as competitors.

    Each group is ranked once rather than once per brand. Excluding a brand changes the ranking only if
    it is not tied with another, in which case the lower ranks move up by one. Each output rank therefore
    maps to exactly one ``level`` of the group ranking, so the join generates no unnecessary pairs.
    """
    top_brands = top_n_with_ties(
        strengths.filter("brand IS NOT NULL"), group_cols, "strength DESC", max_rank + 1
    )
    untied_brands = (
        top_brands.groupBy(*group_cols, "level")
        .agg(*named_columns(brand="min(brand)", brands="count(*)"))
        .filter("brands = 1")
        .selectExpr(*group_cols, "brand", "level AS vacated")
    )
    competitors = top_brands.selectExpr(
        *group_cols, "level", "brand AS rival", "strength AS rival_strength"
    )
    return (
        target_brands.join(untied_brands, [*group_cols, "brand"], "left")
        .selectExpr("*", f"explode(sequence(1L, {max_rank})) AS ranks")
        .selectExpr("*", "CAST(IF(ranks >= vacated, ranks + 1, ranks) AS INT) AS level")
        .join(competitors, [*group_cols, "level"])
        .filter("rival <> brand")
        .drop("vacated", "level")
    )

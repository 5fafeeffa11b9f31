"""Listing quality: the five upstream scores, weighted by each listing's organic impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import (
    mean_from_scaled_sum,
    scaled_score_sum,
    total,
    weighted_mean,
)
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.market import weighted_market_sum
from shelflens.plans.report.batch import PERIODS, ReportBatch
from shelflens.sources.schemas import SCORES

# Partial aggregates for ``ReportBatch.spans``, and the final aggregates that roll spans up by period.
_IMPRESSION_COLUMNS = {
    "org_impr": "organic_impressions",
    "paid_impr": "paid_impressions",
}
IMPRESSION_PARTIAL_AGGS = {
    column: f"sum({column})" for column in _IMPRESSION_COLUMNS.values()
}
IMPRESSION_SUMS = {
    f"{period}_{name}": weighted_market_sum(column, f"is_{period}")
    for name, column in _IMPRESSION_COLUMNS.items()
    for period in PERIODS
}
SCORE_PARTIAL_AGGS = {
    **IMPRESSION_PARTIAL_AGGS,
    **{f"{score}_steps": scaled_score_sum(score) for score in SCORES},
    **{f"{score}_values": f"count({score})" for score in SCORES},
}
SCORE_MEANS = {
    f"{period}_{score}": mean_from_scaled_sum(
        *(total(f"{score}_{suffix}", f"is_{period}") for suffix in ("steps", "values"))
    )
    for score in SCORES
    for period in PERIODS
}

# The report's ten quality fields in output order, each mapped to its (period, score).
QUALITY_FIELDS = {
    "curr_dq_score": ("curr", "dq_score"),
    "prev_dq": ("prev", "dq_score"),
    "curr_visibility_score": ("curr", "visibility_score"),
    "prev_visibility_score": ("prev", "visibility_score"),
    "curr_availability": ("curr", "availability_score"),
    "prev_availability": ("prev", "availability_score"),
    "curr_buyability": ("curr", "buyability_score"),
    "prev_buyability": ("prev", "buyability_score"),
    "curr_pricing": ("curr", "pricing_score"),
    "prev_pricing": ("prev", "pricing_score"),
}


def compute_listing_scores(
    batch: ReportBatch, spans: DataFrame | None = None
) -> DataFrame:
    """Compute mean scores and total impressions per period for the requested brands' listings.

    Pass precomputed ``spans`` with ``SCORE_PARTIAL_AGGS`` to avoid another scan of the observations.
    """
    rows = batch.in_own_scopes(
        batch.own_spans(SCORE_PARTIAL_AGGS) if spans is None else spans
    )
    mean_aggs = {
        name: f"coalesce({mean_expr}, 0)" for name, mean_expr in SCORE_MEANS.items()
    }
    return rows.groupBy("scope", "sku", "brand", "sub_category").agg(
        *named_columns(**mean_aggs, **IMPRESSION_SUMS)
    )


def compute_weighted_quality(scores: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the ten quality fields, grouped by scope, brand and ``group_columns``.

    Each listing is weighted by its organic impressions in the same period. A listing with no values
    for a score contributes 0 at that weight.
    """
    quality_aggs = {
        field: weighted_mean(f"{period}_{score}", f"{period}_org_impr")
        for field, (period, score) in QUALITY_FIELDS.items()
    }
    return scores.groupBy("scope", "brand", *group_columns).agg(
        *named_columns(**quality_aggs)
    )


def compute_brand_quality(batch: ReportBatch, scores: DataFrame) -> DataFrame:
    """Return one row of quality fields per request, with zeros if its brand has no listings."""
    return batch.requests.join(
        prepare_for_skew_join(compute_weighted_quality(scores)),
        ["scope", "brand"],
        "left",
    ).selectExpr(
        "request_id", *(f"coalesce({field}, 0) AS {field}" for field in QUALITY_FIELDS)
    )


def compute_sku_period_scores(batch: ReportBatch) -> DataFrame:
    """Return listing scores per request. Despite their names, the ``avg_org_impr`` and ``avg_paid_impr`` columns are sums."""
    output_aliases = {
        "dq_score": "dq",
        **{name: name for name in ("org_impr", "paid_impr", *SCORES[1:])},
    }
    columns = [
        f"{period}_{name} AS {period}_avg_{alias}"
        for name, alias in output_aliases.items()
        for period in PERIODS
    ]
    return batch.per_own_request(
        compute_listing_scores(batch), "sku", "sub_category", *columns
    )


def run_sku_period_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores and total impressions for each of the brand's products, for both periods."""
    return compute_sku_period_scores(ReportBatch.read(spark, data_dir))


def run_brand_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand's five listing-quality scores for both periods."""
    batch = ReportBatch.read(spark, data_dir)
    return compute_brand_quality(batch, compute_listing_scores(batch))

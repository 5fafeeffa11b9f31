"""Predict which in-stock listings will be out of stock the next day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.functions.dates import date_literal
from shelflens.functions.text import normalize_name
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.listing_days import (
    DAY_IS_OUT_OF_STOCK,
    LISTING_DATE_WINDOW,
    LISTING_DAY_KEY,
    listing_days,
)
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import materialize

_PRIOR_DAYS = (
    20  # Smoothing strength: the weight of the prior rate, in days of observations
)


def predict_stockout_risk(observations: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``risk`` of a next-day stockout for each in-stock day after ``cutoff``.

    The risk is the historical stockout rate, up to the cutoff, for the same availability text and
    availability score bucket. Rare combinations are smoothed toward the rate for their text, and
    rare texts toward the global rate. Fitting is a single count aggregation, so it is deterministic.
    """
    feature_counts = materialize(
        _build_in_stock_features(
            observations.filter(f"crawl_date <= {date_literal(cutoff)}")
        )
        .groupBy("wording", "score_band")
        .agg(*named_columns(days="count(out_next_day)", outs="count_if(out_next_day)"))
    )
    (global_rate,) = feature_counts.selectExpr(
        "(coalesce(sum(outs), 0) + 1) / (coalesce(sum(days), 0) + 2)"
    ).first()

    def smooth_rate(stockouts: str, days: str, prior_rate: str) -> str:
        return (
            f"({stockouts} + {_PRIOR_DAYS} * {prior_rate}) / ({days} + {_PRIOR_DAYS})"
        )

    rates_by_text = feature_counts.groupBy("wording").agg(
        *named_columns(
            rate=smooth_rate("sum(outs)", "sum(days)", f"{global_rate!r}D"),
            bands="map_from_entries(collect_list(struct(score_band, struct(outs, days))))",
        )
    )
    bucket_rate_expr = smooth_rate(
        "bands[score_band].outs", "bands[score_band].days", "rate"
    )
    return (
        _build_in_stock_features(
            observations.filter(f"crawl_date > {date_literal(cutoff)}")
        )
        .join(prepare_for_skew_join(rates_by_text), "wording", "left")
        .selectExpr(
            *LISTING_DAY_KEY,
            "out_next_day",
            f"coalesce({bucket_rate_expr}, rate, {global_rate!r}D) AS risk",
        )
    )


def _build_in_stock_features(observations: DataFrame) -> DataFrame:
    """Return in-stock days with the ``out_next_day`` label and two features.

    ``wording`` is a hash of the availability text; the largest hash is used if a day has several.
    ``score_band`` is one of eleven buckets, or -1 if the score is null.
    """
    daily_features = listing_days(
        observations.filter("availability IS NOT NULL"),
        is_out=DAY_IS_OUT_OF_STOCK,
        wording=f"max(xxhash64({normalize_name('availability')}))",
        score_band="coalesce(width_bucket(min(availability_score), 10, 100, 9), -1)",
    )
    has_next_day = (
        f"lead(crawl_date) OVER ({LISTING_DATE_WINDOW}) = date_add(crawl_date, 1)"
    )
    label_expr = f"IF({has_next_day}, lead(is_out) OVER ({LISTING_DATE_WINDOW}), NULL) AS out_next_day"
    return daily_features.selectExpr("*", label_expr).filter("NOT is_out")


def run_stockout_risk(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Predict the next-day stockout probability for each listing in stock after the cutoff."""
    return predict_stockout_risk(read_table(spark, data_dir, "observations"), cutoff)

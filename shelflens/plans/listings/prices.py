"""Collapse daily prices into constant-price periods and detect promotions among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent_or_null, rounded_divide
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import LISTING_DATE_WINDOW, daily_min_prices
from shelflens.operators.market import LISTING_KEY
from shelflens.sources.tables import read_table


def _lag_expr(column: str) -> str:
    return f"lag({column}) OVER ({LISTING_DATE_WINDOW})"


def _lead_expr(column: str) -> str:
    return f"lead({column}) OVER ({LISTING_DATE_WINDOW})"


def _build_price_periods(observations: DataFrame) -> DataFrame:
    """Group consecutive days with the same price into periods starting on ``crawl_date``. Unpriced days don't end a period."""
    metrics = named_columns(
        crawl_date="min(crawl_date)",
        priced_days="count(*)",
        units="sum(units)",
        unit_days="count(units)",
    )
    return (
        daily_min_prices(observations, units="max(upd)")
        .selectExpr("*", f"price <> {_lag_expr('price')} AS is_change")
        .selectExpr("*", f"count_if(is_change) OVER ({LISTING_DATE_WINDOW}) AS changes")
        .groupBy(*LISTING_KEY, "changes", "price")
        .agg(*metrics)
        .select(
            "*",
            *named_columns(
                previous_price=_lag_expr("price"),
                valid_to=f"date_sub({_lead_expr('crawl_date')}, 1)",
            ),
        )
    )


def build_price_history(observations: DataFrame) -> DataFrame:
    """Return one row per listing and price period (SCD Type 2); ``valid_to`` is null for the current period."""
    return _build_price_periods(observations).selectExpr(
        *LISTING_KEY,
        "crawl_date AS valid_from",
        "valid_to",
        "price",
        "priced_days",
        "previous_price",
        f"{percent_or_null('price - previous_price', 'previous_price')} AS change_percent",
    )


def compute_promotion_lift(
    observations: DataFrame, min_discount_percent: int = 10
) -> DataFrame:
    """Return each temporary price cut, with mean daily units during the cut and in the previous price period.

    A cut is temporary if the next price change is an increase, so ongoing cuts are excluded.
    The means cover only days that have both a price and units.
    """
    adjacent_period_columns = named_columns(
        next_price=_lead_expr("price"),
        base_units=_lag_expr("units"),
        base_days=_lag_expr("unit_days"),
    )
    metrics = named_columns(
        discount_percent=percent_or_null("previous_price - price", "previous_price"),
        daily_units=rounded_divide("units", "unit_days"),
        previous_daily_units=rounded_divide("base_units", "base_days"),
        lift_percent=percent_or_null(
            "units * base_days - base_units * unit_days", "base_units * unit_days"
        ),
    )
    return (
        _build_price_periods(observations)
        .select("*", *adjacent_period_columns)
        .filter(
            f"100 * price <= {100 - min_discount_percent} * previous_price AND next_price > price"
        )
        .select(
            *LISTING_KEY,
            *named_columns(valid_from="crawl_date"),
            "valid_to",
            "price",
            "previous_price",
            *metrics,
        )
    )


def run_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price periods, with the percent change from the previous price."""
    return build_price_history(read_table(spark, data_dir, "observations"))


def run_promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every temporary price cut of at least 10%, with its lift in daily units."""
    return compute_promotion_lift(read_table(spark, data_dir, "observations"))

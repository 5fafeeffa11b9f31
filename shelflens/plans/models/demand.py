"""Demand models for the units sold per listing.

Each model is fitted in closed form using aggregations. Units are modelled as ``ln(1 + units)``, so
that errors are relative and best-sellers don't dominate the fit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg, divide_or_zero
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import date_literal
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.listing_days import (
    DAY_IS_OUT_OF_STOCK,
    DAY_UNITS_SOLD,
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    listing_days,
)
from shelflens.operators.market import LISTING_KEY, MARKET_KEY, market_listings
from shelflens.sources.tables import MARKET_TABLES, Tables, read_table
from shelflens.sources.workspace import materialize

_HALF_LIFE_DAYS = 7
_OUT_OF_STOCK_WEIGHT = 0.05  # Out-of-stock days carry little information about demand
_WEEKDAY_PRIOR = 100  # Prior strength: the log-units at which a weekday factor is shrunk halfway to 1


def _log_to_units(log_units: str) -> str:
    """Return SQL converting log-units to units, rounded because floating-point sums depend on row order."""
    return f"round(expm1(least(greatest({log_units}, 0), 40)), 4)"


def units_forecast(
    observations: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast each listing's daily units after ``cutoff`` from its history up to that date.

    The forecast is the listing's level, an exponentially weighted mean, times its channel's
    day-of-week factor. ``last_units`` and ``actual_units`` are included for evaluation.
    """
    cutoff_expr = date_literal(cutoff)
    history = listing_days(
        observations.filter(f"crawl_date <= {cutoff_expr}"),
        units=DAY_UNITS_SOLD,
        is_out=DAY_IS_OUT_OF_STOCK,
    )
    recency_weight = f"greatest(pow(0.5, datediff({cutoff_expr}, crawl_date) / {_HALF_LIFE_DAYS}), 1e-100)"
    day_weight = f"{recency_weight} * IF(is_out, {_OUT_OF_STOCK_WEIGHT}D, 1D)"
    weekday_aggs = named_columns(
        days="count(*)",
        sold="sum(log1p(units))",
        weight=f"sum({day_weight})",
        weighted_sold=f"sum(log1p(units) * {day_weight})",
        last_date="max(crawl_date)",
        last_units="max_by(units, crawl_date)",
    )
    weekday_stats = materialize(
        history.filter("units IS NOT NULL")
        .groupBy(*LISTING_KEY, *named_columns(weekday="weekday(crawl_date)"))
        .agg(*weekday_aggs)
    )
    levels = weekday_stats.groupBy(*LISTING_KEY).agg(
        *named_columns(
            level="sum(weighted_sold) / sum(weight)",
            last_units="max_by(last_units, last_date)",
        )
    )
    channel_mean = "sum(sold) OVER (PARTITION BY channel_id) / sum(days) OVER (PARTITION BY channel_id)"
    weekday_factors = (
        weekday_stats.groupBy("channel_id", "weekday")
        .agg(*named_columns(sold="sum(sold)", days="sum(days)"))
        .selectExpr(
            "*",
            f"(sold + {_WEEKDAY_PRIOR}) / (days * {channel_mean} + {_WEEKDAY_PRIOR}) AS factor",
        )
    )
    holdout = observations.filter(
        f"crawl_date > {cutoff_expr} AND crawl_date <= date_add({cutoff_expr}, {horizon_days})"
    )
    return (
        levels.selectExpr("*", f"explode(sequence(1, {horizon_days})) AS ahead")
        .selectExpr(
            "*",
            f"date_add({cutoff_expr}, ahead) AS crawl_date",
            "weekday(crawl_date) AS weekday",
        )
        .join(weekday_factors, ["channel_id", "weekday"], "left")
        .join(
            listing_days(holdout, actual_units=DAY_UNITS_SOLD), LISTING_DAY_KEY, "left"
        )
        .selectExpr(
            *LISTING_KEY,
            "crawl_date AS forecast_date",
            "last_units",
            "actual_units",
            f"{_log_to_units('level * coalesce(factor, 1)')} AS forecast_units",
        )
    )


def estimate_units_from_rank(observations: DataFrame, cutoff: date) -> DataFrame:
    """Estimate units from the best-seller rank for every ranked day outside the training set.

    The training set is the days up to ``cutoff`` with known units. A power law is fitted per client and
    channel, so a listing needs no training data of its own. A client and channel without training data
    falls back to the global fit; if the training set is empty, estimates are 0.
    """
    days = materialize(
        listing_days(
            observations,
            units=DAY_UNITS_SOLD,
            best_rank=filtered_agg("min(bsr_2)", "bsr_2 > 0"),
        )
    )
    days = days.filter("best_rank IS NOT NULL").selectExpr(
        "*", "ln(best_rank) AS x", "log1p(units) AS y"
    )
    is_training = f"crawl_date <= {date_literal(cutoff)} AND units IS NOT NULL"
    training = days.filter(is_training)
    mean_aggs = named_columns(mean_x="avg(x)", mean_y="avg(y)")
    global_fit = (
        training.agg(
            *mean_aggs,
            *named_columns(
                slope=divide_or_zero("regr_sxy(y, x)", "regr_sxx(y, x) + 1")
            ),
        )
        .fillna(0)
        .first()
    )
    # Regularize so that a slope fitted on few distinct ranks shrinks toward the global slope.
    slope_aggs = named_columns(
        slope=divide_or_zero(
            f"regr_sxy(y, x) + {global_fit.slope}D", "regr_sxx(y, x) + 1"
        )
    )
    client_channel_fits = training.groupBy("client_id", "channel_id").agg(
        *mean_aggs, *slope_aggs
    )
    fallback_expr = (
        f"{global_fit.mean_y}D + {global_fit.slope}D * (x - {global_fit.mean_x}D)"
    )
    estimate_expr = _log_to_units(
        f"coalesce(mean_y + slope * (x - mean_x), {fallback_expr})"
    )
    return (
        days.filter(f"NOT ({is_training})")
        .join(
            prepare_for_skew_join(client_channel_fits),
            ["client_id", "channel_id"],
            "left",
        )
        .select(
            *LISTING_DAY_KEY,
            "best_rank",
            *named_columns(actual_units="units", estimated_units=estimate_expr),
        )
    )


def estimate_price_elasticity(tables: Tables) -> DataFrame:
    """Estimate the percent change in units per percent change in price, by market and sub-category.

    The slope is fitted within SKUs (fixed effects), so that cheap products outselling expensive ones
    is not mistaken for a price effect. It is null where no SKU ever changed its price.
    """
    regression_aggs = named_columns(
        days="count(*)",
        repriced="min(price) < max(price)",
        sxy="regr_sxy(y, x)",
        sxx="regr_sxx(y, x)",
    )
    listing_stats = (
        tables.observations.filter(f"{HAS_LISTING_DAY_KEY} AND price > 0 AND upd > 0")
        .selectExpr("*", "ln(price) AS x", "ln(upd) AS y")
        .groupBy(*LISTING_KEY)
        .agg(*regression_aggs)
        .join(market_listings(tables, "sub_category"), LISTING_KEY)
    )
    slope_expr = f"try_divide({filtered_agg('sum(sxy * copies)', 'repriced')}, {filtered_agg('sum(sxx * copies)', 'repriced')})"
    metrics = named_columns(
        observations="sum(days * copies)",
        skus="count(DISTINCT sku)",
        elasticity=f"IF(abs({slope_expr}) < 1e-9, 0, {slope_expr})",
    )
    return listing_stats.groupBy(*MARKET_KEY, "sub_category").agg(*metrics)


def run_units_forecast(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Forecast each listing's daily units for the week after the cutoff."""
    return units_forecast(read_table(spark, data_dir, "observations"), cutoff)


def run_units_from_rank(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Estimate units from the best-seller rank to impute days that reports would count as zero."""
    return estimate_units_from_rank(read_table(spark, data_dir, "observations"), cutoff)


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each market and sub-category."""
    return estimate_price_elasticity(Tables.read(spark, data_dir, *MARKET_TABLES))

"""Estimate advertising lift from the baseline units each brand would have sold without paid impressions.

In each market, a listing's daily units are modelled as Poisson with mean ``level * exp(b * a + e * ln(price) + w)``,
where ``a`` is 1 on days with paid impressions and ``w`` is a weekday effect. ``level`` is a per-listing fixed effect,
so ``b`` is estimated from within-listing variation and is not confounded by top-selling listings advertising more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import (
    DAY_IS_OUT_OF_STOCK,
    DAY_UNITS_SOLD,
    listing_days,
)
from shelflens.operators.market import LISTING_KEY, MARKET_KEY, market_listings
from shelflens.operators.poisson import fit_poisson_panels
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize, materialize_as_parquet

_FEATURES = [
    "DOUBLE(paid > 0)",
    "ln(price)",
    *(f"DOUBLE(weekday(crawl_date) = {day})" for day in range(7)),
]


def estimate_advertising_lift(tables: Tables) -> DataFrame:
    """Return advertised units, the market's ``ad_factor`` and baseline units per market and brand with advertised days.

    A day is included if it has non-null units and paid impressions (0 is valid), a positive price, and no
    out-of-stock observation. Each listing counts once in its market's fit, and once per brand in the result.
    """
    daily_metrics = {
        "units": DAY_UNITS_SOLD,
        "price": "min(IF(price > 0, price, NULL))",
        "paid": "max(paid_impressions)",
    }
    daily_sales = listing_days(
        tables.observations, **daily_metrics, is_out=DAY_IS_OUT_OF_STOCK
    )
    history_aggs = named_columns(
        advertised_days="count_if(paid > 0)",
        advertised_units=total("units", "paid > 0"),
        days=f"collect_list(struct(DOUBLE(units) AS units, array({', '.join(_FEATURES)}) AS features))",
    )
    histories = (
        daily_sales.dropna(subset=list(daily_metrics))
        .filter("is_out IS NOT TRUE")
        .groupBy(*LISTING_KEY)
        .agg(*history_aggs)
    )
    histories = materialize_as_parquet(histories, "listing-days")
    listings = materialize(market_listings(tables))

    histories_with_sales = histories.filter("array_max(days.units) > 0").join(
        listings.select(*MARKET_KEY, "sku").distinct(), LISTING_KEY
    )
    panels = histories_with_sales.select(
        *MARKET_KEY,
        *named_columns(counts="days.units", features="flatten(days.features)"),
    )
    ad_factors = fit_poisson_panels(panels, MARKET_KEY, len(_FEATURES)).select(
        *MARKET_KEY, *named_columns(ad_factor="exp(coefficients[0])")
    )
    return (
        histories.filter("advertised_days > 0")
        .join(listings, LISTING_KEY)
        .groupBy(*MARKET_KEY, "brand")
        .agg(
            *named_columns(
                **{
                    name: f"sum({name})"
                    for name in ("advertised_days", "advertised_units")
                }
            )
        )
        .join(ad_factors, MARKET_KEY, "left")
        .fillna(
            {"ad_factor": 1.0}
        )  # in a market with no sales, only the regularization term remains, so b = 0
        .select("*", *named_columns(baseline_units="advertised_units / ad_factor"))
    )


def run_advertising_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's sales without paid impressions, controlling for price and weekday."""
    return estimate_advertising_lift(Tables.read(spark, data_dir, *MARKET_TABLES))

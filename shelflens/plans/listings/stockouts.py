"""Detect stock-out episodes and estimate lost sales. Days with unknown availability are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg, total
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import (
    DAY_IS_OUT_OF_STOCK,
    PRECEDING_DAYS_WINDOW,
    HAS_LISTING_DAY_KEY,
    LISTING_DATE_WINDOW,
    IS_OUT_OF_STOCK,
    listing_days,
)
from shelflens.operators.market import LISTING_KEY
from shelflens.sources.tables import read_table


def find_stockout_episodes(observations: DataFrame) -> DataFrame:
    """Return each run of out-of-stock days uninterrupted by an in-stock day, with its recovery date."""
    daily_stock = _get_stockout_and_recovery_days(observations)
    # Gaps and islands: an episode's out-of-stock days and its recovery day share the same count of prior in-stock days.
    metrics = named_columns(
        start_date=filtered_agg("min(crawl_date)", "is_out"),
        end_date=filtered_agg("max(crawl_date)", "is_out"),
        out_days="count_if(is_out)",
        back_date=filtered_agg("min(crawl_date)", "NOT is_out"),
    )
    return (
        daily_stock.selectExpr(
            "*", f"count_if(NOT is_out) OVER ({PRECEDING_DAYS_WINDOW}) AS episode"
        )
        .groupBy(*LISTING_KEY, "episode")
        .agg(*metrics)
        .filter("out_days > 0")
        .drop("episode")
    )


def _get_stockout_and_recovery_days(observations: DataFrame) -> DataFrame:
    """Return each listing's out-of-stock days and candidate recovery days, distinguished by ``is_out``.

    Days are packed into bitmasks, 32 per row, for the shuffle. An episode can end only on a block's first in-stock
    day or on the first one after an out-of-stock day. The latter is the bit where the carry stops when the
    out-of-stock mask is added to the complement of the in-stock mask.
    """
    day_bitmask_expr = "bit_or(shiftleft(1L, unix_date(crawl_date) & 31))"
    blocks = (
        observations.filter(f"{HAS_LISTING_DAY_KEY} AND availability IS NOT NULL")
        .groupBy(*LISTING_KEY, *named_columns(first_day="unix_date(crawl_date) & -32"))
        .agg(
            *named_columns(
                known=day_bitmask_expr,
                sold_out=f"coalesce({filtered_agg(day_bitmask_expr, IS_OUT_OF_STOCK)}, 0)",
            )
        )
        .select("*", *named_columns(stocked="known & ~sold_out"))
        .select(
            "*",
            *named_columns(
                telling="sold_out | (stocked & (-stocked | (~stocked + sold_out)))"
            ),
        )
    )
    day_columns = named_columns(
        crawl_date="date_from_unix_date(first_day + day)",
        is_out="bit_get(sold_out, day) = 1",
    )
    unpacked = blocks.selectExpr("*", "explode(sequence(0, 31)) AS day").filter(
        "bit_get(telling, day) = 1"
    )
    return unpacked.select(*LISTING_KEY, *day_columns)


def estimate_stockout_lost_units(
    observations: DataFrame, baseline_days: int = 14
) -> DataFrame:
    """Return each listing's expected and actual units sold on out-of-stock days.

    A day's expected units are the mean over the in-stock days among the preceding ``baseline_days``.
    Days without a baseline are counted but not estimated.
    """
    daily_stock = listing_days(
        observations, is_out=DAY_IS_OUT_OF_STOCK, units="max(upd)"
    )
    baseline_window = (
        f"{LISTING_DATE_WINDOW} RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    )
    metrics = named_columns(
        out_days="count(*)",
        estimated_days="count(baseline)",
        expected_units=total("baseline"),
        sold_units=total("units", "baseline IS NOT NULL"),
    )
    return (
        daily_stock.selectExpr(
            "*",
            f"avg(IF(NOT is_out, units, NULL)) OVER ({baseline_window}) AS baseline",
        )
        .filter("is_out")
        .groupBy(*LISTING_KEY)
        .agg(*metrics)
    )


def run_stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock-out episode with its start, end and recovery dates."""
    return find_stockout_episodes(read_table(spark, data_dir, "observations"))


def run_stockout_lost_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's sales lost to stock-outs."""
    return estimate_stockout_lost_units(read_table(spark, data_dir, "observations"))

"""Channel profiles: distinct product and seller counts, top buy box sellers, and market price bands.

The data is skewed: one channel can hold a third of all rows. Each job therefore aggregates map-side
and shuffles only sketches or counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import week_start
from shelflens.operators.joins import join_null_safe, with_group_aggregates
from shelflens.operators.market import MARKET_KEY, market_observations
from shelflens.operators.sellers import with_seller
from shelflens.sources.tables import MARKET_TABLES, Tables, read_table
from shelflens.sources.workspace import materialize

_HLL_PRECISION_BITS = (
    14  # HyperLogLog with 2**14 registers has a standard error of 0.8%
)
_BUCKETS_PER_OCTAVE = 8


def estimate_channel_breadth(observations: DataFrame) -> DataFrame:
    """Estimate distinct products and sellers per channel and week; a null week marks the all-time total.

    All-time totals are computed by merging the weekly sketches, so the observations are scanned once.
    """

    def hll_sketch_expr(column: str) -> str:
        # Hash the value first: sketches ignore empty strings, which are valid names here.
        return filtered_agg(
            f"hll_sketch_agg(xxhash64({column}), {_HLL_PRECISION_BITS})",
            f"{column} IS NOT NULL",
        )

    weekly_sketches = (
        with_seller(
            observations.filter("channel_id IS NOT NULL AND crawl_date IS NOT NULL")
        )
        .groupBy("channel_id", *named_columns(week_start=week_start("crawl_date")))
        .agg(
            *named_columns(
                observations="count(*)",
                skus=hll_sketch_expr("sku"),
                sellers=hll_sketch_expr("seller"),
            )
        )
    )
    estimates = {
        column: f"hll_sketch_estimate(hll_union_agg({column}))"
        for column in ("skus", "sellers")
    }
    grouped = weekly_sketches.groupingSets(
        [["channel_id", "week_start"], ["channel_id"]], "channel_id", "week_start"
    )
    return grouped.agg(*named_columns(observations="sum(observations)", **estimates))


def find_top_sellers(observations: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the sellers that win at least ``min_percent`` of a channel's buy boxes.

    Counts are exact, since partial aggregation reduces the shuffle as effectively as a sketch would.
    """
    wins = (
        with_seller(
            observations.filter("channel_id IS NOT NULL AND buybox IS NOT NULL")
        )
        .groupBy("channel_id", "seller")
        .agg(*named_columns(wins="count(*)"))
    )
    wins_with_totals = with_group_aggregates(
        wins, ["channel_id"], channel_wins="sum(wins)"
    )
    return wins_with_totals.filter(f"100 * wins >= {min_percent} * channel_wins")


def estimate_price_bands(tables: Tables) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of positive prices per market and sub-category.

    Quantile sketches don't support weights, and replicating rows could be prohibitively expensive. Instead,
    each distinct price is weighted by the sum of its ``copies``, and cumulative sums give exact percentiles.
    The sums are partitioned by narrow price buckets so that no single task sorts a whole group.
    """
    group_key = [*MARKET_KEY, "sub_category"]
    weights = materialize(
        market_observations(tables, "sub_category")
        .filter("price > 0")
        .groupBy(
            *group_key,
            *named_columns(price_range=f"floor({_BUCKETS_PER_OCTAVE} * log2(price))"),
            "price",
        )
        .agg(*named_columns(weight="sum(copies)"))
    )
    partition_clause = f"PARTITION BY {', '.join(group_key)}"
    buckets = weights.groupBy(*group_key, "price_range").agg(
        *named_columns(weight="sum(weight)")
    )
    buckets = buckets.selectExpr(
        *group_key,
        "price_range",
        f"sum(weight) OVER ({partition_clause} ORDER BY price_range) - weight AS cheaper",
        f"sum(weight) OVER ({partition_clause}) AS prices",
    )
    cumulative_weight_expr = f"cheaper + sum(weight) OVER ({partition_clause}, price_range ORDER BY price) AS reached"
    percentiles = {
        f"p{level}": filtered_agg("min(price)", f"reached / prices >= {level / 100}D")
        for level in (10, 50, 90)
    }
    cumulative_weights = join_null_safe(
        weights, buckets, [*group_key, "price_range"]
    ).selectExpr("*", cumulative_weight_expr)
    return cumulative_weights.groupBy(*group_key, "prices").agg(
        *named_columns(**percentiles)
    )


def run_approx_channel_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct product and seller counts for each channel, per week and overall."""
    return estimate_channel_breadth(read_table(spark, data_dir, "observations"))


def run_approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers that win at least 1% of a channel's buy boxes."""
    return find_top_sellers(read_table(spark, data_dir, "observations"))


def run_approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget (p10), median (p50) and premium (p90) price per market and sub-category."""
    return estimate_price_bands(Tables.read(spark, data_dir, *MARKET_TABLES))

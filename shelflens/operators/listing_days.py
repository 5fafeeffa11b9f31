"""Aggregate observations to one row per listing and day, the input to every time series.

Aggregating by day first merges repeated crawls before the shuffle. A window over one listing then
holds at most one row per calendar day, however often the listing was observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflens.functions.columns import named_columns
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.splitting import estimate_num_partitions

LISTING_DAY_KEY = [*LISTING_KEY, "crawl_date"]
HAS_LISTING_DAY_KEY = " AND ".join(
    f"{column} IS NOT NULL" for column in LISTING_DAY_KEY
)
LISTING_DATE_WINDOW = f"PARTITION BY {', '.join(LISTING_KEY)} ORDER BY crawl_date"
PRECEDING_DAYS_WINDOW = (
    f"{LISTING_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

# Only this exact value means out of stock.
IS_OUT_OF_STOCK = "availability = 'unavailable'"

# Aggregates for listing_days. Each is null if its input is null in all of the day's rows.
DAY_IS_OUT_OF_STOCK = f"bool_or({IS_OUT_OF_STOCK})"
DAY_UNITS_SOLD = "max(IF(upd < 0, 0, upd))"


def listing_days(observations: DataFrame, /, **aggregates: str) -> DataFrame:
    """Aggregate observations per listing and day, dropping rows with a null key column."""
    return (
        observations.filter(HAS_LISTING_DAY_KEY)
        .groupBy(*LISTING_DAY_KEY)
        .agg(*named_columns(**aggregates))
    )


def listing_days_for_join(observations: DataFrame, /, **aggregates: str) -> DataFrame:
    """Compute ``listing_days`` in bounded-size partitions by listing, so a join on the listing key reuses the shuffle.

    Repeated crawls are merged after that shuffle, but still before any sort.
    """
    return listing_days(
        observations.filter(HAS_LISTING_DAY_KEY).repartition(
            estimate_num_partitions(observations), *LISTING_KEY
        ),
        **aggregates,
    )


def daily_min_prices(observations: DataFrame, **aggregates: str) -> DataFrame:
    """Return the minimum ``price`` and any other aggregates per listing and day, over rows with a positive price."""
    return listing_days(
        observations.filter("price > 0"), price="min(price)", **aggregates
    )


def repartition_by_day_range(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition evenly by day and listing, so each task covers few days and writes few files."""
    return df.repartitionByRange(num_partitions, "crawl_date", *LISTING_KEY)


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect distinct ``crawl_date`` values as epoch days, for pruning stored tables. The date range bounds their count."""
    return [
        day
        for (day,) in df.selectExpr("unix_date(crawl_date) AS day")
        .dropna()
        .distinct()
        .collect()
    ]

"""Streaming jobs for current listing state and stockout alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    IS_OUT_OF_STOCK,
    LISTING_DAY_KEY,
)
from shelflens.operators.market import LISTING_KEY
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.sinks.stored import StoredTable
from shelflens.sources.workspace import new_workspace_path
from shelflens.streaming.job import StreamingJob

_LISTING_KEY_DDL = "client_id bigint, channel_id bigint, sku string"


class ListingState(StreamingJob):
    """Tracks each listing's latest price, availability and buy-box seller.

    The latest record is chosen by crawl date and then load time, not by arrival order, so
    a late row can never overwrite a newer one. The state holds one row per listing.
    """

    columns = (*LISTING_DAY_KEY, "loaded_at", "price", "availability", "buybox")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        observation_stats_ddl = "first_date date, last_date date, observations bigint"
        schema = f"{_LISTING_KEY_DDL}, {observation_stats_ddl}, price decimal(18,2), availability string, buybox string"
        super().__init__(folder, StoredTable(spark, f"{folder}/listings", schema))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = named_columns(
            first_date="min(crawl_date)",
            observations="count(*)",
            latest="max(struct(crawl_date AS last_date, loaded_at, price, availability, buybox))",
        )
        return (
            stream_df.filter(HAS_LISTING_DAY_KEY)
            .groupBy(*LISTING_KEY)
            .agg(*agg_exprs)
            .select("*", "latest.*")
        )

    def result(self) -> DataFrame:
        return latest_batch_per_key(self.table.batches(), LISTING_KEY)


class StockoutAlerts(StreamingJob):
    """Emits an alert for every streak of at least ``min_days`` consecutive out-of-stock days.

    The state is each listing's set of out-of-stock dates, bounded by the number of calendar days. Whenever it
    changes, all of the listing's alerts are replaced, so a late row that merges two streaks leaves no stale alert.
    Streaks only grow, so a listing with an existing alert always produces a replacement.
    """

    columns = (*LISTING_DAY_KEY, "availability")

    def __init__(self, spark: SparkSession, folder: str, min_days: int = 3) -> None:
        schema = f"{_LISTING_KEY_DDL}, start_date date, end_date date, out_days bigint"
        super().__init__(folder, StoredTable(spark, f"{folder}/alerts", schema))
        self._min_days = min_days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(f"{HAS_LISTING_DAY_KEY} AND {IS_OUT_OF_STOCK}")
            .groupBy(*LISTING_KEY)
            .agg(*named_columns(days="collect_set(crawl_date)"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Gaps and islands: a date minus its index in the sorted array is constant across consecutive days.
        streaks_df = (
            batch_df.selectExpr(
                *LISTING_KEY, "posexplode(sort_array(days)) AS (position, day)"
            )
            .groupBy(*LISTING_KEY, *named_columns(run="date_sub(day, position)"))
            .agg(
                *named_columns(
                    start_date="min(day)", end_date="max(day)", out_days="count(*)"
                )
            )
        )
        self.table.commit(streaks_df.filter(f"out_days >= {self._min_days}"))

    def result(self) -> DataFrame:
        return latest_batch_per_key(self.table.batches(), LISTING_KEY)


def run_stream_listing_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations and return each listing's latest price, availability and buy-box seller."""
    return ListingState(
        spark, folder or new_workspace_path(spark, "listing-state")
    ).replay(data_dir)


def run_stream_stockout_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations and return alerts for listings out of stock for at least three consecutive days."""
    return StockoutAlerts(
        spark, folder or new_workspace_path(spark, "stockout-alerts")
    ).replay(data_dir)

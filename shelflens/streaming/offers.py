"""Streaming jobs that monitor competing offers: unauthorized buy-box wins and peer price undercuts.

Both jobs must retain state for every listing and day indefinitely. That is as many rows as the
observations, too many for the streaming state store, so the state is kept in narrow Parquet tables
and each micro-batch reads only the dates it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    collect_distinct_days,
    repartition_by_day_range,
    listing_days,
)
from shelflens.operators.peer_lists import (
    CRAWL_MONTH_EXPRS,
    MONTH_KEY,
    CLIENT_CHANNEL_KEY,
    monthly_peer_links,
)
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.operators.sellers import (
    authorized_sellers,
    with_authorization,
    with_seller,
)
from shelflens.operators.splitting import estimate_num_partitions
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import PEER_TABLES, Tables
from shelflens.sources.workspace import materialize, new_workspace_path
from shelflens.streaming.days import filter_to_days, create_weekly_table, with_week
from shelflens.streaming.job import StreamingJob

_SHOP_DAY_KEY = [*CLIENT_CHANNEL_KEY, "crawl_date"]
_SHOP_DAY_KEY_DDL = "client_id bigint, channel_id bigint, crawl_date date"


def _filter_to_matching_days(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose client, channel and date also occur in ``other_df``."""
    return df.join(
        prepare_for_skew_join(other_df.select(*_SHOP_DAY_KEY).distinct()),
        _SHOP_DAY_KEY,
        "left_semi",
    )


class UnauthorizedBuybox(StreamingJob):
    """Counts daily buy-box wins per client and channel, deduplicated by listing, date and seller."""

    columns = (*LISTING_DAY_KEY, "buybox")

    def __init__(self, spark: SparkSession, folder: str, tables: Tables) -> None:
        schema = f"{_SHOP_DAY_KEY_DDL}, wins bigint, unauthorized_wins bigint, unauthorized_percent decimal(15,2)"
        win_schema = (
            f"{_SHOP_DAY_KEY_DDL}, sku string, seller string, is_authorized boolean"
        )
        self.wins = create_weekly_table(
            spark, f"{folder}/wins", win_schema, rebalance=False
        )
        super().__init__(folder, StoredTable(spark, f"{folder}/days", schema))
        self._authorized = materialize(authorized_sellers(tables.sellers))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_seller(
            stream_df.filter(f"{HAS_LISTING_DAY_KEY} AND buybox IS NOT NULL")
        ).select(*LISTING_DAY_KEY, "seller")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = repartition_by_day_range(
            with_authorization(batch_df, self._authorized),
            estimate_num_partitions(batch_df),
        )
        new_wins_df = self.wins.commit(with_week(flagged_df), f"batch-{batch_id}")
        unauthorized_expr = "count_if(NOT is_authorized)"
        agg_exprs = named_columns(
            wins="count(*)",
            unauthorized_wins=unauthorized_expr,
            unauthorized_percent=percent(unauthorized_expr, "count(*)"),
        )
        wins_df = filter_to_days(self.wins.read(), collect_distinct_days(new_wins_df))
        daily_counts_df = (
            wins_df.repartition(
                estimate_num_partitions(wins_df), *LISTING_DAY_KEY, "seller"
            )
            .groupBy(*LISTING_DAY_KEY, "seller")
            .agg(*named_columns(is_authorized="bool_or(is_authorized)"))
            .groupBy(*_SHOP_DAY_KEY)
            .agg(*agg_exprs)
        )
        self.table.commit(_filter_to_matching_days(daily_counts_df, new_wins_df))

    def result(self) -> DataFrame:
        return latest_batch_per_key(self.table.batches(), _SHOP_DAY_KEY)

    def compact(self) -> None:
        wins_df = self.wins.read()
        self.wins.replace(
            repartition_by_day_range(
                wins_df, estimate_num_partitions(wins_df)
            ).distinct()
        )
        super().compact()


class PeerUndercuts(StreamingJob):
    """Emits an alert for each day on which a listed peer's price is at most ``max_percent`` of the product's.

    A day has an undercut if and only if the peer's minimum price undercuts the product's maximum price,
    so only the daily minimum and maximum are stored, which avoids a pairwise join of observations.
    """

    columns = (*LISTING_DAY_KEY, "price")

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables, max_percent: int = 75
    ) -> None:
        schema = f"{_SHOP_DAY_KEY_DDL}, sku string, peer_sku string"
        price_schema = f"{_SHOP_DAY_KEY_DDL}, sku string, lowest decimal(18,2), highest decimal(18,2)"
        self.prices = create_weekly_table(
            spark, f"{folder}/prices", price_schema, rebalance=False
        )
        super().__init__(folder, create_weekly_table(spark, f"{folder}/alerts", schema))
        self._links = materialize(
            monthly_peer_links(tables).withColumnRenamed("peer", "peer_sku")
        )
        self._max_percent = max_percent

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("price > 0").select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch-{batch_id}"
        batch_days = collect_distinct_days(batch_df)
        self.prices.commit(
            with_week(
                listing_days(batch_df, lowest="min(price)", highest="max(price)")
            ),
            commit_label,
        )
        undercuts_df = self._undercuts(filter_to_days(self.prices.read(), batch_days))
        new_alerts_df = undercuts_df.join(
            filter_to_days(self.table.read(), batch_days),
            undercuts_df.columns,
            "left_anti",
        )
        self.table.commit(with_week(new_alerts_df), commit_label)

    def result(self) -> DataFrame:
        return self.table.read().drop("week")

    def compact(self) -> None:
        for table in (self.prices, self.table):
            table.replace(table.read())

    def _undercuts(self, prices_df: DataFrame) -> DataFrame:
        """Return distinct undercuts. Peer links are monthly, so prices are joined as one row per listing and month."""
        shop_month_key = [*CLIENT_CHANNEL_KEY, *MONTH_KEY]
        monthly_df = (
            prices_df.selectExpr("*", *CRAWL_MONTH_EXPRS)
            .repartition(estimate_num_partitions(prices_df), *shop_month_key, "sku")
            .groupBy(*shop_month_key, "sku", "crawl_date")
            .agg(
                *named_columns(
                    ends="struct(min(lowest) AS lowest, max(highest) AS highest)"
                )
            )
            .groupBy(*shop_month_key, "sku")
            .agg(
                *named_columns(
                    days="map_from_entries(collect_list(struct(crawl_date, ends)))"
                )
            )
        )
        products_df = monthly_df.selectExpr(
            *shop_month_key,
            "sku",
            "transform_values(days, (day, ends) -> ends.highest) AS own",
        )
        peers_df = monthly_df.selectExpr(
            *shop_month_key, "sku AS peer_sku", "days AS offered"
        )
        return (
            products_df.join(self._links, [*shop_month_key, "sku"])
            .join(peers_df, [*shop_month_key, "peer_sku"])
            .selectExpr(
                *CLIENT_CHANNEL_KEY,
                "sku",
                "peer_sku",
                "offered",
                "explode(own) AS (crawl_date, highest)",
            )
            .filter(
                f"100 * offered[crawl_date].lowest <= {self._max_percent} * highest"
            )
            .select(*_SHOP_DAY_KEY, "sku", "peer_sku")
        )


def run_stream_unauthorized_buybox(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations and return daily counts of buy boxes won by unauthorized sellers."""
    folder = folder or new_workspace_path(spark, "unauthorized-buybox")
    return UnauthorizedBuybox(
        spark, folder, Tables.read(spark, data_dir, "sellers")
    ).replay(data_dir)


def run_stream_peer_undercuts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations and return alerts for peers priced at least 25% below a product."""
    folder = folder or new_workspace_path(spark, "peer-undercuts")
    return PeerUndercuts(
        spark, folder, Tables.read(spark, data_dir, *PEER_TABLES)
    ).replay(data_dir)

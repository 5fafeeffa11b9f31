"""Time series of the report's metrics for all brands and markets, independent of report requests."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from shelflens.functions.arithmetic import percent, weighted_mean
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import date_literal, month_start, week_start
from shelflens.operators.joins import with_group_aggregates
from shelflens.operators.listing_days import HAS_LISTING_DAY_KEY, listing_days_for_join
from shelflens.operators.market import (
    LISTING_KEY,
    MARKET_KEY,
    daily_sales,
    join_listings,
    market_listings,
    market_observations,
    weighted_market_sum,
)
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.operators.rivals import find_top_competitors
from shelflens.operators.splitting import estimate_num_partitions
from shelflens.sinks.stored import StoredTable
from shelflens.sources.schemas import SCORES
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize, new_workspace_path

_SHARE_MEASURES = {
    "ms_value": "revenue",
    "ms_vol": "upd",
    "paid_sov": "paid_impressions",
    "org_sov": "organic_impressions",
}

# Each market and brand has at most one row per day, so the date range bounds the window partition size.
_BRAND_PARTITION = f"PARTITION BY {', '.join(MARKET_KEY)}, brand"


def weekly_brand_shares(tables: Tables) -> DataFrame:
    """Compute each brand's weekly market share and share of voice, along with its previous week's unit share."""
    return _with_previous_week_share(_compute_weekly_shares(tables))


def _compute_weekly_shares(tables: Tables) -> DataFrame:
    weekly_df = materialize(
        market_observations(tables)
        .groupBy(
            *MARKET_KEY, *named_columns(week_start=week_start("crawl_date")), "brand"
        )
        .agg(
            *named_columns(
                **{
                    measure: weighted_market_sum(measure)
                    for measure in _SHARE_MEASURES.values()
                }
            )
        )
    )
    totals = {
        f"all_{measure}": f"sum({measure})" for measure in _SHARE_MEASURES.values()
    }
    shares = named_columns(
        units="upd",
        **{
            share: percent(measure, f"all_{measure}")
            for share, measure in _SHARE_MEASURES.items()
        },
    )
    return with_group_aggregates(
        weekly_df, [*MARKET_KEY, "week_start"], **totals
    ).select(*MARKET_KEY, "week_start", "brand", *shares)


def _with_previous_week_share(shares: DataFrame) -> DataFrame:
    prev_week_window = f"{_BRAND_PARTITION} ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return shares.selectExpr(
        "*", f"coalesce(max(ms_vol) OVER ({prev_week_window}), 0) AS prev_ms_vol"
    )


class WeeklyShareHistory:
    """Persists ``weekly_brand_shares`` as a table partitioned by week.

    Each backfill appends its rows to ``weeks`` and then logs the weeks it covered in ``backfills``. A week is read
    from the latest backfill that covered it, so rows from a backfill interrupted before it was logged are ignored.

    Stored weeks are independent of each other. ``prev_ms_vol`` is computed at read time, so it reflects corrections.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_ddl = "client_id bigint, channel_id bigint, category string, week_start date, brand string"
        shares_ddl = ", ".join(f"{share} decimal(15,2)" for share in _SHARE_MEASURES)
        schema = f"{key_ddl}, units bigint, {shares_ddl}, backfill string"
        self.weeks = StoredTable(spark, path, schema, partition_by="week_start")
        self.backfills = StoredTable(
            spark, f"{path}/_backfills", "week_start date, backfill string"
        )

    def backfill(self, tables: Tables, days: tuple[date, date] | None = None) -> None:
        """Overwrite all weeks that overlap the inclusive date range ``days``, which defaults to the observed range.

        Weeks in that range that no longer have observations are removed.
        """
        days = (
            days
            or tables.observations.selectExpr(
                "min(crawl_date)", "max(crawl_date)"
            ).first()
        )
        if None in tuple(days):
            return
        first_week, last_week = (day - timedelta(days=day.weekday()) for day in days)
        date_filter = f"crawl_date BETWEEN {date_literal(first_week)} AND date_add({date_literal(last_week)}, 6)"
        shares = _compute_weekly_shares(
            replace(tables, observations=tables.observations.filter(date_filter))
        )
        covered_weeks_expr = f"explode(sequence({date_literal(first_week)}, {date_literal(last_week)}, INTERVAL 7 DAYS)) AS week_start"
        backfill_id = lit(uuid.uuid4().hex).alias("backfill")
        self.weeks.commit(shares.select("*", backfill_id))
        self.backfills.commit(
            shares.sparkSession.sql(f"SELECT {covered_weeks_expr}").select(
                "*", backfill_id
            )
        )

    def read(self) -> DataFrame:
        """Return the current version of all stored weeks."""
        return _with_previous_week_share(self._current().drop("backfill"))

    def compact(self) -> None:
        """Rewrite the current weeks as a snapshot so readers no longer scan superseded rows."""
        self.weeks.replace(self._current())
        self.backfills.replace(self._last_backfills())

    def _last_backfills(self) -> DataFrame:
        return latest_batch_per_key(self.backfills.batches(), ["week_start"])

    def _current(self) -> DataFrame:
        stored, latest_backfills = self.weeks.read(), broadcast(
            self._last_backfills()
        )  # safe to broadcast: one row per week
        return stored.join(
            latest_backfills, ["week_start", "backfill"], "left_semi"
        ).select(*stored.columns)


def compute_weekly_brand_quality(tables: Tables) -> DataFrame:
    """Compute each brand's five weekly quality scores, weighting its listings by organic impressions."""
    mean_scores = {score: f"avg(CAST({score} AS DOUBLE))" for score in SCORES}
    weekly_df = (
        tables.observations.filter(HAS_LISTING_DAY_KEY)
        .groupBy(*LISTING_KEY, *named_columns(week_start=week_start("crawl_date")))
        .agg(*named_columns(impressions="sum(organic_impressions)", **mean_scores))
    )
    weighted_scores = {
        score: weighted_mean(score, "impressions * copies") for score in SCORES
    }
    return (
        weekly_df.join(market_listings(tables), LISTING_KEY)
        .groupBy(*MARKET_KEY, "week_start", "brand")
        .agg(
            *named_columns(weight=weighted_market_sum("impressions"), **weighted_scores)
        )
    )


def rank_all_brand_rivals(tables: Tables, max_rank: int = 3) -> DataFrame:
    """Rank each brand's top competitors by units per market and month, keeping ties."""
    group_cols = [*MARKET_KEY, "month_start"]
    monthly_units = materialize(
        market_observations(tables)
        .filter("brand IS NOT NULL")
        .groupBy(
            *MARKET_KEY, *named_columns(month_start=month_start("crawl_date")), "brand"
        )
        .agg(*named_columns(strength=weighted_market_sum("upd")))
    )
    return find_top_competitors(
        monthly_units, monthly_units, group_cols, max_rank
    ).selectExpr(
        *group_cols,
        "brand",
        "rival",
        "ranks",
        "strength AS brand_units",
        "rival_strength AS rival_units",
    )


def compute_market_concentration(tables: Tables) -> DataFrame:
    """Compute each market's weekly revenue leader and Herfindahl-Hirschman index (``hhi``).

    The index is the sum of the squared percentage shares of brands with revenue: 10,000 for a single
    brand, near 0 for a fragmented market. It provides context for interpreting a brand's share.
    """
    metrics = named_columns(
        brands="count(*)",
        leader="min(struct(-revenue, brand)).brand",
        leader_share=percent("max(revenue)", "sum(revenue)"),
        hhi="1e4 * sum(pow(revenue, 2)) / pow(sum(revenue), 2)",
    )
    return (
        market_observations(tables)
        .groupBy(
            *MARKET_KEY, *named_columns(week_start=week_start("crawl_date")), "brand"
        )
        .agg(*named_columns(revenue=weighted_market_sum("revenue")))
        .filter("brand IS NOT NULL AND revenue > 0")
        .groupBy(*MARKET_KEY, "week_start")
        .agg(*metrics)
    )


def detect_brand_sales_anomalies(
    tables: Tables, min_days: int = 14, mad_threshold: float = 5
) -> DataFrame:
    """Return the days on which a brand's units deviate from its median by more than ``mad_threshold`` times ``mad``.

    ``mad`` is the median absolute deviation. Unlike the standard deviation, it is robust to the
    outliers being detected.
    """
    listing_units = listing_days_for_join(tables.observations, upd="sum(upd)")
    daily_units = daily_sales(
        join_listings(
            listing_units, market_listings(tables).filter("brand IS NOT NULL")
        ),
        ["brand"],
        ["upd"],
    )
    daily_units = daily_units.repartition(
        estimate_num_partitions(tables.observations), *MARKET_KEY, "brand"
    )
    return (
        daily_units.select(
            "*",
            *named_columns(
                days=f"count(*) OVER ({_BRAND_PARTITION})",
                median_units=f"median(upd) OVER ({_BRAND_PARTITION})",
            ),
        )
        .select(
            "*",
            *named_columns(
                mad=f"median(abs(upd - median_units)) OVER ({_BRAND_PARTITION})"
            ),
        )
        .filter(
            f"days >= {min_days} AND mad > 0 AND abs(upd - median_units) > {mad_threshold} * mad"
        )
        .selectExpr(
            *MARKET_KEY, "brand", "crawl_date", "upd AS units", "median_units", "mad"
        )
    )


def run_weekly_brand_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return the stored weekly shares of every brand."""
    history = WeeklyShareHistory(
        spark, output_dir or new_workspace_path(spark, "weekly-shares")
    )
    history.backfill(Tables.read(spark, data_dir, *MARKET_TABLES))
    return history.read()


def run_weekly_brand_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five listing-quality scores per brand and week for competitor benchmarking."""
    return compute_weekly_brand_quality(Tables.read(spark, data_dir, *MARKET_TABLES))


def run_all_brand_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brand's top three competitors per market and month."""
    return rank_all_brand_rivals(Tables.read(spark, data_dir, *MARKET_TABLES))


def run_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's weekly leader and concentration."""
    return compute_market_concentration(Tables.read(spark, data_dir, *MARKET_TABLES))


def run_brand_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each brand's daily unit sales."""
    return detect_brand_sales_anomalies(Tables.read(spark, data_dir, *MARKET_TABLES))

"""Streaming jobs that incrementally update brand totals and shares from observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent, total
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import in_dates
from shelflens.operators.joins import with_group_aggregates
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    listing_days_for_join,
    collect_distinct_days,
)
from shelflens.operators.market import MARKET_KEY, join_listings, market_listings
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.operators.splitting import ROWS_PER_TASK, estimate_num_partitions
from shelflens.operators.weeks import unpivot_weekdays, weekday_sums
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import CATALOG_TABLES, Tables
from shelflens.sources.workspace import materialize, new_workspace_path
from shelflens.streaming.days import filter_to_days, create_weekly_table, with_week
from shelflens.streaming.job import StreamingJob

_BRAND_KEY = [*MARKET_KEY, "brand"]
_BRAND_DAY_KEY = [*_BRAND_KEY, "crawl_date"]
_MARKET_WINDOW_KEY = [*MARKET_KEY, "window_end"]
_BRAND_KEY_DDL = "client_id bigint, channel_id bigint, category string, brand string"


def _merge_daily_totals(
    days: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    listings: DataFrame,
    by_week: bool = False,
    **sums: str,
) -> DataFrame:
    """Merge a micro-batch into the stored ``sums`` per brand and day, exactly once, and return the changed rows.

    The batch is pre-aggregated by listing and day, so a hot listing contributes one row per day to the catalog
    join. Only the dates in the batch are read from the table. With ``by_week``, a brand's days are pivoted to one
    row per week for the shuffle, which works best with few ``sums``.
    """
    listing_days_df = listing_days_for_join(batch_df, **sums)
    increments_df = join_listings(listing_days_df, listings).select(
        *_BRAND_DAY_KEY, *named_columns(**{name: f"{name} * copies" for name in sums})
    )
    versions_df = filter_to_days(
        days.batches(), collect_distinct_days(batch_df.filter(HAS_LISTING_DAY_KEY))
    )
    stored_df = latest_batch_per_key(
        _repartition_by_brand(versions_df) if by_week else versions_df, _BRAND_DAY_KEY
    )
    combined_df = increments_df.selectExpr("*", "true AS is_added").unionByName(
        stored_df, allowMissingColumns=True
    )
    aggregate_changed = (
        _aggregate_changed_by_week if by_week else _aggregate_changed_by_day
    )
    return days.commit(
        with_week(aggregate_changed(combined_df, list(sums))), f"batch-{batch_id}"
    )


def _aggregate_changed_by_day(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Aggregate ``sums`` by brand and day, keeping only groups with at least one ``is_added`` row."""
    agg_columns = named_columns(
        is_changed="bool_or(is_added)", **{name: total(name) for name in sums}
    )
    return rows.groupBy(*_BRAND_DAY_KEY).agg(*agg_columns).filter("is_changed")


def _aggregate_changed_by_week(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Like ``_aggregate_changed_by_day``, but a brand's days end up adjacent and compress well in later shuffles."""
    agg_columns = named_columns(
        **weekday_sums(added_rows="INT(is_added)", **{name: name for name in sums})
    )
    weekly_df = (
        with_week(rows)
        .selectExpr("*", "weekday(crawl_date) AS weekday")
        .groupBy(*_BRAND_KEY, "week")
        .agg(*agg_columns)
    )
    return unpivot_weekdays(weekly_df, "added_rows", *sums).filter("added_rows > 0")


def _repartition_by_brand(days: DataFrame) -> DataFrame:
    """Repartition stored daily totals by brand. Skew is bounded: a brand has at most one row per day and batch."""
    return days.repartition(estimate_num_partitions(days), *_BRAND_KEY)


class BrandDaily(StreamingJob):
    """Maintain daily totals for every brand. The result table is the job's only state."""

    columns = (*LISTING_DAY_KEY, "upd", "revenue", "overall_impressions")

    def __init__(self, spark: SparkSession, folder: str, tables: Tables) -> None:
        totals_ddl = "observations bigint, day_upd bigint, day_revenue decimal(28,2), day_impressions bigint"
        schema = f"{_BRAND_KEY_DDL}, crawl_date date, {totals_ddl}"
        super().__init__(folder, create_weekly_table(spark, f"{folder}/days", schema))
        self._listings = materialize(market_listings(tables))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sums = {
            "day_upd": "sum(upd)",
            "day_revenue": "sum(revenue)",
            "day_impressions": "sum(overall_impressions)",
        }
        _merge_daily_totals(
            self.table,
            batch_df,
            batch_id,
            self._listings,
            observations="count(*)",
            **sums,
        )

    def result(self) -> DataFrame:
        return latest_batch_per_key(self.table.batches().drop("week"), _BRAND_DAY_KEY)

    def compact(self) -> None:
        self.table.replace(with_week(self.result()))


class RollingShare(StreamingJob):
    """Maintain each brand's share of its market's impressions over a trailing window of ``window_days``.

    State is kept per day rather than per window, making it ``window_days`` times smaller. One new row
    changes the share of every brand in its market, so each batch recomputes the affected windows.

    All brands in a market's window are processed in one task, unless any market exceeds ``ROWS_PER_TASK`` brands.
    """

    columns = (*LISTING_DAY_KEY, "overall_impressions")

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables, window_days: int = 7
    ) -> None:
        schema = f"{_BRAND_KEY_DDL}, window_end date, impressions bigint, market_impressions bigint, sov decimal(15,2)"
        daily_schema = f"{_BRAND_KEY_DDL}, crawl_date date, overall_impressions bigint"
        self.days = create_weekly_table(
            spark, f"{folder}/days", daily_schema, rebalance=False
        )
        super().__init__(folder, StoredTable(spark, f"{folder}/windows", schema))
        self._listings = materialize(market_listings(tables))
        self._reach = window_days - 1
        brand_counts_df = (
            self._listings.select(*_BRAND_KEY).distinct().groupBy(*MARKET_KEY).count()
        )
        self._markets_fit = brand_counts_df.filter(f"count > {ROWS_PER_TASK}").isEmpty()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sums = {"overall_impressions": "sum(overall_impressions)"}
        changed_days = collect_distinct_days(
            _merge_daily_totals(
                self.days, batch_df, batch_id, self._listings, by_week=True, **sums
            )
        )
        required_days = [
            day + offset
            for day in changed_days
            for offset in range(-self._reach, self._reach + 1)
        ]
        window_ends = [
            day + offset for day in changed_days for offset in range(self._reach + 1)
        ]
        # The latest write contains the changed days: it is either this batch's commit or a snapshot taken before a retry.
        is_changed_expr = f"startswith(batch, '{self.days.last_batch()}') AS is_changed"
        daily_df = filter_to_days(self.days.batches(), required_days)
        # Repartition by brand before exploding days into windows, so the exploded rows are not shuffled.
        windows_df = (
            latest_batch_per_key(
                _repartition_by_brand(daily_df).selectExpr("*", is_changed_expr),
                _BRAND_DAY_KEY,
            )
            .selectExpr(
                "*",
                f"explode(sequence(crawl_date, date_add(crawl_date, {self._reach}))) AS window_end",
            )
            .filter(in_dates("window_end", window_ends))
            .groupBy(*_BRAND_KEY, "window_end")
            .agg(
                *named_columns(
                    impressions="sum(overall_impressions)",
                    is_changed="bool_or(is_changed)",
                )
            )
        )
        affected_windows_df = self._with_market_totals(windows_df).filter("is_touched")
        self.table.commit(
            affected_windows_df.select(
                "*", *named_columns(sov=percent("impressions", "market_impressions"))
            )
        )

    def result(self) -> DataFrame:
        # A batch rewrites all brands in a market's window, so both deduplication keys select the same rows.
        return latest_batch_per_key(
            self.table.batches(),
            _MARKET_WINDOW_KEY if self._markets_fit else [*_BRAND_KEY, "window_end"],
        )

    def compact(self) -> None:
        # A snapshot spans all weeks, so rebalance to avoid writing too many files per task.
        self.days.replace(
            latest_batch_per_key(self.days.batches(), _BRAND_DAY_KEY).hint(
                "rebalance", "week"
            )
        )
        super().compact()

    def _with_market_totals(self, windows_df: DataFrame) -> DataFrame:
        agg_exprs = {
            "market_impressions": "sum(impressions)",
            "is_touched": "bool_or(is_changed)",
        }
        if not self._markets_fit:
            return with_group_aggregates(windows_df, _MARKET_WINDOW_KEY, **agg_exprs)
        over_clause = f"OVER (PARTITION BY {', '.join(_MARKET_WINDOW_KEY)})"
        return windows_df.select(
            "*",
            *named_columns(
                **{name: f"{expr} {over_clause}" for name, expr in agg_exprs.items()}
            ),
        )


def run_stream_brand_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations into daily totals per market and brand."""
    folder = folder or new_workspace_path(spark, "brand-daily")
    return BrandDaily(
        spark, folder, Tables.read(spark, data_dir, *CATALOG_TABLES)
    ).replay(data_dir)


def run_stream_rolling_share(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the observations into every brand's share of voice over sliding seven-day windows."""
    folder = folder or new_workspace_path(spark, "rolling-share")
    return RollingShare(
        spark, folder, Tables.read(spark, data_dir, *CATALOG_TABLES)
    ).replay(data_dir)

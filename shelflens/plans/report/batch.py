"""Batch processing of report requests.

A request's *scope* is its market and its two dates, i.e. every argument except the brand. Market-level
aggregates are computed once per scope and then joined to the requests, so reporting on every brand in a
market reads and aggregates no more observations than reporting on one.

Adding scopes does not aggregate the same observations again either. Observations are pre-aggregated, by market
or by listing, per *span*: a date range that crosses no period boundary of any scope with the same client and
channel. Only these partial aggregates are joined to the scopes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from shelflens.functions.arithmetic import filtered_agg
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import week_start
from shelflens.functions.text import normalize_name
from shelflens.operators.joins import join_null_safe, prepare_for_skew_join
from shelflens.operators.market import (
    LISTING_KEY,
    MARKET_KEY,
    daily_sales,
    join_listings,
    market_listings,
    weighted_market_sum,
    weighted_by_copies,
)
from shelflens.operators.nesting import ArraySpec, with_nested_arrays
from shelflens.operators.weeks import (
    weekday_columns,
    unpivot_weekdays,
    week_total,
    weekday_sums,
)
from shelflens.plans.report.extent import (
    RequestBounds,
    filter_to_listings,
    filter_to_requested_days,
)
from shelflens.plans.report.options import ReportOptions
from shelflens.session import run_concurrently
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize, materialize_for_joins

# Column prefixes for the current and previous periods; rows are flagged with is_curr and is_prev.
PERIODS = ("curr", "prev")
SCOPE_ARGUMENTS = [*MARKET_KEY, "as_of", "period_start"]
# Measures that are charted at daily granularity.
CHART_MEASURES = ("upd", "overall_impressions")


def build_period_sums(sum_cols: Iterable[str]) -> dict[str, str]:
    """Build per-period sum expressions for names like ``curr_upd``, ``prev_revenue`` and ``window_upd``.

    A sum is null if its period has no rows, which distinguishes missing data from a total of 0.
    """
    sum_exprs = {}
    for name in sum_cols:
        period, _, measure = name.partition("_")
        sum_exprs[name] = filtered_agg(
            f"sum({measure})", None if period == "window" else f"is_{period}"
        )
    return sum_exprs


class RequestScopes:
    """A table of requests, grouped into scopes.

    Attributes:
        arguments: The requests with a ``scope`` column, which is the lowest ``request_id`` in the scope.
        requests: The ``request_id``, ``scope`` and ``brand`` of each request.
        scopes: One row per ``scope``, with its ``SCOPE_ARGUMENTS``.
        subjects: One row per ``scope`` and requested ``brand``, with its ``SCOPE_ARGUMENTS``.
    """

    def __init__(
        self, requests: DataFrame, options: ReportOptions = ReportOptions()
    ) -> None:
        self.options = options
        self.spark = requests.sparkSession
        self.in_window = f"crawl_date >= {options.window_start} AND crawl_date <= as_of"
        scope_ids = requests.groupBy(*SCOPE_ARGUMENTS).agg(
            *named_columns(scope="min(request_id)")
        )
        self.arguments = materialize_for_joins(
            join_null_safe(requests, scope_ids, SCOPE_ARGUMENTS)
        )
        self.requests = self.arguments.select("request_id", "scope", "brand")
        self.scopes = self.arguments.filter("request_id = scope").select(
            "scope", *SCOPE_ARGUMENTS
        )
        self.subjects = self.arguments.select(
            "scope", "brand", *SCOPE_ARGUMENTS
        ).distinct()

    def in_scopes(self, market_df: DataFrame) -> DataFrame:
        """Join daily or per-span rows to the scopes on the market key, then apply ``in_periods``."""
        return self.in_periods(market_df.join(self.scopes, MARKET_KEY))

    def in_periods(self, df: DataFrame) -> DataFrame:
        """Filter to the report window and add period flags. Requires ``crawl_date``, ``as_of`` and ``period_start``."""
        return df.filter(self.in_window).selectExpr(
            "*",
            "coalesce(crawl_date >= period_start, false) AS is_curr",
            f"coalesce(crawl_date >= {self.options.previous_start} AND crawl_date < period_start, false) AS is_prev",
        )

    def current_weeks(self, weekly_df: DataFrame) -> DataFrame:
        """Filter to weeks that overlap the current period. Requires ``week``, ``as_of`` and ``period_start``."""
        first_day = f"greatest(period_start, {self.options.window_start})"
        return weekly_df.filter(
            f"period_start <= as_of AND week BETWEEN {week_start(first_day)} AND as_of"
        )

    def current_days(self, weekly_df: DataFrame, *sum_cols: str) -> DataFrame:
        """Unpivot the ``sum_cols`` of weekly rows into one row per ``crawl_date`` in the current period."""
        return self.in_periods(unpivot_weekdays(weekly_df, *sum_cols)).filter("is_curr")

    def sum_periods(
        self, market_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        """Compute and materialize ``sum_cols`` per scope and ``group_cols``; see ``build_period_sums``."""
        return materialize(
            self.in_scopes(market_df)
            .groupBy("scope", *group_cols)
            .agg(*named_columns(**build_period_sums(sum_cols)))
        )

    def per_request(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join rows to the requests on ``scope``."""
        return (
            prepare_for_skew_join(df)
            .join(self.requests.drop("brand"), "scope")
            .selectExpr("request_id", *columns)
        )

    def per_own_request(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join rows to the requests on ``scope`` and ``brand``."""
        return (
            prepare_for_skew_join(df)
            .join(self.requests, ["scope", "brand"])
            .selectExpr("request_id", *columns)
        )

    def section(self, array_specs: Mapping[str, ArraySpec]) -> DataFrame:
        """Return one row per ``request_id``, with a nested array column for each of ``array_specs``."""
        return with_nested_arrays(
            self.requests.select("request_id"), "request_id", array_specs
        )


class ReportBatch(RequestScopes):
    """The requests in ``tables.requests`` and the market views shared by the report sections.

    Creating a batch assigns scope IDs and prunes its ``tables`` using ``RequestBounds``.
    """

    def __init__(
        self, tables: Tables, options: ReportOptions = ReportOptions()
    ) -> None:
        _, self._extent = run_concurrently(
            tables.requests.sparkSession,
            partial(super().__init__, tables.requests, options),
            partial(RequestBounds, tables.requests, options.window_start),
        )
        self.tables = self._extent.narrow(tables)
        self._prepared_listings = None
        self._preparing = Lock()

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *extra_tables: str
    ) -> ReportBatch:
        """Create a batch from all stored requests, the market tables and any ``extra_tables``."""
        return cls(
            Tables.read(spark, data_dir, "requests", *MARKET_TABLES, *extra_tables)
        )

    def listings(self) -> DataFrame:
        """Return the ``market_listings`` of every scope, by ``sub_category``, with the columns of ``scopes``."""
        return self._listings.join(self.scopes, MARKET_KEY)

    def own_listings(self) -> DataFrame:
        """Return the ``market_listings`` of the brands requested in each scope, with the columns of ``scopes``."""
        return market_listings(self.tables).join(self.subjects, [*MARKET_KEY, "brand"])

    def observe(self, listings: DataFrame) -> DataFrame:
        """Join each scope's listings to the observations in its window, for results that need row-level data."""
        return self.in_periods(self._market_rows(listings))

    def observe_current(self, listings: DataFrame) -> DataFrame:
        """Like ``observe``, but limited to the current period to avoid scanning earlier dates."""
        first_day = f"greatest(period_start, {self.options.window_start})"
        observations = self._observations(first_day).filter(
            RequestBounds(self.scopes, first_day).condition("crawl_date")
        )
        return self.in_periods(
            join_listings(observations, listings).filter("crawl_date >= period_start")
        )

    def spans(
        self, listings: DataFrame, parts: Mapping[str, str], **group_exprs: str
    ) -> DataFrame:
        """Compute the partial aggregates ``parts`` per distinct row of ``listings`` and span with observations.

        ``crawl_date`` is set to the last observed date in the span. ``group_exprs`` adds further grouping keys.
        """
        return _aggregate_by_span(
            self._market_rows(listings),
            [*listings.columns, *named_columns(**group_exprs)],
            parts,
        )

    def sku_spans(self, parts: Mapping[str, str]) -> DataFrame:
        """Compute ``spans`` per market and SKU, regardless of brand and sub-category."""
        return self.spans(self._listings.select(*MARKET_KEY, "sku").distinct(), parts)

    def own_spans(self, parts: Mapping[str, str]) -> DataFrame:
        """Compute ``spans`` for the requested brands' listings, by ``sub_category``."""
        observations = self._market_rows(self._listings).join(
            self.arguments, [*MARKET_KEY, "brand"], "left_semi"
        )
        return _aggregate_by_span(observations, self._listings.columns, parts)

    def in_own_scopes(self, spans_df: DataFrame) -> DataFrame:
        """Like ``in_scopes``, but join each scope only to the spans of its requested brands."""
        return self.in_periods(spans_df.join(self.subjects, [*MARKET_KEY, "brand"]))

    def market_days(
        self, group_cols: Sequence[str], measures: Iterable[str]
    ) -> DataFrame:
        """Compute ``daily_sales`` for the requested markets, by ``brand``, ``sub_category``, both or neither."""
        return daily_sales(self._market_rows(self._listings), group_cols, measures)

    def market_spans(
        self,
        group_cols: Sequence[str],
        measures: Iterable[str],
        for_charts: bool = False,
    ) -> DataFrame:
        """Like ``market_days``, but aggregated per span, which produces far fewer rows.

        With ``for_charts``, current-period spans are split by ``week`` and also include the ``CHART_MEASURES``
        pivoted into ``weekday_columns``. Other spans have a null week.
        """
        observations = self._market_rows(
            self._listings, "period_start" if for_charts else None
        )
        if not for_charts:
            return _aggregate_by_span(
                observations,
                [*MARKET_KEY, *group_cols],
                {measure: weighted_market_sum(measure) for measure in measures},
            )
        chart_measures, other_measures = _split_chart_measures(measures)
        sum_exprs = {
            measure: weighted_market_sum(measure) for measure in other_measures
        }
        weekday_exprs = weekday_sums(
            **{measure: weighted_by_copies(measure) for measure in chart_measures}
        )
        return _with_week_totals(
            _aggregate_by_chart_span(
                observations, [*MARKET_KEY, *group_cols], sum_exprs | weekday_exprs
            ),
            chart_measures,
        )

    def chart_days(
        self, group_cols: Sequence[str], measures: Iterable[str]
    ) -> DataFrame:
        """Compute ``market_spans`` for charts, materialized because ``sum_periods`` reuses the result."""
        return materialize(self.market_spans(group_cols, measures, for_charts=True))

    def sales(self, group_cols: Sequence[str], sum_cols: Sequence[str]) -> DataFrame:
        """Compute ``sum_periods`` directly, for callers that do not need daily data."""
        return self.sum_periods(
            self.market_spans(group_cols, get_base_measures(sum_cols)),
            group_cols,
            sum_cols,
        )

    @property
    def _listings(self) -> DataFrame:
        """The prepared listings, initialized lazily under a lock so that concurrent jobs compute them only once."""
        with self._preparing:
            if self._prepared_listings is None:
                self._prepared_listings = self._prepare_listings()
            return self._prepared_listings

    def _market_rows(
        self, listings: DataFrame, daily_from: str | None = None
    ) -> DataFrame:
        return join_listings(
            self._observations(self.options.window_start, daily_from), listings
        )

    def _observations(self, first_day: str, daily_from: str | None = None) -> DataFrame:
        pruned_df = self.tables.observations.filter(
            self._extent.condition("crawl_date")
        )
        period_starts = self.options.previous_start, "period_start"
        return filter_to_requested_days(
            pruned_df, self.scopes, first_day, *period_starts, daily_from=daily_from
        )

    def _prepare_listings(self) -> DataFrame:
        return materialize_for_joins(self._requested_listings("sub_category"))

    def _requested_listings(self, *attributes: str) -> DataFrame:
        return market_listings(self.tables, *attributes).join(
            self.tables.requests, MARKET_KEY, "left_semi"
        )


class ProductBatch(ReportBatch):
    """A batch that also distinguishes products by title.

    Titles can be long, so they are excluded from the observation join and the ranking. ``title_order``, a title's
    rank within its listing, acts as a surrogate key until ``with_titles`` joins the titles back.
    """

    def product_spans(
        self, parts: Mapping[str, str], by_seller: bool = False
    ) -> DataFrame:
        """Materialize ``spans`` for all listings in the requested markets, with ``sub_category`` and ``title_order``.

        With ``by_seller``, a requested brand's listing has one row per ``seller`` that held its buy box.
        """
        seller_exprs = (
            {"seller": f"IF(is_requested, {normalize_name('buybox')}, NULL)"}
            if by_seller
            else {}
        )
        return materialize(
            self.spans(
                self._listings.drop("sku_title", "place"), parts, **seller_exprs
            ).drop("is_requested")
        )

    def product_days(
        self, parts: Mapping[str, str], measures: Iterable[str]
    ) -> DataFrame:
        """Compute ``product_spans`` split by ``week`` for charts, with sums of ``measures``.

        The ``CHART_MEASURES`` appear only as ``weekday_columns``. Rows are co-located by market so that downstream
        partial aggregation reduces the shuffle size. A large market is still split across tasks.
        """
        listings = self._listings.drop("sku_title", "place", "is_requested")
        chart_measures, other_measures = _split_chart_measures(measures)
        sum_exprs = {measure: f"sum({measure})" for measure in other_measures}
        weekday_exprs = weekday_sums(**{measure: measure for measure in chart_measures})
        observations = self._market_rows(listings, "period_start")
        spans_df = _aggregate_by_chart_span(
            observations, listings.columns, {**sum_exprs, **parts, **weekday_exprs}
        )
        return materialize(spans_df.hint("rebalance", *MARKET_KEY))

    def requested_spans(self, parts: Mapping[str, str]) -> DataFrame:
        """Compute ``product_spans`` by seller for the requested brands only. Other listings are never shuffled."""
        listings = self._listings.filter("is_requested").drop(
            "sku_title", "place", "is_requested"
        )
        observations = join_listings(
            filter_to_listings(self._observations(self.options.window_start), listings),
            listings,
        )
        return materialize(
            _aggregate_by_span(
                observations,
                [*listings.columns, *named_columns(seller=normalize_name("buybox"))],
                parts,
            )
        )

    @cached_property
    def most_products(self) -> int:
        """An upper bound on the number of products in the largest requested market."""
        return (
            self._listings.groupBy(*MARKET_KEY)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )

    def with_titles(self, df: DataFrame) -> DataFrame:
        """Replace ``title_order`` with ``sku_title``. Requires the market key and ``sku``."""
        join_keys = [*MARKET_KEY, "sku", "title_order"]
        return df.join(
            self._listings.filter("place = title_order").select(
                *join_keys, "sku_title"
            ),
            join_keys,
        ).drop("title_order")

    def _prepare_listings(self) -> DataFrame:
        partition_clause = f"PARTITION BY {', '.join(LISTING_KEY)}, category"
        title_window = f"OVER ({partition_clause} ORDER BY sku_title NULLS LAST)"
        window_cols = named_columns(
            title_order=f"rank() {title_window}",
            place=f"row_number() {title_window}",
            is_requested=f"count(count) OVER ({partition_clause}) > 0",
        )
        requested_brands = self.tables.requests.groupBy(*MARKET_KEY, "brand").count()
        listings = self._requested_listings("sku_title", "sub_category").join(
            requested_brands, [*MARKET_KEY, "brand"], "left"
        )
        return materialize_for_joins(listings.select("*", *window_cols).drop("count"))


def get_base_measures(sum_cols: Iterable[str]) -> list[str]:
    """Return the distinct measures in period sum names, e.g. ``upd`` for ``curr_upd``."""
    return list(dict.fromkeys(name.partition("_")[2] for name in sum_cols))


def as_chart_days(
    product_days: DataFrame, group_cols: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Convert ``product_days`` into a substitute for ``chart_days`` that aggregates to the same totals."""
    chart_measures, other_measures = _split_chart_measures(measures)
    weighted_cols = named_columns(
        **{
            measure: f"coalesce({weighted_by_copies(measure)}, 0)"
            for measure in other_measures
        }
    )
    weekday_cols = named_columns(
        **{name: weighted_by_copies(name) for name in weekday_columns(*chart_measures)}
    )
    return _with_week_totals(
        product_days.select(
            *MARKET_KEY,
            *group_cols,
            "week",
            *weighted_cols,
            *weekday_cols,
            "crawl_date",
        ),
        chart_measures,
    )


def _split_chart_measures(measures: Iterable[str]) -> tuple[list[str], list[str]]:
    names = list(measures)
    return [name for name in names if name in CHART_MEASURES], [
        name for name in names if name not in CHART_MEASURES
    ]


def _with_week_totals(spans_df: DataFrame, chart_measures: Sequence[str]) -> DataFrame:
    return spans_df.select(
        "*",
        *named_columns(**{measure: week_total(measure) for measure in chart_measures}),
    )


def _aggregate_by_chart_span(
    df: DataFrame, group_cols: Sequence[str], parts: Mapping[str, str]
) -> DataFrame:
    """Aggregate by span and week. Uncharted dates need no daily detail, so get a null ``week`` and ``weekday`` 0."""
    week_cols = named_columns(
        week=f"IF(is_charted, {week_start('crawl_date')}, NULL)",
        weekday="IF(is_charted, weekday(crawl_date), 0)",
    )
    return _aggregate_by_span(df.select("*", *week_cols), [*group_cols, "week"], parts)


def _aggregate_by_span(
    df: DataFrame, group_cols: Sequence[str | Column], parts: Mapping[str, str]
) -> DataFrame:
    return (
        df.groupBy(*group_cols, "span")
        .agg(*named_columns(**parts, crawl_date="max(crawl_date)"))
        .drop("span")
    )

"""Report section 1: compare the brand with its whole category.

``sales_df`` is the output of ``ReportBatch.sales`` grouped by ``brand``; ``chart_df`` is the output of ``chart_days``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelflens.functions.arithmetic import percent
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.market import MARKET_KEY, roll_up_daily_sums
from shelflens.operators.nesting import ArraySpec, to_json_columns
from shelflens.operators.rivals import find_top_competitors
from shelflens.plans.report.batch import (
    SCOPE_ARGUMENTS,
    ReportBatch,
    RequestScopes,
    get_base_measures,
)
from shelflens.plans.report.quality import (
    QUALITY_FIELDS,
    compute_brand_quality,
    compute_listing_scores,
)
from shelflens.session import run_concurrently
from shelflens.sources.workspace import materialize

UNITS, IMPRESSIONS = "upd", "overall_impressions"

# Share fields in report order, each mapped to the period sum it is computed from.
MARKET_SHARE = {
    "curr_ms_value": "curr_revenue",
    "prev_ms_value": "prev_revenue",
    "curr_ms_vol": "curr_upd",
    "prev_ms_vol": "prev_upd",
}
SHARE_OF_VOICE = {
    "curr_paid_sov": "curr_paid_impressions",
    "curr_org_sov": "curr_organic_impressions",
    "prev_paid_sov": "prev_paid_impressions",
    "prev_org_sov": "prev_organic_impressions",
}
HEADLINE_SHARES = MARKET_SHARE | SHARE_OF_VOICE
CATEGORY_SUMS = [*HEADLINE_SHARES.values(), f"window_{UNITS}", f"window_{IMPRESSIONS}"]

# Output field names for each measure's daily sum: (brand level, market level).
_DAILY_FIELDS = {
    UNITS: ("day_upd", "total_units"),
    IMPRESSIONS: ("day_impressions", "total_impressions"),
}
_BRAND_DAY_KEY = ["crawl_date", "brand"]


def compute_brand_shares(
    batch: RequestScopes, sales_df: DataFrame, share_fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per request with its brand's percentage of the market for each of ``share_fields``.

    Listings without a brand count towards the market total. A request without sales gets zeros.
    """
    market_totals = sales_df.groupBy("scope").agg(
        *named_columns(
            **{f"all_{name}": f"sum({name})" for name in share_fields.values()}
        )
    )
    share_cols = named_columns(
        **{field: percent(name, f"all_{name}") for field, name in share_fields.items()}
    )
    joined_df = batch.requests.join(sales_df, ["scope", "brand"], "left").join(
        prepare_for_skew_join(market_totals), "scope", "left"
    )
    return joined_df.select("request_id", *share_cols)


def get_top_rivals(
    batch: ReportBatch, sales_df: DataFrame, *measures: str
) -> DataFrame:
    """Return each request's top competitors per ``measure``, ranked over the whole report window.

    The output includes ``ranks``, ``scope`` and the scope's arguments.
    """
    stack_args = ", ".join(f"'{measure}', window_{measure}" for measure in measures)
    brand_totals = sales_df.selectExpr(
        "scope", "brand", f"stack({len(measures)}, {stack_args}) AS (measure, strength)"
    )
    rivals_df = find_top_competitors(
        _get_requested_brands(batch, measures),
        brand_totals,
        ["scope", "measure"],
        batch.options.rivals,
    )
    return rivals_df.selectExpr(
        "request_id", "scope", *SCOPE_ARGUMENTS, "measure", "rival AS brand", "ranks"
    )


def compute_daily_trend(
    batch: ReportBatch, chart_df: DataFrame, rivals_df: DataFrame, *measures: str
) -> DataFrame:
    """Compute current-period daily sums per ``measure`` for the brand, its rivals and the market, without gap filling."""
    brand_sums = roll_up_daily_sums(
        chart_df,
        ["brand"],
        **{_DAILY_FIELDS[measure][0]: measure for measure in measures},
    )
    market_sums = roll_up_daily_sums(
        chart_df, [], **{_DAILY_FIELDS[measure][1]: measure for measure in measures}
    )
    displayed_sums = batch.current_weeks(
        brand_sums.join(
            _get_displayed_brands(batch, rivals_df, measures), [*MARKET_KEY, "brand"]
        )
    )
    fields = [field for measure in measures for field in _DAILY_FIELDS[measure]]
    return batch.current_days(
        displayed_sums.join(prepare_for_skew_join(market_sums), [*MARKET_KEY, "week"]),
        *fields,
    )


def compute_brand_growth(
    batch: ReportBatch, sales_df: DataFrame, rivals_df: DataFrame
) -> DataFrame:
    """Compute period-over-period unit growth for the brand and its rivals.

    A period without rows means missing data rather than zero sales, so the brand's change is reported as 0.
    """
    displayed_brands = _get_displayed_brands(
        batch, rivals_df.filter(f"measure = '{UNITS}'"), [UNITS]
    )
    return sales_df.join(displayed_brands, ["scope", "brand"]).selectExpr(
        "request_id",
        "brand",
        "coalesce(curr_upd, 0) AS current_upd",
        "coalesce(prev_upd, 0) AS prev_upd",
        f"{percent('curr_upd - prev_upd', 'prev_upd')} AS brand_change",
    )


def build_brand_waterfall(growth_df: DataFrame) -> DataFrame:
    """Build the growth waterfall, which starts and ends at 100 with 'others' as the balancing step."""
    return growth_df.selectExpr(
        "request_id",
        "100 AS cat_curr_value",
        "100 AS cat_prev_value",
        "brand",
        "brand_change",
        "'others' AS other_brands",
        "CAST(-sum(brand_change) OVER (PARTITION BY request_id) AS DECIMAL(15, 2)) AS ms_others",
    )


def _get_requested_brands(batch: ReportBatch, measures: Sequence[str]) -> DataFrame:
    measure_col = explode(lit(list(measures))).alias("measure")
    return batch.arguments.select(
        "request_id", "scope", *SCOPE_ARGUMENTS, measure_col, "brand"
    )


def _get_displayed_brands(
    batch: ReportBatch, rivals_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return rivals_df.drop("ranks").unionByName(_get_requested_brands(batch, measures))


def build_category_arrays(
    batch: ReportBatch, chart_df: DataFrame, scores_df: DataFrame
) -> dict[str, ArraySpec]:
    """Build the section's eight array specs, with the names and order that downstream consumers expect."""
    sales_df = batch.sum_periods(chart_df, ["brand"], CATEGORY_SUMS)
    rivals_df = materialize(get_top_rivals(batch, sales_df, UNITS, IMPRESSIONS))
    shares_df = compute_brand_shares(batch, sales_df, HEADLINE_SHARES)
    trends_df = compute_daily_trend(batch, chart_df, rivals_df, UNITS, IMPRESSIONS)
    waterfall_df = build_brand_waterfall(
        compute_brand_growth(batch, sales_df, rivals_df)
    )

    def build_ranks_spec(measure: str) -> ArraySpec:
        return ArraySpec(
            rivals_df, ["brand", "ranks"], ["ranks", "brand"], f"measure = '{measure}'"
        )

    def build_trend_spec(measure: str) -> ArraySpec:
        return ArraySpec(
            trends_df,
            [*_BRAND_DAY_KEY, *_DAILY_FIELDS[measure]],
            _BRAND_DAY_KEY,
            f"measure = '{measure}'",
        )

    return {
        "sec1_ms_discreet_values": ArraySpec(shares_df, list(MARKET_SHARE)),
        "sec1_sov_discreet_values": ArraySpec(shares_df, list(SHARE_OF_VOICE)),
        "sec1_ms_top_brand_ranks": build_ranks_spec(UNITS),
        "sec1_ms_date_wise_brands": build_trend_spec(UNITS),
        "sec1_sov_top_brand_ranks": build_ranks_spec(IMPRESSIONS),
        "sec1_sov_date_wise_brands": build_trend_spec(IMPRESSIONS),
        "category_waterfall_data": ArraySpec(
            waterfall_df, waterfall_df.columns[1:], ["brand"]
        ),
        "section3_cte_dq_data": ArraySpec(
            compute_brand_quality(batch, scores_df), list(QUALITY_FIELDS)
        ),
    }


def _aggregate_window_days(
    batch: ReportBatch, group_cols: list[str], *columns: str
) -> DataFrame:
    requests = batch.arguments.drop("brand")
    daily_df = (
        batch.market_days(group_cols, [UNITS, IMPRESSIONS])
        .join(requests, MARKET_KEY)
        .filter(batch.in_window)
    )
    return daily_df.selectExpr("request_id", "crawl_date", *group_cols, *columns)


def _get_request_rivals(batch: ReportBatch, measure: str) -> DataFrame:
    sales_df = batch.sales(["brand"], [f"window_{measure}"])
    return get_top_rivals(batch, sales_df, measure).select(
        "request_id", "brand", "ranks"
    )


def _compute_request_trend(batch: ReportBatch, measure: str) -> DataFrame:
    chart_df = batch.chart_days(["brand"], [measure])
    rivals_df = get_top_rivals(
        batch, batch.sum_periods(chart_df, ["brand"], [f"window_{measure}"]), measure
    )
    return compute_daily_trend(batch, chart_df, rivals_df, measure).select(
        "request_id", *_BRAND_DAY_KEY, *_DAILY_FIELDS[measure]
    )


def _compute_request_growth(batch: ReportBatch) -> DataFrame:
    sales_df = batch.sales(["brand"], ["curr_upd", "prev_upd", "window_upd"])
    return compute_brand_growth(batch, sales_df, get_top_rivals(batch, sales_df, UNITS))


def run_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units and impressions for each report's whole market."""
    batch = ReportBatch.read(spark, data_dir)
    return _aggregate_window_days(
        batch, [], f"{UNITS} AS total_units", f"{IMPRESSIONS} AS total_impressions"
    )


def run_brand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units and impressions for every brand in each report's market."""
    batch = ReportBatch.read(spark, data_dir)
    return _aggregate_window_days(
        batch, ["brand"], f"{UNITS} AS day_upd", f"{IMPRESSIONS} AS day_impressions"
    )


def run_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's share of its category by revenue and by units, for both periods."""
    batch = ReportBatch.read(spark, data_dir)
    return compute_brand_shares(
        batch, batch.sales(["brand"], list(MARKET_SHARE.values())), MARKET_SHARE
    )


def run_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's share of its category's paid and organic impressions, for both periods."""
    batch = ReportBatch.read(spark, data_dir)
    return compute_brand_shares(
        batch, batch.sales(["brand"], list(SHARE_OF_VOICE.values())), SHARE_OF_VOICE
    )


def run_top_rivals_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's top three rivals by units, including ties."""
    return _get_request_rivals(ReportBatch.read(spark, data_dir), UNITS)


def run_top_rivals_by_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's top three rivals by impressions, including ties."""
    return _get_request_rivals(ReportBatch.read(spark, data_dir), IMPRESSIONS)


def run_units_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units for the brand and its rivals, with market totals."""
    return _compute_request_trend(ReportBatch.read(spark, data_dir), UNITS)


def run_impressions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily impressions for the brand and its rivals, with market totals."""
    return _compute_request_trend(ReportBatch.read(spark, data_dir), IMPRESSIONS)


def run_brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period-over-period unit growth for the brand and its rivals."""
    batch = ReportBatch.read(spark, data_dir)
    return batch.arguments.select("request_id", "category").join(
        _compute_request_growth(batch), "request_id"
    )


def run_brand_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth of the brand and its rivals as steps of a waterfall chart."""
    return build_brand_waterfall(
        _compute_request_growth(ReportBatch.read(spark, data_dir))
    )


def run_category_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build section 1 of each report: shares, rivals, trends, waterfall and listing quality."""
    batch = ReportBatch.read(spark, data_dir)
    chart_df, scores_df = run_concurrently(
        spark,
        lambda: batch.chart_days(["brand"], get_base_measures(CATEGORY_SUMS)),
        lambda: materialize(compute_listing_scores(batch)),
    )
    return to_json_columns(
        batch.section(build_category_arrays(batch, chart_df, scores_df)), "request_id"
    )

"""Report section 2: the brand's top-selling sub-categories.

``sales_df`` is the output of ``aggregate_subcategory_sales``, and ``top_df`` of ``get_top_subcategories``.
Sub-category values are not normalized. Null counts as a sub-category and can rank among the top ones,
but no further detail is reported for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent, total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import (
    join_null_safe,
    prepare_for_skew_join,
    with_group_aggregates,
)
from shelflens.operators.market import MARKET_KEY, roll_up_daily_sums
from shelflens.operators.nesting import ArraySpec, to_json_columns
from shelflens.operators.ranking import top_n_with_ties, top_n_rows
from shelflens.operators.weeks import weekday_columns
from shelflens.plans.report.batch import PERIODS, ReportBatch
from shelflens.plans.report.category import compute_brand_shares
from shelflens.plans.report.quality import (
    QUALITY_FIELDS,
    compute_listing_scores,
    compute_weighted_quality,
)
from shelflens.session import run_concurrently
from shelflens.sources.workspace import materialize

SUBCATEGORY_SUMS = ["curr_upd", "prev_upd"]
SUBCATEGORY_BRAND_KEY = ["sub_category", "brand"]

_SUBCATEGORY_KEY = ["scope", "sub_category"]
_WATERFALL_FIELDS = [
    "cat_curr_value",
    "cat_prev_value",
    "sub_category",
    "subcat_curr_value",
    "subcat_prev_value",
]


def aggregate_subcategory_sales(batch: ReportBatch) -> DataFrame:
    """Sum current- and previous-period units by scope, sub-category and brand."""
    return batch.sales(SUBCATEGORY_BRAND_KEY, SUBCATEGORY_SUMS)


def compute_subcategory_units(batch: ReportBatch, sales_df: DataFrame) -> DataFrame:
    """Return units and unit shares for both periods, one row per request and sub-category in its market.

    ``own_curr`` is the requested brand's units. ``all_curr`` is the total across all brands, or null if
    the period has no rows. ``subcat_curr_value`` is ``own_curr`` as a percentage of ``all_curr``.
    """
    totals_df = batch.requests.join(_sum_units_by_subcategory(sales_df), "scope")
    return _with_shares(
        join_null_safe(
            totals_df,
            sales_df.filter("brand IS NOT NULL"),
            [*_SUBCATEGORY_KEY, "brand"],
            "left",
        )
    )


def get_top_subcategories(batch: ReportBatch, sales_df: DataFrame) -> DataFrame:
    """Return the top ``compute_subcategory_units`` rows by the brand's current units, ranked in ``place``.

    Sub-categories with zero units are eligible. To avoid joining each brand to every sub-category, only the
    first N names are added as candidates: those where the brand has no rows tie at 0 and are ordered by name.
    A brand is joined to all names only if product returns make its units negative in one of the first N.
    """
    top_n = batch.options.subcategories
    totals_df = _sum_units_by_subcategory(sales_df)
    subcategories_df = totals_df.select(*_SUBCATEGORY_KEY)
    brand_sales_df = batch.requests.join(sales_df, ["scope", "brand"])
    first_by_name_df = prepare_for_skew_join(
        top_n_rows(subcategories_df, ["scope"], "sub_category NULLS LAST", top_n)
    )
    fallback_requests_df = (
        brand_sales_df.filter("curr_upd < 0")
        .join(first_by_name_df, _SUBCATEGORY_KEY, "left_semi")
        .select(*batch.requests.columns)
    )
    candidates_df = (
        brand_sales_df.unionByName(
            batch.requests.join(first_by_name_df, "scope"), allowMissingColumns=True
        )
        .unionByName(
            fallback_requests_df.join(subcategories_df, "scope"),
            allowMissingColumns=True,
        )
        .groupBy("request_id", "brand", *_SUBCATEGORY_KEY)
        .agg(*named_columns(**{name: total(name) for name in SUBCATEGORY_SUMS}))
    )
    top_df = top_n_rows(
        candidates_df, ["request_id"], "curr_upd DESC, sub_category NULLS LAST", top_n
    )
    return _with_shares(join_null_safe(top_df, totals_df, _SUBCATEGORY_KEY))


def _sum_units_by_subcategory(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(*_SUBCATEGORY_KEY).agg(
        *named_columns(all_curr="sum(curr_upd)", all_prev="sum(prev_upd)")
    )


def _with_shares(units_df: DataFrame) -> DataFrame:
    brand_unit_exprs = {
        f"own_{period}": f"coalesce({period}_upd, 0)" for period in PERIODS
    }
    share_exprs = {
        f"subcat_{period}_value": percent(f"{period}_upd", f"all_{period}")
        for period in PERIODS
    }
    return units_df.select("*", *named_columns(**brand_unit_exprs, **share_exprs)).drop(
        *SUBCATEGORY_SUMS
    )


def compute_subcategory_daily(
    batch: ReportBatch, top_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Sum current-period daily units across all brands in each top sub-category. Missing dates are not filled."""
    totals_df = batch.current_weeks(
        roll_up_daily_sums(daily_df, ["sub_category"], day_upd="upd").join(
            batch.scopes, MARKET_KEY
        )
    )
    weekly_df = _join_top_subcategories(
        top_df, totals_df, "as_of", "period_start", "week", *weekday_columns("day_upd")
    )
    return batch.current_days(weekly_df, "day_upd").select(
        "request_id", "sub_category", "crawl_date", "day_upd"
    )


def compute_subcategory_brand_share(
    top_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Compute current-period units and share per brand in the top sub-categories, including the null brand."""
    columns = ["brand", "curr_upd AS brand_vol", "sub_cat_vol", "sub_cat_brand_percent"]
    return _join_top_subcategories(top_df, _compute_current_shares(sales_df), *columns)


def get_subcategory_leaders(
    batch: ReportBatch, top_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return the leading brands in each top sub-category. Ties are based on the share as displayed."""
    leaders_df = top_n_with_ties(
        _compute_current_shares(sales_df),
        _SUBCATEGORY_KEY,
        "sub_cat_brand_percent DESC",
        batch.options.leaders,
    )
    return _join_top_subcategories(
        top_df,
        leaders_df,
        "brand",
        "sub_cat_brand_percent",
        "CAST(level AS BIGINT) AS brand_rank",
    )


def _compute_current_shares(sales_df: DataFrame) -> DataFrame:
    brand_sales_df = with_group_aggregates(
        sales_df.filter("curr_upd IS NOT NULL"),
        _SUBCATEGORY_KEY,
        sub_cat_vol="sum(curr_upd)",
    )
    return brand_sales_df.select(
        "*", *named_columns(sub_cat_brand_percent=percent("curr_upd", "sub_cat_vol"))
    )


def _join_top_subcategories(
    top_df: DataFrame, df: DataFrame, *columns: str
) -> DataFrame:
    top_keys_df = top_df.select("request_id", *_SUBCATEGORY_KEY)
    return (
        prepare_for_skew_join(df)
        .join(top_keys_df, _SUBCATEGORY_KEY)
        .selectExpr("request_id", "sub_category", *columns)
    )


def build_subcategory_waterfall(
    batch: ReportBatch, top_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return sub-category and category unit shares for the top sub-categories with current-period data."""
    brand_sales_df = sales_df.groupBy("scope", "brand").agg(
        *named_columns(**{name: total(name) for name in SUBCATEGORY_SUMS})
    )
    category_shares_df = compute_brand_shares(
        batch,
        prepare_for_skew_join(brand_sales_df),
        {"cat_curr_value": "curr_upd", "cat_prev_value": "prev_upd"},
    )
    subcategory_shares_df = top_df.filter(
        "all_curr IS NOT NULL AND sub_category IS NOT NULL"
    )
    return subcategory_shares_df.join(category_shares_df, "request_id").select(
        "request_id", *_WATERFALL_FIELDS
    )


def compute_subcategory_quality(top_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute the brand's quality scores in the top sub-categories where it has listings."""
    quality_df = top_df.join(
        prepare_for_skew_join(compute_weighted_quality(scores_df, "sub_category")),
        [*_SUBCATEGORY_KEY, "brand"],
    )
    return quality_df.select("request_id", "sub_category", *QUALITY_FIELDS)


def build_subcategory_arrays(
    batch: ReportBatch, daily_df: DataFrame, scores_df: DataFrame
) -> dict[str, ArraySpec]:
    """Build the section's five array specs. Downstream consumers depend on their names and order."""
    sales_df = batch.sum_periods(daily_df, SUBCATEGORY_BRAND_KEY, SUBCATEGORY_SUMS)
    top_df = materialize(get_top_subcategories(batch, sales_df))
    return {
        "subcat_waterfall_data": ArraySpec(
            build_subcategory_waterfall(batch, top_df, sales_df),
            fields=_WATERFALL_FIELDS,
            order=["sub_category"],
        ),
        "section2_subcat_firstbox": ArraySpec(
            top_df,
            fields=[
                "sub_category AS name",
                "subcat_curr_value AS curr_market_share_by_volume",
                "subcat_prev_value AS prev_market_share_by_volume",
            ],
            order=["place"],
        ),
        "section2_subcat_firstbox_datechart": ArraySpec(
            compute_subcategory_daily(batch, top_df, daily_df),
            fields=["sub_category", "crawl_date", "day_upd"],
            order=["sub_category", "crawl_date"],
        ),
        "sec2_brand_wise_rank": ArraySpec(
            get_subcategory_leaders(batch, top_df, sales_df),
            fields=["sub_category", "brand", "sub_cat_brand_percent AS brand_percent"],
            order=["sub_category", "brand_rank", "brand"],
        ),
        "dq_sub_cat": ArraySpec(
            compute_subcategory_quality(top_df, scores_df),
            fields=["sub_category", *QUALITY_FIELDS],
            order=["sub_category"],
        ),
    }


def run_subcategory_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand's unit share in every sub-category for both periods."""
    batch = ReportBatch.read(spark, data_dir)
    units_df = compute_subcategory_units(batch, aggregate_subcategory_sales(batch))
    return units_df.select(
        "request_id", "sub_category", "subcat_curr_value", "subcat_prev_value"
    )


def run_top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's top three sub-categories by units sold, with its share of each."""
    batch = ReportBatch.read(spark, data_dir)
    return get_top_subcategories(batch, aggregate_subcategory_sales(batch)).selectExpr(
        "request_id",
        "sub_category",
        "own_curr AS curr_vol",
        "subcat_curr_value AS curr_ms_share",
        "subcat_prev_value AS prev_ms_share",
        "coalesce(all_curr, 0) AS total_subcat_upd",
    )


def run_subcategory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily units across all brands in each of the brand's top sub-categories."""
    batch = ReportBatch.read(spark, data_dir)
    daily_df = batch.chart_days(SUBCATEGORY_BRAND_KEY, ["upd"])
    sales_df = batch.sum_periods(daily_df, SUBCATEGORY_BRAND_KEY, SUBCATEGORY_SUMS)
    return compute_subcategory_daily(
        batch, get_top_subcategories(batch, sales_df), daily_df
    )


def run_subcategory_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every brand's units and share in the requested brand's top sub-categories."""
    batch = ReportBatch.read(spark, data_dir)
    sales_df = aggregate_subcategory_sales(batch)
    return compute_subcategory_brand_share(
        get_top_subcategories(batch, sales_df), sales_df
    )


def run_subcategory_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands, including ties, in each of the requested brand's top sub-categories."""
    batch = ReportBatch.read(spark, data_dir)
    sales_df = aggregate_subcategory_sales(batch)
    return get_subcategory_leaders(
        batch, get_top_subcategories(batch, sales_df), sales_df
    )


def run_subcategory_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand's unit share in its top sub-categories alongside its category share."""
    batch = ReportBatch.read(spark, data_dir)
    sales_df = aggregate_subcategory_sales(batch)
    return build_subcategory_waterfall(
        batch, get_top_subcategories(batch, sales_df), sales_df
    )


def run_subcategory_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand's five listing-quality scores in each of its top sub-categories."""
    batch = ReportBatch.read(spark, data_dir)
    sales_df, scores_df = run_concurrently(
        spark,
        lambda: aggregate_subcategory_sales(batch),
        lambda: materialize(compute_listing_scores(batch)),
    )
    return compute_subcategory_quality(
        get_top_subcategories(batch, sales_df), scores_df
    )


def run_subcategory_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build section 2 of each report: the top sub-categories with shares, leading brands and quality scores."""
    batch = ReportBatch.read(spark, data_dir)
    daily_df, scores_df = run_concurrently(
        spark,
        lambda: batch.chart_days(SUBCATEGORY_BRAND_KEY, ["upd"]),
        lambda: materialize(compute_listing_scores(batch)),
    )
    return to_json_columns(
        batch.section(build_subcategory_arrays(batch, daily_df, scores_df)),
        "request_id",
    )

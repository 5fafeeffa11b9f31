"""Test that daily chart data is packed into one row per week for shuffling."""

from __future__ import annotations

from datetime import date

import pytest

from shelflens.plans.report.batch import ProductBatch, as_chart_days
from shelflens.plans.report.category import compute_daily_trend, get_top_rivals
from tests.rows import create_tables
from tests.stages import measured, generate_single_shop_tables
from tests.worked_case import build_example_rows


def test_shuffles_fewer_than_one_row_per_listing_per_current_period_day(spark):
    batch = ProductBatch(generate_single_shop_tables(spark, 200, 14, upd="1"))

    with measured(spark) as stages:
        chart_rows = as_chart_days(
            batch.product_days({}, ["upd"]), [], ["upd"]
        ).collect()

    assert sum(row.upd for row in chart_rows) == 200 * 14
    assert max(stage.rows_shuffled for stage in stages) < 200 * 7


@pytest.mark.parametrize("by_product", [False, True])
def test_trend_preserves_gaps_nulls_and_duplicates_across_week_boundary(
    spark, by_product
):
    rows_by_table = (
        build_example_rows()
    )  # The current period runs from Wednesday 26 April to Tuesday 2 May
    daily_sales = [
        ((4, 25), 9),
        ((4, 26), None),
        ((4, 30), 3),
        ((4, 30), 3),
        ((5, 1), -1),
        ((5, 3), 9),
        (None, 9),
    ]
    base_row = rows_by_table["observations"][0]
    rows_by_table["observations"] = [
        base_row | {"crawl_date": month_day and date(2023, *month_day), "upd": units}
        for month_day, units in daily_sales
    ]
    rows_by_table["observations"].append(
        base_row | {"sku": None, "crawl_date": date(2023, 4, 27)}
    )
    rows_by_table["brands"] *= 2
    batch = ProductBatch(create_tables(spark, rows_by_table))
    if by_product:
        chart_days_df = as_chart_days(
            batch.product_days({}, ["upd"]), ["brand"], ["upd"]
        )
    else:
        chart_days_df = batch.chart_days(["brand"], ["upd"])
    rivals_df = get_top_rivals(
        batch, batch.sum_periods(chart_days_df, ["brand"], ["window_upd"]), "upd"
    )

    trend = (
        compute_daily_trend(batch, chart_days_df, rivals_df, "upd")
        .select("crawl_date", "day_upd", "total_units")
        .collect()
    )

    assert sorted(trend) == [
        (date(2023, 4, 26), 0, 0),
        (date(2023, 4, 30), 12, 12),
        (date(2023, 5, 1), -2, -2),
    ]

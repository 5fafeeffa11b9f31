"""Test small scenarios against hand-calculated results. All names and values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shelflens.plans.brands.drilldown import compute_revenue_bridge
from shelflens.plans.brands.history import compute_market_concentration
from shelflens.plans.ingest.spelling import find_brand_spelling_variants
from shelflens.plans.listings.buybox import detect_buybox_takeovers
from shelflens.plans.listings.prices import compute_promotion_lift
from shelflens.plans.listings.stockouts import find_stockout_episodes
from shelflens.plans.report.batch import ReportBatch
from tests.rows import create_source_df, create_tables
from tests.worked_case import build_example_rows

LISTING = {"client_id": 1, "channel_id": 1, "sku": "A1"}


def day(day_of_month):
    return date(2025, 1, day_of_month)


def build_daily_observations(**columns):
    """Build observations for one listing on consecutive days starting on 1 January."""
    daily_values = enumerate(zip(*columns.values()), start=1)
    return [
        LISTING | {"crawl_date": day(day_of_month)} | dict(zip(columns, values))
        for day_of_month, values in daily_values
    ]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.drop(*LISTING).collect()))


def test_null_availability_does_not_end_stockout(spark):
    availability = [
        "unavailable",
        None,
        "unavailable",
        "Unavailable",
        "available",
        "unavailable",
    ]
    episodes_df = find_stockout_episodes(
        create_source_df(
            spark, "observations", build_daily_observations(availability=availability)
        )
    )
    assert collect_sorted_rows(episodes_df) == [
        (day(1), day(3), 2, day(4)),
        (day(6), day(6), 1, None),
    ]


def test_promotion_requires_large_temporary_price_drop(spark):
    rows = build_daily_observations(
        price=[20, 20, 15, None, 15, 20, 19, 20, 10], upd=[3, 5, 9, 99, 11, 4, 4, 4, 50]
    )
    assert collect_sorted_rows(
        compute_promotion_lift(create_source_df(spark, "observations", rows))
    ) == [(day(3), day(5), 15, 20, 25, 10, 4, 150)]


def test_buybox_takeover_requires_previous_authorized_seller(spark):
    rows = build_daily_observations(
        buybox=[
            "Reseller",
            " ACME Store",
            "Reseller",
            None,
            "",
            "Acme Store",
            "Reseller",
        ],
        price=[5, 20, 18, 1, 15, None, 22],
    )
    takeovers_df = detect_buybox_takeovers(
        create_tables(spark, build_example_rows() | {"observations": rows})
    )
    assert collect_sorted_rows(takeovers_df) == [
        (day(3), day(5), 2, day(6), 20, 15, 25),
        (day(7), day(7), 1, None, 20, 22, -10),
    ]


def test_revenue_bridge_reconciles(spark):
    """A1 grows from 10 units (revenue 100) to 20 units (revenue 170), and A2 adds 60 in new revenue."""
    rows_by_table = build_example_rows()
    rows_by_table["observations"][1]["revenue"] = 90
    assert compute_revenue_bridge(
        ReportBatch(create_tables(spark, rows_by_table))
    ).collect() == [(1, 100, 100, -30, 60, 0, 230)]


def test_weekly_market_concentration_with_three_brands(spark):
    week = (
        compute_market_concentration(create_tables(spark, build_example_rows()))
        .filter("week_start = '2023-04-24'")
        .first()
    )
    assert (week.brands, week.leader, week.leader_share) == (
        3,
        "bolt",
        Decimal("79.37"),
    )
    assert week.hhi == pytest.approx(10_000 * (1000**2 + 220**2 + 40**2) / 1260**2)


def test_spelling_variants_differ_by_one_code_point(spark):
    names = ["Acme", " ACME", "acne", "accme", "amce", "ac😀e", "acm"]
    variants_df = find_brand_spelling_variants(
        create_source_df(
            spark, "brands", [{"client_id": 1, "brand": name} for name in names]
        )
    )
    assert collect_sorted_rows(variants_df) == [
        ("acme", "accme", 2, 1),
        ("acme", "acne", 2, 1),
        ("acme", "ac😀e", 2, 1),
        ("acne", "ac😀e", 1, 1),
    ]

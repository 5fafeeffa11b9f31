"""Edge cases for each job, checked against hand-computed values. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelflens.plans.brands import drilldown, history
from shelflens.plans.brands.reviews import extract_review_phrases
from shelflens.plans.channels.matches import find_cross_channel_matches
from shelflens.plans.channels.profiles import find_top_sellers
from shelflens.plans.ingest.audit import audit_table
from shelflens.plans.ingest.coverage import (
    compute_crawl_coverage,
    compute_market_coverage,
)
from shelflens.plans.ingest.master import listing_master
from shelflens.plans.listings.prices import build_price_history
from shelflens.plans.listings.stockouts import estimate_stockout_lost_units
from shelflens.plans.models.demand import (
    estimate_price_elasticity,
    estimate_units_from_rank,
)
from shelflens.plans.peers import benchmarks
from shelflens.plans.peers.network import compute_competitor_reach
from shelflens.plans.report.batch import ReportBatch
from shelflens.plans.report.restatement import compute_first_and_final_shares
from shelflens.plans.report.validation import validate_requests
from shelflens.sources.schemas import SOURCES
from shelflens.streaming import brands, listings, offers, requests
from tests.rows import create_source_df, create_tables, write_tables
from tests.test_examples import LISTING, build_daily_observations, day
from tests.worked_case import build_example_rows

CASE = build_example_rows()
SHOP = {"client_id": 1, "channel_id": 1, "country_code": "IN"}


def april_date(day_of_month):
    return date(2023, 4, day_of_month)


def build_observation(sku, crawl_date, **fields):
    return SHOP | {"sku": sku, "crawl_date": crawl_date} | fields


def peer(asin, prod_target, year=2023, month=4):
    return SHOP | {
        "year": year,
        "month": month,
        "asin": asin,
        "prod_target": prod_target,
    }


def values(df, *columns):
    """Collect the given columns (default: all but the listing key) as sorted tuples, converting decimals to floats."""
    rows = (df.select(*columns) if columns else df.drop(*LISTING)).collect()
    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows),
        key=str,
    )


@pytest.fixture
def case_with(spark):
    """Return a factory that builds the example tables with extra rows appended."""
    return lambda **extra_rows: create_tables(
        spark, {role: rows + extra_rows.get(role, []) for role, rows in CASE.items()}
    )


def test_growth_is_minus_100_for_dropped_brand_and_null_for_new_brand(case_with):
    growth = drilldown.equal_period_growth(case_with())
    assert values(growth, "brand", "brand_change") == [
        ("acme", 130),
        ("bolt", 233.33),
        ("cora", None),
        ("dune", -100),
    ]


def test_cross_channel_share_includes_channels_without_the_brand(case_with):
    other_channel_listing = SHOP | {
        "channel_id": 2,
        "channel_sku_id": "Z",
        "category": "Vitamins",
        "brand": "Bolt",
    }
    sale = build_observation("Z", april_date(26), upd=100, channel_id=2)
    shares = drilldown.cross_channel_share(
        case_with(
            catalog=[other_channel_listing],
            brands=[other_channel_listing],
            observations=[sale],
        )
    )
    assert values(
        shares.filter("sub_category IS NULL"),
        "grain",
        "channel_id",
        "market_units",
        "unit_share",
    ) == [
        ("both", 2, 100, 0),
        ("channel", 1, 160, 14.38),
        ("channel", 2, 100, 0),
        ("sub_category", None, 100, 0),
        ("total", None, 260, 8.85),
    ]


def test_mix_and_rate_effects(case_with):
    effects = drilldown.decompose_share_change(ReportBatch(case_with()))
    expected = [
        (1, "core", 25 * (157 / 160 - 40 / 77), -12.03125),
        (1, "kids", 0, 1.875),
    ]
    assert values(effects) == list(map(pytest.approx, expected))


def test_unauthorized_sellers_with_equal_revenue_share_a_rank(case_with):
    buybox_wins = [
        build_observation("A2", april_date(27), buybox=" RIVAL", revenue=80),
        build_observation("A2", april_date(28), buybox=""),
    ]
    ranking = drilldown.rank_unauthorized_sellers(
        ReportBatch(case_with(observations=buybox_wins))
    )
    assert values(ranking, "seller", "revenue", "seller_rank") == [
        ("", 0, 2),
        ("reseller", 80, 1),
        ("rival", 80, 1),
    ]


def test_review_growth_looks_back_beyond_the_window(case_with):
    batch = ReportBatch(
        case_with(
            observations=[build_observation("A2", date(2022, 1, 1), rating_count=9)]
        )
    )
    growth = values(
        drilldown.compute_review_growth_asof(batch), "sku", "prev_date", "new_ratings"
    )
    assert growth == [("A1", april_date(25), 5), ("A2", date(2022, 1, 1), -2)]


def test_duplicate_catalog_and_mapping_rows_multiply_counted_units(case_with):
    duplicate_row = SHOP | {"channel_sku_id": "C1", "category": "Other"}
    assert values(
        compute_market_coverage(
            case_with(catalog=[duplicate_row] * 2, brands=[duplicate_row])
        )
    ) == [
        ("multiplied", 1, 1, 37, 222),
        ("no_mapping", 1, 1, 999, 0),
        ("once", 5, 9, 1699, 1699),
    ]


def test_crawl_lateness_uses_earliest_load_and_calendar_days(spark):
    loads = [
        (1, "02T00:00"),
        (1, "09T00:00"),
        (2, "04T00:00"),
        (5, None),
        (7, "08T23:59"),
    ]
    rows = [
        build_observation(
            "A1",
            day(n),
            loaded_at=load_time and datetime.fromisoformat(f"2025-01-{load_time}"),
        )
        for n, load_time in loads
    ]
    assert values(
        compute_crawl_coverage(create_source_df(spark, "observations", rows))
    ) == [(day(1), day(7), 4, 3, 2, 1, 1)]


def test_country_code_is_case_insensitive_for_keys_but_not_exact_duplicates(spark):
    domains = create_source_df(
        spark,
        "domains",
        [SHOP | {"country_code": code} for code in ("IN", "in", "IN", None)],
    )
    assert values(audit_table(domains, SOURCES["domains"])) == [
        ("channel_country_domain_mapping", 4, 1, 1, 2, 1)
    ]


def test_validation_flags_truncated_previous_period_and_duplicates_with_null_arguments(
    case_with,
):
    long_request = CASE["requests"][0] | {
        "period_start": april_date(7),
        "brand": None,
        "category": "É",
    }
    validated_df = validate_requests(
        case_with(
            requests=[
                long_request | {"request_id": 2},
                long_request | {"request_id": 3},
            ]
        )
    )
    assert values(validated_df)[1:] == [
        (2, True, False, False, True, 26, 3, None),
        (3, True, False, False, True, 26, 3, 2),
    ]


def test_row_loaded_exactly_at_request_time_is_not_late(spark):
    case = build_example_rows()
    requested_at = datetime(2023, 5, 3)
    case["requests"][0]["requested_at"] = case["observations"][7]["loaded_at"] = (
        requested_at
    )
    case["observations"][6]["loaded_at"] = requested_at.replace(microsecond=1)
    assert values(
        compute_first_and_final_shares(ReportBatch(create_tables(spark, case)))
    ) == [(1, 1, 86.67, 38.33, 26, 14.38)]


def test_previous_share_comes_from_exactly_one_week_earlier(case_with):
    weekly_shares = history.weekly_brand_shares(case_with()).filter("brand < 'c'")
    assert values(weekly_shares, "brand", "units", "ms_vol", "prev_ms_vol") == [
        ("acme", 11, 100, 11.64),
        ("acme", 22, 11.64, 0),
        ("bolt", 130, 68.78, 0),
        ("bolt", 999, 66.64, 0),
    ]


def test_unscored_listing_counts_as_zero_at_full_weight(case_with):
    weekly_quality = history.compute_weekly_brand_quality(case_with()).filter(
        "week_start = '2023-05-01'"
    )
    assert values(weekly_quality, "brand", "weight", "dq_score") == [("acme", 300, 60)]


def test_anomaly_threshold_excludes_exactly_five_deviations(spark):
    tables = create_tables(
        spark,
        CASE
        | {
            "observations": build_daily_observations(upd=[10] * 7 + [12] * 5 + [16, 17])
        },
    )
    assert values(history.detect_brand_sales_anomalies(tables)) == [
        ("vitamins", "acme", day(14), 17, 11, 1)
    ]


def test_lost_units_require_a_prior_in_stock_day(spark):
    availability = [
        "unavailable",
        "available",
        "limited",
        "unavailable",
        None,
        "unavailable",
    ]
    rows = build_daily_observations(
        availability=availability, upd=[5, 3, 4, 1, 99, None]
    )
    assert values(
        estimate_stockout_lost_units(create_source_df(spark, "observations", rows))
    ) == [(3, 2, 7, 1)]


def test_missing_prices_do_not_split_a_price_period(spark):
    periods = build_price_history(
        create_source_df(
            spark,
            "observations",
            build_daily_observations(price=[16, 0, 16, None, Decimal("16.10")]),
        )
    )
    assert values(periods) == [
        (day(1), day(4), 16, 2, None, None),
        (day(5), None, 16.1, 1, 16, 0.63),
    ]


def test_monthly_paid_visibility_is_measured_against_paid_impressions(case_with):
    visibility = benchmarks.compute_monthly_peer_visibility(
        case_with(peers=[peer("A1", "never seen")])
    )
    assert values(visibility) == [
        (2023, 4, 2, 200, 350, 12.51, 22.6),
        (2023, 5, 0, 100, 0, 100, 0),
    ]


def test_median_price_is_not_rounded_for_even_peer_count(case_with):
    tables = case_with(
        peers=[peer("A1", "C1")] * 2,
        observations=[build_observation("C1", april_date(25), price=Decimal("5.01"))],
    )
    assert values(benchmarks.compute_peer_price_index(tables)) == [
        (april_date(25), 10, 2, 7.505, 133.24)
    ]


def test_peer_list_changes_cross_year_boundary_and_ignore_missing_months(spark):
    peer_rows = [
        peer("A", "old", 2024, 12),
        peer("A", "new", 2025, 1),
        peer("A", "later", 2025, 3),
    ]
    changes = benchmarks.detect_peer_list_changes(
        create_tables(spark, CASE | {"peers": peer_rows})
    )
    assert values(changes) == [
        ("A", 2025, 1, "new", "added"),
        ("A", 2025, 1, "old", "dropped"),
    ]


def test_competitor_reach_follows_directed_edges_up_to_four_hops(case_with):
    edges = [
        ("A2", "B1"),
        ("B1", "c"),
        ("c", "A1"),
        ("c", "d"),
        ("d", "e"),
        ("e", "f"),
        ("upstream", "A1"),
    ]
    reach = compute_competitor_reach(
        case_with(peers=[peer(*edge) for edge in edges])
    ).filter("hops > 0")
    expected = [
        (sku, hops, "A1") for hops, sku in enumerate(["B1", "c", "d", "e"], start=1)
    ]
    assert values(reach, "sku", "hops", "origin_sku") == expected


def test_elasticity_is_fitted_within_products(spark):
    sales = [
        ("A1", 1, 16),
        ("A1", 2, 4),
        ("B1", 100, 400),
        ("B1", 200, 100),
        ("A2", 5, 1),
        ("D1", 6, 9),
    ]
    rows = [
        build_observation(sku, april_date(1), price=price, upd=units)
        for sku, price, units in sales
    ]
    elasticity_df = estimate_price_elasticity(
        create_tables(spark, CASE | {"observations": rows})
    )
    assert values(elasticity_df, "sub_category", "elasticity") == [
        ("core", pytest.approx(-2)),
        ("kids", None),
    ]


def test_listing_without_sales_history_falls_back_to_shop_then_global_estimate(spark):
    labeled_rows = [
        build_observation("A1", day(1), bsr_2=5, upd=7),
        build_observation("A1", day(1), bsr_2=5, upd=1, client_id=98),
    ]
    unlabeled_rows = [
        build_observation("B1", day(1), bsr_2=5),
        build_observation("C1", day(1), bsr_2=5, client_id=99),
    ]

    def collect_estimates(rows):
        return values(
            estimate_units_from_rank(
                create_source_df(spark, "observations", rows), day(1)
            ),
            "sku",
            "estimated_units",
        )

    assert collect_estimates(labeled_rows + unlabeled_rows) == [("B1", 7), ("C1", 3)]
    assert collect_estimates(unlabeled_rows) == [("B1", 0), ("C1", 0)]


def test_top_sellers_include_seller_with_exactly_one_percent(spark):
    rows = [SHOP | {"buybox": seller} for seller in [" X", "x", "y", None, *"z" * 197]]
    assert values(find_top_sellers(create_source_df(spark, "observations", rows))) == [
        ("x", 2, 200),
        ("z", 197, 200),
    ]


def test_listing_master_merges_spellings_transitively_and_ignores_blank_values(spark):
    sku_brands = [
        ("1", "Acme"),
        ("1", "acme"),
        ("2", "acne"),
        ("3", "acnes"),
        ("3", "zeta"),
        ("unlisted", "zeta"),
    ]
    sku_categories = [
        ("1", " TEA"),
        ("1", "tea"),
        ("2", ""),
        ("2", " "),
        ("2", "Tea"),
        ("3", None),
        ("4", "b"),
        ("4", "a"),
    ]
    rows = {
        "brands": [
            SHOP | {"channel_sku_id": sku, "brand": brand} for sku, brand in sku_brands
        ],
        "catalog": [
            SHOP | {"channel_sku_id": sku, "category": category}
            for sku, category in sku_categories
        ],
    }
    master = listing_master(create_tables(spark, CASE | rows))
    assert values(master, "sku", "category", "brand", "respelled", "conflict") == [
        ("1", "tea", "acme", False, False),
        ("2", "tea", "acme", True, False),
        ("3", None, "acme", True, True),
        ("4", "a", None, False, True),
    ]


def test_titles_match_at_similarity_threshold_and_ties_break_by_smallest_sku(spark):
    titles = [
        (1, "P", "a b c d e f g h i j"),
        (2, "R", "A-B c d e f g"),
        (2, "Q", "d e f g h i j"),
        (3, "S", "a b"),
    ]
    catalog = [
        SHOP | {"channel_id": channel_id, "channel_sku_id": sku, "sku_title": title}
        for channel_id, sku, title in titles
    ]
    prices = [
        build_observation("P", day(1), price=8),
        build_observation("P", day(2), price=99),
        build_observation("Q", day(1), price=9, channel_id=2),
    ]
    matches = find_cross_channel_matches(
        create_tables(spark, CASE | {"catalog": catalog, "observations": prices})
    )
    assert values(
        matches, "sku", "other_sku", "similarity", "shared_days", "price_index"
    ) == [
        ("P", "Q", 0.7, 1, 112.5),
        ("Q", "P", 0.7, 1, 88.89),
        ("R", "P", 0.7, 0, None),
    ]


def test_phrases_count_once_per_review_and_do_not_span_punctuation(case_with):
    texts = [
        "Très  bon thé, très bon thé",
        "TRÈS BON THÉ",
        "TRÈS BON THÉ",
        "un très bon thé",
        "très bon, thé",
    ]
    reviews = [
        build_observation("A1", april_date(1), review=text) for text in texts
    ] + [build_observation("B1", april_date(1), review="")] * 2
    phrases = extract_review_phrases(case_with(observations=reviews))
    assert values(phrases) == [("vitamins", "acme", "très bon thé", 1, 3, 75, 60)]


@pytest.fixture(scope="module")
def arriving(tmp_path_factory):
    """Write the example tables with related observations placed first and last, so they land in different micro-batches."""
    early_rows = [
        build_observation("C1", april_date(n), availability="unavailable")
        for n in (10, 11, 12, 14)
    ]
    late_rows = [
        build_observation("C1", april_date(13), availability="unavailable", price=77),
        build_observation("A1", april_date(25), upd=5, buybox=" ACME store"),
        build_observation(
            "B1", april_date(25), price=Decimal("7.50"), buybox="Reseller"
        ),
    ]
    rows = early_rows + CASE["observations"] + late_rows
    return write_tables(
        tmp_path_factory.mktemp("arriving"), CASE | {"observations": rows}
    )


@pytest.mark.parametrize(
    "job, where, columns, expected",
    [
        (
            brands.run_stream_brand_daily,
            "brand = 'acme' AND day(crawl_date) = 25",
            "observations day_upd",
            (2, 15),
        ),
        (
            brands.run_stream_rolling_share,
            "window_end = '2023-05-04' AND brand = 'acme'",
            "impressions sov",
            (600, 75),
        ),
        (
            listings.run_stream_listing_state,
            "sku = 'C1'",
            "last_date price observations",
            (april_date(28), 1, 6),
        ),
        (
            listings.run_stream_stockout_alerts,
            "true",
            "start_date out_days",
            (april_date(10), 5),
        ),
        (
            offers.run_stream_unauthorized_buybox,
            "day(crawl_date) = 25",
            "wins unauthorized_percent",
            (2, 50),
        ),
        (
            offers.run_stream_peer_undercuts,
            "true",
            "crawl_date sku peer_sku",
            (april_date(25), "A1", "B1"),
        ),
        (
            requests.run_stream_report_requests,
            "true",
            "curr_ms_vol prev_ms_vol",
            (14.38, 18.29),
        ),
    ],
)
def test_streams_merge_late_arriving_rows_with_earlier_batches(
    spark, arriving, job, where, columns, expected
):
    assert values(job(spark, arriving).filter(where), *columns.split()) == [expected]

"""End-to-end report tests against hand-computed values, independent of the SQL definitions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from shelflens import (
    ReportOptions,
    SourceError,
    Tables,
    as_documents,
    brand_report,
    brand_reports,
)
from shelflens.plans.report.schema import ARRAY_PATHS
from tests.plans import find_file_scans, spy_on_materialized_plans
from tests.rows import create_tables, write_tables
from tests.worked_case import REQUEST, build_example_rows

GENERATED_AT = datetime(2023, 5, 3, 4, 5, 6, 789012, timezone.utc)


def find_row(case, role, **filters):
    return next(row for row in case[role] if filters.items() <= row.items())


# Each variant applies one change to the example rows. All variants run in a single batch, each under its own client.
VARIANTS = {
    "plain": lambda case: None,
    "long period": lambda case: find_row(case, "requests").update(
        period_start=date(2023, 4, 3)
    ),
    "short period": lambda case: find_row(case, "requests").update(
        period_start=date(2023, 5, 1)
    ),
    "no period": lambda case: find_row(case, "requests").update(period_start=None),
    "capital brand": lambda case: find_row(case, "requests").update(brand="Acme"),
    "repeated mapping": lambda case: case["brands"].append(
        find_row(case, "brands", channel_sku_id="A1")
    ),
    "null brand": lambda case: find_row(case, "brands", channel_sku_id="C1").update(
        brand=None
    ),
    "null sub-category": lambda case: find_row(
        case, "catalog", channel_sku_id="A1"
    ).update(sub_category=None),
    "sold nothing": lambda case: case["observations"].append(
        find_row(case, "observations", sku="D1")
        | {"crawl_date": date(2023, 4, 30), "upd": 0}
    ),
    "unranked day": lambda case: find_row(
        case, "observations", sku="B1", upd=100
    ).update(bsr_2=None),
    "two own rows": lambda case: find_row(case, "peers", prod_target="B1").update(
        type="S"
    ),
    "unknown client": lambda case: case["clients"].clear(),
    "no domain": lambda case: case["domains"].clear(),
    "five domains": lambda case: case["domains"].extend(case["domains"] * 4),
    "seller array": lambda case: find_row(case, "sellers").update(seller_details="[1]"),
}


@pytest.fixture(scope="module")
def reports(spark):
    rows = defaultdict(list)
    for variant_id, apply_variant in enumerate(VARIANTS.values()):
        case = build_example_rows(variant_id)
        apply_variant(case)
        for role, table_rows in case.items():
            rows[role] += table_rows
    documents = as_documents(
        brand_reports(
            create_tables(spark, rows), ReportOptions(generated_at=GENERATED_AT)
        )
    )
    return {
        list(VARIANTS)[row.request_id]: json.loads(row.report)
        for row in documents.collect()
    }


def array(report, name):
    """Return the named report array as a list of value tuples, or None if it is null."""
    elements = (
        report | report["section_1"] | report["section_2"] | report["section_3"]
    )[name]
    return elements and [tuple(element.values()) for element in elements]


def test_header(reports):
    report = reports["plain"]
    assert list(report.items())[:4] == [
        ("client_id", 0),
        ("report_generated_at", "2023-05-03T04:05:06.789012+00:00"),
        ("data_start_date", "2023-05-02"),
        ("data_end_date", "2023-04-26"),
    ]
    assert array(report, "channel_details") == [(0, "market")]


def test_category_section(reports):
    report = reports["plain"]
    assert array(report, "sec1_ms_discreet_values") == [(26, 20, 14.38, 12.99)]
    assert array(report, "sec1_sov_discreet_values") == [(60, 40, 20, 25)]
    assert array(report, "sec1_ms_top_brand_ranks") == [
        ("echo", 1),
        ("bolt", 2),
        ("cora", 3),
        ("dune", 3),
    ]
    assert array(report, "sec1_sov_top_brand_ranks") == [
        ("bolt", 1),
        ("cora", 2),
        ("dune", 3),
    ]
    assert array(report, "sec1_ms_date_wise_brands") == [
        ("2023-04-26", "acme", 12, 12),
        ("2023-04-27", "bolt", 100, 100),
        ("2023-04-28", "cora", 37, 37),
        ("2023-05-01", "acme", 3, 3),
        ("2023-05-02", "acme", 8, 8),
    ]
    waterfall_steps = [
        ("acme", 130),
        ("bolt", 233.33),
        ("cora", 0),
        ("dune", 0),
        ("echo", 0),
    ]
    assert array(report, "category_waterfall_data") == [
        (100, 100, *step, "others", -363.33) for step in waterfall_steps
    ]
    assert array(report, "section3_cte_dq_data") == [(63.75, 60) * 5]


def test_subcategory_section(reports):
    report = reports["plain"]
    assert array(report, "subcat_waterfall_data") == [
        (14.38, 12.99, "core", 12.74, 25),
        (14.38, 12.99, "kids", 100, 0),
    ]
    assert array(report, "section2_subcat_firstbox") == [
        ("core", 12.74, 25),
        ("kids", 100, 0),
    ]
    assert [
        units for *_, units in array(report, "section2_subcat_firstbox_datechart")
    ] == [12, 100, 37, 8, 3]
    assert array(report, "sec2_brand_wise_rank") == [
        ("core", "bolt", 63.69),
        ("core", "cora", 23.57),
        ("core", "acme", 12.74),
        ("kids", "acme", 100),
    ]
    assert array(report, "dq_sub_cat") == [
        ("core", *(85, 60) * 5),
        ("kids", *(0, 0) * 5),
    ]


def test_product_section(reports):
    assert array(reports["plain"], "top_products") == [
        (
            "A1",
            "A1",
            3,
            3,
            "https://shop.example/p/A1/",
            4.2,
            5,
            10,
            50,
            0,
            15,
            10,
            75,
            50,
            150,
            25,
            1,
            1,
            2,
            1,
        ),
        (
            "A2",
            "A2",
            4,
            4,
            "https://shop.example/p/A2/",
            0,
            20,
            None,
            0,
            0,
            *[None] * 6,
            0,
            0,
            0,
            0,
        ),
    ]


def test_long_period_pushes_previous_period_out_of_lookback_window(reports):
    assert array(reports["long period"], "sec1_ms_discreet_values") == [
        (18, 0, 4.48, 0)
    ]


def test_growth_compares_raw_sums_regardless_of_period_length(reports):
    assert array(reports["short period"], "category_waterfall_data")[0][2:4] == (
        "acme",
        -50,
    )


def test_competitors_are_ranked_when_period_start_is_null(reports):
    report = reports["no period"]
    assert array(report, "sec1_ms_top_brand_ranks") == array(
        reports["plain"], "sec1_ms_top_brand_ranks"
    )
    assert array(report, "sec1_ms_discreet_values") == [(0, 0, 0, 0)]


def test_request_arguments_are_not_lowercased(reports):
    report = reports["capital brand"]
    assert array(report, "sec1_ms_discreet_values") == [(0, 0, 0, 0)]
    assert array(report, "section2_subcat_firstbox") == [("core", 0, 0), ("kids", 0, 0)]
    assert array(report, "top_products") is None


def test_duplicate_mapping_rows_inflate_sums_but_not_means(reports):
    report = reports["repeated mapping"]
    assert array(report, "sec1_ms_discreet_values")[0][2] == 23.89
    product = report["section_3"]["top_products"][0]
    assert (product["rating"], product["curr_oos"], product["bb_curr_tot"]) == (
        4.2,
        50,
        4,
    )


def test_null_brand_is_included_in_totals_and_leaderboards_but_not_competitors(reports):
    report = reports["null brand"]
    assert array(report, "sec1_ms_discreet_values") == [(26, 20, 14.38, 12.99)]
    assert array(report, "sec1_ms_top_brand_ranks") == [
        ("echo", 1),
        ("bolt", 2),
        ("dune", 3),
    ]
    assert ("core", None, 23.57) in array(report, "sec2_brand_wise_rank")


def test_null_subcategory_is_ranked_but_excluded_from_other_arrays(reports):
    section = dict(reports["null sub-category"]["section_2"])
    assert [
        subcategory["name"] for subcategory in section.pop("section2_subcat_firstbox")
    ] == [None, "kids", "core"]
    assert all(
        element["sub_category"] for elements in section.values() for element in elements
    )


def test_zero_sales_differ_from_missing_observations(reports):
    assert array(reports["sold nothing"], "category_waterfall_data")[3][2:4] == (
        "dune",
        -100,
    )


def test_unranked_days_count_towards_shares_but_not_ranks(reports):
    report = reports["unranked day"]
    assert report["section_3"]["top_products"][0]["curr_bsr"] == 2
    assert array(report, "sec1_ms_discreet_values") == [(26, 20, 14.38, 12.99)]


def test_each_self_entry_in_peer_list_produces_a_scorecard_row(reports):
    products = reports["two own rows"]["section_3"]["top_products"]
    assert [
        (scorecard["sku"], scorecard["curr_org_impr"]) for scorecard in products
    ] == [("A1", 75), ("A1", 100), ("A2", None)]


def test_unknown_client_gets_zeros_and_nulls(reports):
    arrays = {
        path: array(reports["unknown client"], path.split(".")[-1])
        for path in ARRAY_PATHS
    }
    assert arrays.pop("channel_details")[0][1] == "market"
    assert [elements for elements in arrays.values() if elements] == [
        [(0,) * 4],
        [(0,) * 4],
        [(0,) * 10],
    ]
    assert list(arrays.values()).count(None) == 11


def test_domain_rows_determine_urls_and_top_product_selection(reports):
    assert [
        scorecard["sku_url"]
        for scorecard in reports["no domain"]["section_3"]["top_products"]
    ] == ["A1/", "A2/"]
    (scorecard,) = reports["five domains"]["section_3"]["top_products"]
    assert (scorecard["sku"], scorecard["bb_curr_tot"]) == ("A1", 10)


def test_non_object_seller_details_authorize_no_sellers(reports):
    assert array(reports["seller array"], "top_products")[0][-4:] == (0, 0, 2, 1)


def test_single_report_applies_options_and_pushes_down_filters(
    spark, tmp_path, monkeypatch
):
    plans = []
    spy_on_materialized_plans(spark, monkeypatch, plans.append)
    tables = Tables.read(spark, write_tables(tmp_path, build_example_rows()))
    options = ReportOptions(
        lookback_days=29,
        rivals=1,
        subcategories=1,
        leaders=2,
        products=1,
        paid_index_base="paid",
    )

    (row,) = as_documents(brand_report(tables, REQUEST, options)).collect()

    report = json.loads(row.report)
    assert array(report, "sec1_ms_top_brand_ranks") == [("bolt", 1)]
    assert array(report, "sec2_brand_wise_rank") == [
        ("core", "bolt", 63.69),
        ("core", "cora", 23.57),
    ]
    assert [scorecard[12:16] for scorecard in array(report, "top_products")] == [
        (75, 50, 100, 33.33)
    ]
    scans = find_file_scans("sku_analytics", plans)
    assert len(scans) == 2
    plan_lines = [
        line for plan in plans if "sku_analytics" in plan for line in plan.splitlines()
    ]
    assert not any(
        re.search("ShuffledHashJoin|(Project|Aggregate).*sku_title", line)
        for line in plan_lines
    )
    for scan in scans:
        assert re.search(r"Equal(To|NullSafe)\(client_id,1\)", scan)
        assert re.search(r"Equal(To|NullSafe)\(channel_id,1\)", scan)
        assert "LessThanOrEqual(crawl_date,2023-05-02)" in scan
        assert "review:" not in scan


@pytest.mark.parametrize(
    "role, named",
    [("clients", "client_master: id"), ("requests", "report_requests: request_id")],
)
def test_duplicate_id_raises_source_error(spark, role, named):
    case = build_example_rows()
    case[role] *= 2
    with pytest.raises(SourceError, match=f"{named} 1 is repeated on 2 rows"):
        brand_reports(create_tables(spark, case))


@pytest.mark.parametrize(
    "setting", [{"rivals": 0}, {"lookback_days": "28"}, {"paid_index_base": "both"}]
)
def test_invalid_options_raise_value_error(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ReportOptions(**setting)

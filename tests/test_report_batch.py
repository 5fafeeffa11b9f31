"""Tests for report batch pruning, scalability and independence from the physical data layout."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import pytest

from shelflens import ReportOptions, Tables, brand_reports
from shelflens.plans.channels.profiles import estimate_price_bands
from shelflens.plans.report import extent
from shelflens.plans.report.batch import ProductBatch, ReportBatch
from shelflens.plans.report.category import (
    MARKET_SHARE,
    compute_brand_shares,
    get_top_rivals,
)
from shelflens.plans.report.product import METRIC_PARTIAL_AGGS, run_product_scorecard
from shelflens.plans.report.subcategory import (
    aggregate_subcategory_sales,
    get_top_subcategories,
)
from shelflens.sinks.layout import append_bucketed
from shelflens.sources import workspace
from tests.compare import assert_matches_definition
from tests.plans import physical_plan, find_file_scans, spy_on_materialized_plans
from tests.rows import create_source_df, create_tables, write_tables
from tests.worked_case import build_example_rows


def market_share(tables):
    batch = ReportBatch(tables)
    return compute_brand_shares(
        batch, batch.sales(["brand"], list(MARKET_SHARE.values())), MARKET_SHARE
    )


def test_small_batch_pushes_down_client_channel_and_date_filters(
    spark, tmp_path, monkeypatch
):
    data = {
        role: rows + build_example_rows(2)[role]
        for role, rows in build_example_rows().items()
    }
    data["requests"][1] = data["requests"][0] | {
        "request_id": 2,
        "as_of": date(2020, 1, 31),
    }
    tables = Tables.read(spark, write_tables(tmp_path, data))
    plans = []
    spy_on_materialized_plans(spark, monkeypatch, plans.append)

    assert market_share(tables).count() == 2

    (scan,) = find_file_scans("sku_analytics", plans)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(client_id,1)" in pushed_filters
        and "EqualTo(channel_id,1)" in pushed_filters
    )
    assert re.findall(r"\d{4}-\d\d-\d\d", pushed_filters) == [
        "2020-01-03",
        "2020-01-31",
        "2023-04-04",
        "2023-05-02",
    ]


def test_report_prunes_partitions_and_materializes_at_most_twelve_times(
    spark, tmp_path, monkeypatch
):
    data = {
        role: rows + build_example_rows(2)[role]
        for role, rows in build_example_rows().items()
    } | {"requests": []}
    shop_keys = ["client_id", "channel_id"]
    tables = create_tables(spark, build_example_rows())
    plans = []
    partition_cols = {
        "catalog": shop_keys,
        "brands": shop_keys,
        "peers": [*shop_keys, "year", "month"],
        "sellers": ["client_id"],
    }
    for role, columns in partition_cols.items():
        df = create_source_df(spark, role, data[role])
        path = str(tmp_path / f"divided-{role}")
        df.write.partitionBy(*columns).parquet(path)
        tables = replace(tables, **{role: spark.read.schema(df.schema).parquet(path)})
    spy_on_materialized_plans(spark, monkeypatch, plans.append)

    final_plan = physical_plan(brand_reports(tables))

    assert len(plans) <= 12
    expected_values = {
        "client_id": "1",
        "channel_id": "1",
        "year": "2023",
        "month": "4",
    }
    for role, columns in partition_cols.items():
        scans = find_file_scans(f"divided-{role}", [*plans, final_plan])
        filters = [
            scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
            for scan in scans
        ]
        predicates = {
            frozenset(re.findall(r"(\w+)#\w+ = (\d+)", conditions))
            for conditions in filters
        }
        assert predicates == {
            frozenset((column, expected_values[column]) for column in columns)
        }


def test_prunes_by_client_channel_pair_above_in_list_limit(spark):
    """Use 10,000 clients in two contiguous ID ranges, each requesting one of two channels."""
    date_expr = "DATE '2025-01-06'"
    shop_exprs = ["id + id DIV 5000 * 95000 AS client_id", "id % 2 AS channel_id"]
    requests = spark.range(10_000).selectExpr(
        *shop_exprs, f"{date_expr} AS as_of", f"{date_expr} AS period_start"
    )
    observations = spark.range(400_000).selectExpr(
        "id DIV 2 AS client_id", "id % 2 AS channel_id", f"{date_expr} AS crawl_date"
    )

    condition = extent.RequestBounds(requests, "period_start").condition(
        "client_id", "channel_id", "crawl_date"
    )
    filtered_df = extent.filter_to_requested_days(
        observations.where(condition), requests, "period_start"
    )

    assert len(condition) < 300 and observations.where(condition).count() == 20_000
    assert (
        filtered_df.join(requests, ["client_id", "channel_id"]).count()
        == 10_000
        <= filtered_df.count()
        < 10_200
    )


@pytest.mark.parametrize("first_as_of", [date(2025, 1, 1), date(1969, 12, 20)])
def test_requested_days_are_grouped_into_spans_by_window_membership(spark, first_as_of):
    rng = random.Random(3)
    options = ReportOptions()
    days = [first_as_of + timedelta(n) for n in range(-30, 33)]
    request_rows = [
        (shop, rng.choice(days[30:]), rng.randrange(-2, 40))
        for shop in range(40)
        for _ in range(shop % 4)
    ]
    request_rows = [
        (shop, 1, as_of, None if length == 7 else as_of - timedelta(length))
        for shop, as_of, length in request_rows
    ]
    requests = spark.createDataFrame(
        request_rows, "client_id long, channel_id long, as_of date, period_start date"
    )
    rows = [
        {"client_id": shop, "channel_id": 1, "crawl_date": day}
        for shop in range(40)
        for day in days
    ]

    def get_window_flags(shop, day):
        return tuple(
            0 <= (as_of - day).days <= 28
            and (start and day >= start, start and 1 <= (start - day).days <= 7)
            for client, _, as_of, start in request_rows
            if client == shop
        )

    start_exprs = options.window_start, options.previous_start, "period_start"
    filtered_df = extent.filter_to_requested_days(
        create_source_df(spark, "observations", rows), requests, *start_exprs
    )
    flags_by_span = defaultdict(set)

    expected_days = {
        (shop, day)
        for shop in range(40)
        for day in days
        if any(get_window_flags(shop, day))
    }
    for shop, day, span, ends_span in filtered_df.select(
        "client_id", "crawl_date", "span", "ends_span"
    ).collect():
        expected_days.remove((shop, day))
        flags_by_span[shop, span].add(get_window_flags(shop, day))
        assert ends_span or get_window_flags(shop, day) == get_window_flags(
            shop, day + timedelta(1)
        )
    assert (
        not expected_days
        and {len(flags) for flags in flags_by_span.values()} == {1}
        and len(flags_by_span) <= 5 * len(request_rows)
    )


def test_observations_are_aggregated_once_across_overlapping_scopes(spark):
    data = build_example_rows()
    (base_request,) = data["requests"]
    data["requests"] = [
        base_request | {"request_id": n, "period_start": date(2023, 4, 20 + n)}
        for n in range(8)
    ]
    spans = (
        ProductBatch(create_tables(spark, data))
        .product_spans(METRIC_PARTIAL_AGGS, by_seller=True)
        .collect()
    )

    assert (
        sum(row.observed for row in spans) == 9
    )  # Excludes the unmapped SKU and the row before the window
    assert {row.brand for row in spans if row.seller} == {"acme"}


def test_results_are_correct_above_broadcast_in_list_and_calendar_limits(
    spark, mixed_dir, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(extent, "MAX_LISTED_VALUES", 1)
    monkeypatch.setattr(extent, "RANGES_PER_COLUMN", 2)
    monkeypatch.setattr(extent, "CALENDAR_SLOTS", 2)
    assert_matches_definition(
        market_share(Tables.read(spark, mixed_dir)), "market_share", mixed_dir
    )
    assert_matches_definition(
        run_product_scorecard(spark, mixed_dir), "product_scorecard", mixed_dir
    )


def test_subcategories_with_negative_units_rank_below_those_without_sales(spark):
    data = build_example_rows()
    listings = [
        data["catalog"][0] | {"channel_sku_id": name, "sub_category": name}
        for name in "abcdef"
    ]
    own_units = {"a": -1, "b": -2, "d": -3}
    data["catalog"] = listings
    data["brands"] = [
        row | {"brand": "acme" if row["sub_category"] in own_units else "bolt"}
        for row in listings
    ]
    data["observations"] = [
        data["observations"][1] | {"sku": name, "upd": own_units.get(name, 5)}
        for name in "abcdef"
    ]
    batch = ReportBatch(create_tables(spark, data))
    top_df = get_top_subcategories(batch, aggregate_subcategory_sales(batch)).sort(
        "place"
    )
    assert [row.sub_category for row in top_df.collect()] == ["c", "e", "f"]


def test_results_are_independent_of_row_order_and_partitioning(spark, mixed_dir):
    shuffled = Tables(
        **{
            role: df.repartition(5)
            for role, df in vars(Tables.read(spark, mixed_dir)).items()
        }
    )
    assert_matches_definition(market_share(shuffled), "market_share", mixed_dir)


def test_duplicates_are_counted_without_join_fan_out(spark):
    """Joining these duplicates row by row would produce more than 1e12 rows."""
    tables = create_tables(spark, build_example_rows())
    duplicated = {
        role: getattr(tables, role)
        .selectExpr("*", "explode(sequence(1, 10000))")
        .drop("col")
        for role in ("observations", "catalog", "brands")
    }
    assert (
        market_share(replace(tables, **duplicated)).collect()
        == market_share(tables).collect()
    )
    bands = (
        estimate_price_bands(replace(tables, **duplicated))
        .sort("sub_category")
        .collect()
    )
    assert [row[3:] for row in bands] == [
        ("core", 6 * 10**12, 1, 7, 10),
        ("kids", 3 * 10**12, 1, 3, 20),
    ]


def test_brands_are_not_cross_joined_with_rivals_or_subcategories(spark):
    """Each product has its own requested brand and subcategory, so either cross join would produce 2.5e9 rows."""
    constant_exprs = [
        "1L AS client_id",
        "1L AS channel_id",
        "'in' AS country_code",
        "'tea' AS category",
        "'' AS sku_title",
    ]
    name_exprs = [
        f"string(id) AS {column}"
        for column in ("sku", "channel_sku_id", "brand", "sub_category")
    ]
    date_exprs = [
        f"DATE '2025-01-06' AS {column}"
        for column in ("crawl_date", "as_of", "period_start")
    ]
    products = spark.range(10_000, 60_000).selectExpr(
        "id AS request_id",
        "id - 10001 AS upd",
        *constant_exprs,
        *name_exprs,
        *date_exprs,
    )
    batch = ReportBatch(
        Tables(
            observations=products.select(
                "client_id", "channel_id", "sku", "crawl_date", "upd"
            ),
            catalog=products,
            brands=products,
            clients=spark.sql("SELECT 1L AS id, 'IN' AS country"),
            requests=products,
        )
    )

    top_pdf = (
        get_top_subcategories(batch, aggregate_subcategory_sales(batch))
        .toPandas()
        .sort_values("place")
    )
    rivals_pdf = (
        get_top_rivals(batch, batch.sales(["brand"], ["window_upd"]), "upd")
        .toPandas()
        .sort_values("ranks")
    )

    assert len(top_pdf) == len(rivals_pdf) == 150_000
    assert list(top_pdf.sub_category[top_pdf.request_id == 10_000]) == [
        "10001",
        "10002",
        "10003",
    ]
    assert list(top_pdf.sub_category[top_pdf.request_id == 59_998]) == [
        "59998",
        "10000",
        "10001",
    ]
    assert list(rivals_pdf.brand[rivals_pdf.request_id == 59_998]) == [
        "59999",
        "59997",
        "59996",
    ]


def test_bucketed_observations_are_joined_without_shuffle(spark, monkeypatch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    tables = create_tables(spark, build_example_rows())
    expected = market_share(tables).collect()
    append_bucketed(tables.observations.where("sku < 'B'"), "sku_analytics", buckets=4)
    append_bucketed(tables.observations.where("sku >= 'B'"), "sku_analytics", buckets=4)
    bucketed_df = Tables.connect(spark, spark.table, "observations").observations
    plans = []
    spy_on_materialized_plans(spark, monkeypatch, plans.append)

    assert market_share(replace(tables, observations=bucketed_df)).collect() == expected

    (scan,) = find_file_scans("sku_analytics", plans)
    plan_below_join = plans[-1].partition(scan)[0].rpartition("SortMergeJoin")[2]
    assert "Bucketed: true" in scan and "Exchange" not in plan_below_join
    assert (
        "2023-04-04"
        in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_empty_requests_return_no_rows(spark):
    assert (
        market_share(
            create_tables(spark, build_example_rows() | {"requests": []})
        ).collect()
        == []
    )

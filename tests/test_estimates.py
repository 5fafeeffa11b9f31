"""Test that sketch-based estimates are within their documented error bounds of the exact values."""

from __future__ import annotations

import pytest

from shelflens.definitions import build_sql_definition
from shelflens.plans.channels.profiles import (
    estimate_channel_breadth,
    run_approx_channel_breadth,
    run_approx_price_bands,
)
from tests.compare import run_query


def index_by_key(rows, key_length):
    return {tuple(row)[:key_length]: tuple(row)[key_length:] for row in rows}


def query_exact_results(data_dir, definition_name, key_length):
    return index_by_key(
        (
            row.values()
            for row in run_query(
                data_dir, build_sql_definition(definition_name)
            ).to_pylist()
        ),
        key_length,
    )


def test_channel_breadth(spark, mixed_dir):
    actual = index_by_key(run_approx_channel_breadth(spark, mixed_dir).collect(), 2)
    assert actual == {
        key: (
            row_count,
            pytest.approx(sku_count, rel=0.03),
            pytest.approx(seller_count, rel=0.03),
        )
        for key, (row_count, sku_count, seller_count) in query_exact_results(
            mixed_dir, "exact_channel_breadth", 2
        ).items()
    }


def test_channel_breadth_with_high_cardinality_skus_and_null_sellers(spark):
    observations_df = spark.range(300_000).selectExpr(
        "1L AS channel_id",
        "IF(id < 150000, DATE '2025-01-06', DATE '2025-01-13') AS crawl_date",
        "concat('SKU', IF(id < 150000, id, id - 100000)) AS sku",
        "CAST(NULL AS STRING) AS buybox",
    )
    actual = (
        estimate_channel_breadth(observations_df)
        .orderBy("week_start")
        .select("skus", "sellers")
        .collect()
    )
    assert actual == [
        (pytest.approx(sku_count, rel=0.03), 0)
        for sku_count in (200_000, 150_000, 150_000)
    ]


@pytest.mark.parametrize("data", ["mixed_dir", "sample_dir"])
def test_price_bands(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = index_by_key(run_approx_price_bands(spark, data_dir).collect(), 4)
    expected = query_exact_results(data_dir, "subcategory_prices", 4)

    assert actual.keys() == expected.keys()
    for key, (count, *bands) in actual.items():
        (prices,) = expected[key]
        assert count == len(prices)
        for quantile, band in zip((0.1, 0.5, 0.9), bands):
            assert band in prices
            assert sum(price < band for price in prices) <= (quantile + 0.01) * count
            assert sum(price <= band for price in prices) >= (quantile - 0.01) * count

"""Tests that skewed join keys are split across multiple tasks."""

from __future__ import annotations

from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64

from shelflens import Tables
from shelflens.operators.joins import salted_join, with_group_aggregates
from shelflens.operators.market import market_observations
from shelflens.operators.sellers import authorized_sellers, with_authorization
from shelflens.plans.channels.profiles import estimate_price_bands
from tests.plans import physical_plan

ROWS = 30_000


@pytest.fixture(
    scope="module",
    params=[True, False],
    ids=["recommended settings", "Spark's defaults"],
)
def hot_rows(spark, request):
    """Return a DataFrame where half the rows have key 0, with AQE skew thresholds scaled down to kilobytes."""
    session = spark.newSession()
    if not request.param:
        session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session.range(0, ROWS, 1, 8).selectExpr(
        f"IF(id < {ROWS // 2}, 0, id) AS key", "xxhash64(id) AS noise"
    )


def assert_complete_with_skew_join(result):
    assert len(result.collect()) == ROWS
    assert "(skew=true)" in physical_plan(result)


def test_group_aggregates_use_skew_join_for_hot_key(hot_rows):
    assert_complete_with_skew_join(
        with_group_aggregates(hot_rows, ["key"], members="count(*)")
    )


def test_salted_join_spreads_hot_key_across_partitions(hot_rows):
    left = hot_rows.filter("noise % 150 = 0")
    right = hot_rows.withColumnRenamed("noise", "other")
    joined_df = salted_join(left, right, ["key"])
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), bit_xor(xxhash64("noise", "other")))
        .collect()
    )

    count, checksum = (
        left.join(right, "key")
        .selectExpr("count(*)", "bit_xor(xxhash64(noise, other))")
        .first()
    )
    _, counts, checksums = zip(*partition_stats)
    assert (sum(counts), reduce(xor, checksums)) == (count, checksum) and max(
        counts
    ) < count / 3


@pytest.fixture
def hot_tables(hot_rows):
    key_exprs = ["key AS client_id", "key AS channel_id"]
    listings = hot_rows.selectExpr(
        *key_exprs, "string(key) AS channel_sku_id"
    ).distinct()
    catalog_exprs = [
        "'in' AS country_code",
        "'tea' AS category",
        "'' AS sub_category",
        "'' AS sku_title",
    ]
    observation_exprs = [
        "string(key) AS sku",
        "DATE '2025-01-01' AS crawl_date",
        "abs(noise) / 1e4 AS price",
    ]
    return Tables(
        observations=hot_rows.selectExpr(*key_exprs, *observation_exprs),
        catalog=listings.selectExpr("*", *catalog_exprs),
        brands=listings.selectExpr("*", "'acme' AS brand"),
        clients=listings.selectExpr("client_id AS id", "'IN' AS country"),
    )


def test_catalog_lookup_uses_skew_join_for_hot_listing(hot_tables):
    assert_complete_with_skew_join(market_observations(hot_tables))


def test_price_bands_job_uses_skew_join_for_hot_listing(hot_tables, monkeypatch):
    df_class = type(hot_tables.catalog)
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )

    assert sum(row.prices for row in estimate_price_bands(hot_tables).collect()) == ROWS
    assert "(skew=true)" in physical_plan(checkpointed_dfs[0])


def test_authorization_lookup_uses_skew_join_for_hot_seller(hot_rows):
    sellers_df = hot_rows.selectExpr(
        "key AS client_id", "to_json(map(string(key), 1)) AS seller_details"
    ).distinct()
    buybox_wins_df = hot_rows.selectExpr(
        "key AS client_id", "string(key) AS seller", "noise"
    )
    assert_complete_with_skew_join(
        with_authorization(buybox_wins_df, authorized_sellers(sellers_df))
    )

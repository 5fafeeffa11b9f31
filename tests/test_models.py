"""Tests for model accuracy on held-out data and for target leakage."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelflens import Tables
from shelflens.definitions import build_sql_definition
from shelflens.operators.peer_lists import peer_entries
from shelflens.plans.models.attribution import predict_brands, predict_subcategories
from shelflens.plans.models.demand import units_forecast, estimate_units_from_rank
from shelflens.plans.models.peer_suggestions import suggest_peers
from shelflens.plans.models.segments import segment_listings
from shelflens.plans.models.stockout_risk import predict_stockout_risk
from shelflens.sources.schemas import SCORES
from shelflens.sources.workspace import materialize
from tests.compare import assert_matches_definition, assert_same_table, run_query
from tests.rows import create_source_df, create_tables

CUTOFF = date(2025, 1, 26)
FORECAST_CUTOFF = date(2025, 2, 2)
SHOP = {"client_id": 1, "channel_id": 1}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Tables.read(spark, sample_dir)


@pytest.fixture(scope="module")
def mixed(spark, mixed_dir):
    return Tables.read(spark, mixed_dir)


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


def update_columns_where(df, condition, **updates):
    return df.withColumns(
        {
            column: expr(f"IF({condition}, {value}, {column})")
            for column, value in updates.items()
        }
    )


def assert_equal_except_column(column, left_df, right_df):
    assert_same_table(left_df.drop(column).toArrow(), right_df.drop(column).toArrow())


def assert_predictions_in_choices(result_df, prediction_col, definition, data_dir):
    """Assert that the rows match the SQL definition and each prediction is in ``choices`` (null if there are none)."""
    expected = run_query(data_dir, build_sql_definition(definition))
    choices = {
        tuple(row.values())[:-1]: row["choices"] or [None]
        for row in expected.to_pylist()
    }
    rows = result_df.select(*expected.column_names[:-1], prediction_col).collect()
    assert len(rows) == len({row[:-1] for row in rows}) == len(choices)
    assert all(row[-1] in choices[row[:-1]] for row in rows)


def test_forecasts_beat_last_value_baseline(sample):
    forecasts = units_forecast(sample.observations, FORECAST_CUTOFF).dropna().toPandas()
    assert len(forecasts) > 1000
    assert mean_absolute_log_error(
        forecasts.forecast_units, forecasts.actual_units
    ) < 0.9 * mean_absolute_log_error(forecasts.last_units, forecasts.actual_units)


def test_forecasts_cover_known_listings_without_future_leakage(mixed, mixed_dir):
    result_df = materialize(units_forecast(mixed.observations, FORECAST_CUTOFF))
    perturbed_df = update_columns_where(
        mixed.observations,
        f"crawl_date > '{FORECAST_CUTOFF}'",
        upd=999,
        availability="'limited'",
    )

    in_range_df = result_df.where("forecast_units BETWEEN 0 AND 1e6").drop(
        "forecast_units"
    )
    assert_matches_definition(in_range_df, "days_to_forecast", mixed_dir)
    assert_equal_except_column(
        "actual_units",
        units_forecast(perturbed_df.repartition(3), FORECAST_CUTOFF),
        result_df,
    )


def test_units_from_rank_beat_median_baseline(sample):
    estimates = (
        estimate_units_from_rank(sample.observations, CUTOFF).dropna().toPandas()
    )
    baseline = estimates.actual_units.median()
    assert len(estimates) > 1000
    assert mean_absolute_log_error(
        estimates.estimated_units, estimates.actual_units
    ) < 0.65 * mean_absolute_log_error(baseline, estimates.actual_units)


def test_units_from_rank_beat_median_baseline_for_cold_start_listings(sample):
    is_cold_start = "pmod(xxhash64(sku), 4) = 0"
    masked_df = update_columns_where(
        sample.observations, f"{is_cold_start} AND crawl_date <= '{CUTOFF}'", upd="NULL"
    )
    estimates = (
        estimate_units_from_rank(masked_df, CUTOFF)
        .where(is_cold_start)
        .dropna()
        .toPandas()
    )
    baseline = estimates.actual_units.median()
    assert len(estimates) > 1000
    assert mean_absolute_log_error(
        estimates.estimated_units, estimates.actual_units
    ) < 0.65 * mean_absolute_log_error(baseline, estimates.actual_units)


def test_units_from_rank_cover_non_training_days_without_target_leakage(
    mixed, mixed_dir
):
    result_df = materialize(estimate_units_from_rank(mixed.observations, CUTOFF))
    perturbed_df = update_columns_where(
        mixed.observations, f"crawl_date > '{CUTOFF}'", upd=999, revenue=1
    )

    in_range_df = result_df.where("estimated_units BETWEEN 0 AND 1e6").drop(
        "estimated_units"
    )
    assert_matches_definition(in_range_df, "days_to_estimate", mixed_dir)
    assert_equal_except_column(
        "actual_units", estimate_units_from_rank(perturbed_df, CUTOFF), result_df
    )


def test_stockout_risk_auc_exceeds_threshold(sample):
    predictions = predict_stockout_risk(sample.observations, CUTOFF).dropna().toPandas()
    stockout_scores = predictions.risk[predictions.out_next_day].to_numpy()
    in_stock_scores = predictions.risk[~predictions.out_next_day].to_numpy()
    assert len(stockout_scores) > 100
    assert ((np.sign(stockout_scores[:, None] - in_stock_scores) + 1) / 2).mean() > 0.8


def test_stockout_risk_covers_in_stock_days_without_future_leakage(mixed, mixed_dir):
    result_df = materialize(predict_stockout_risk(mixed.observations, CUTOFF))
    date_filter = f"crawl_date <= '{CUTOFF + timedelta(days=3)}'"

    assert_matches_definition(
        result_df.where("risk BETWEEN 0 AND 1").drop("risk"), "days_at_risk", mixed_dir
    )
    assert_equal_except_column(
        "out_next_day",
        predict_stockout_risk(mixed.observations.where(date_filter), CUTOFF),
        result_df.where(date_filter),
    )


def test_brand_accuracy_exceeds_thresholds_overall_and_at_high_confidence(sample):
    products = predict_brands(sample).dropna().toPandas()
    is_correct = products.predicted_brand == products.mapped_brand
    assert len(products) > 500 and products.confidence.between(0, 1).all()
    assert is_correct.mean() > 0.7
    assert is_correct[products.confidence > products.confidence.median()].mean() > 0.9


def test_titled_products_get_labels_from_other_products(mixed, mixed_dir):
    brands_df = predict_brands(mixed)
    subcategories_df = predict_subcategories(mixed.catalog)
    assert_predictions_in_choices(
        brands_df, "predicted_brand", "products_to_brand", mixed_dir
    )
    assert_predictions_in_choices(
        subcategories_df, "predicted_sub_category", "products_to_file", mixed_dir
    )


def test_own_mapping_does_not_leak_into_brand_prediction(mixed):
    is_target_product = "channel_id = 101 AND channel_sku_id = 'A1'"
    relabeled_df = update_columns_where(mixed.brands, is_target_product, brand="'bolt'")
    unmapped_df = mixed.brands.where(f"NOT coalesce({is_target_product}, false)")

    def collect_predictions(brands_df):
        products = predict_brands(replace(mixed, brands=brands_df)).where(
            "channel_id = 101 AND sku = 'A1'"
        )
        return sorted(products.drop("mapped_brand").collect())

    assert (
        collect_predictions(mixed.brands)
        == collect_predictions(relabeled_df)
        == collect_predictions(unmapped_df)
        != []
    )


def test_brand_is_predicted_whenever_another_product_is_labeled(spark):
    catalog = [
        SHOP | {"client_id": client, "channel_sku_id": "A", "sku_title": "Acme tea"}
        for client in (1, 2)
    ]
    mappings = [
        (1, "A", "Acme"),
        (1, "B", " "),
        (2, "A", "Acme"),
        (2, "A", "Acne"),
        (2, "B", "Cora"),
        (2, "B", "Bolt"),
    ]
    brands = [
        SHOP | {"client_id": client, "channel_sku_id": sku, "brand": brand}
        for client, sku, brand in mappings
    ]

    result_df = predict_brands(
        create_tables(spark, {"catalog": catalog, "brands": brands})
    )

    assert sorted(result_df.collect()) == [
        (1, 1, "A", "acme", None, None),
        (2, 1, "A", None, "bolt", 0),
    ]


def test_subcategory_accuracy_exceeds_threshold(sample):
    products = (
        predict_subcategories(sample.catalog)
        .dropna(subset="known_sub_category")
        .toPandas()
    )
    assert len(products) > 500
    assert (
        products.predicted_sub_category == products.known_sub_category
    ).mean() > 0.75


def test_same_sku_labels_from_other_clients_do_not_leak_into_subcategory_prediction(
    spark,
):
    catalog_rows = [
        *((client, "A", "Tea", "Sencha leaves", "Misfiled") for client in (1, 2, 3)),
        (4, "B", "TEA", "SENCHA bags", " Green "),
        (4, "C", "Tea", "Assam tin", "black"),
        (4, "D", "Tea", "Assam box", ""),
        (4, "E", "Tea ", "Assam box", "black"),
    ]
    columns = ("client_id", "channel_sku_id", "category", "sku_title", "sub_category")

    result_df = predict_subcategories(
        create_source_df(
            spark, "catalog", [SHOP | dict(zip(columns, row)) for row in catalog_rows]
        )
    )

    labels = {
        row.sku: (row.known_sub_category, row.predicted_sub_category)
        for row in result_df.collect()
    }
    assert (labels["A"], labels["D"], labels["E"]) == (
        ("misfiled", "green"),
        (None, "black"),
        ("black", None),
    )


def test_segments_are_compact_and_numbered_by_ascending_score(sample):
    listings = segment_listings(sample.observations).toPandas()
    features = listings[SCORES].to_numpy()
    centroids = listings.groupby("segment")[SCORES].mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == listings.segment).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_every_fully_scored_listing_gets_a_segment(mixed, mixed_dir):
    result_df = segment_listings(mixed.observations).where("segment BETWEEN 0 AND 3")
    assert_matches_definition(result_df.drop("segment"), "listing_profiles", mixed_dir)


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    sku_scores = [
        ("A", 10),
        ("A", 30),
        ("B", 20),
        ("C", 90),
        ("unscored", None),
        (None, 50),
    ]
    rows = [
        SHOP | {"sku": sku, "crawl_date": CUTOFF} | dict.fromkeys(SCORES, score)
        for sku, score in sku_scores
    ]
    result_df = segment_listings(create_source_df(spark, "observations", rows)).select(
        "sku", "dq_score", "segment"
    )
    assert sorted(result_df.collect()) == [("A", 20, 0), ("B", 20, 0), ("C", 90, 1)]


def test_suggestion_precision_on_held_out_peer_lists_exceeds_threshold(sample):
    is_held_out = "xxhash64(asin) > 0"
    suggestions = suggest_peers(
        replace(sample, peers=sample.peers.where(f"NOT {is_held_out}"))
    ).collect()
    held_out_rows = (
        peer_entries(replace(sample, peers=sample.peers.where(is_held_out)))
        .where("peer <> sku")
        .collect()
    )

    held_out_edges = {
        (row.client_id, row.channel_id, row.sku, row.peer) for row in held_out_rows
    }
    product_keys = {edge[:3] for edge in held_out_edges}
    hits = [
        (*row[:3], row.peer_sku) in held_out_edges
        for row in suggestions
        if row[:3] in product_keys
    ]
    assert len(hits) > 500
    assert np.mean(hits) > 0.45


def test_suggestions_are_unique_and_exclude_self_and_products_with_peer_lists(mixed):
    products_with_peers = {
        (row.client_id, row.channel_id, row.sku)
        for row in peer_entries(mixed).where("peer <> sku").collect()
    }
    suggestions = (
        suggest_peers(mixed, suggestions=3).orderBy("suggestion_rank").toPandas()
    )

    assert len(suggestions) > 0 and suggestions.score.between(0, 1).all()
    for product_key, peers in suggestions.groupby(["client_id", "channel_id", "sku"]):
        assert product_key not in products_with_peers and product_key[2] not in set(
            peers.peer_sku
        )
        assert peers.peer_sku.is_unique and peers.score.is_monotonic_decreasing
        assert list(peers.suggestion_rank) == [1, 2, 3][: len(peers)]

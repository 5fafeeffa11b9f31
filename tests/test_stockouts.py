"""Tests for stockout episode detection across the blocks of days used to reduce shuffle volume."""

from __future__ import annotations

from datetime import timedelta

from shelflens.plans.listings.stockouts import find_stockout_episodes
from tests.stages import START_DATE, measured, generate_single_shop_tables


def test_finds_episodes_at_every_block_offset_without_shuffling_daily_rows(spark):
    availability = "CASE WHEN day - n IN (0, 2, 5) THEN 'unavailable' WHEN day - n NOT IN (1, 3) THEN 'available' END"
    observations = generate_single_shop_tables(
        spark, 64, 200, availability=availability
    ).observations

    with measured(spark) as stages:
        episodes = (
            find_stockout_episodes(observations)
            .drop("client_id", "channel_id")
            .collect()
        )

    dates = [START_DATE + timedelta(n) for n in range(70)]
    expected = [(str(n), dates[n], dates[n + 2], 2, dates[n + 4]) for n in range(64)]
    expected += [
        (str(n), dates[n + 5], dates[n + 5], 1, dates[n + 6]) for n in range(64)
    ]
    assert sorted(episodes) == sorted(expected)
    assert max(stage.rows_fetched for stage in stages) < 64 * 200 / 10

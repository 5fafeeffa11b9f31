"""Tests for upsert task sizing."""

from __future__ import annotations

from shelflens.operators import splitting
from shelflens.plans.ingest.upsert import LatestObservations
from tests.stages import measured, max_rows_per_task, generate_single_shop_tables


def test_upsert_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_TASK", 200)
    store = LatestObservations(spark, str(tmp_path))
    store.merge(generate_single_shop_tables(spark, 2000, 2, upd="1").observations)
    updates_df = generate_single_shop_tables(spark, 2000, 2, upd="2 * day").observations

    with measured(spark) as merge_stages:
        store.merge(updates_df)
    with measured(spark) as read_stages:
        units = sorted(row.upd for row in store.read().collect())

    assert units == [1] * 2000 + [2] * 2000
    assert (
        max(stage.tasks for stage in merge_stages) >= 8000 / 200
        and max_rows_per_task(read_stages) <= 200
    )

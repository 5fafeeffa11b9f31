"""Test task sizing in the buy-box win aggregation."""

from __future__ import annotations

from shelflens.operators import splitting
from shelflens.streaming.offers import UnauthorizedBuybox
from tests.stages import measured, generate_single_shop_tables


def test_win_count_for_single_shop_and_day_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(splitting, "ROWS_PER_TASK", 200)
    tables = generate_single_shop_tables(
        spark, 4000, 1, buybox="IF(n % 4 = 0, 'other', 'own')"
    )
    job = UnauthorizedBuybox(spark, str(tmp_path), tables)

    with measured(spark) as stages:
        job.store(job.transform(tables.observations.union(tables.observations)), 0)

    assert job.result().select("wins", "unauthorized_wins").collect() == [(4000, 1000)]
    assert max(stage.tasks for stage in stages) >= 8000 / 200

"""Tests for task sizing when processing the rating history."""

from __future__ import annotations

from shelflens.operators import splitting
from shelflens.plans.brands.drilldown import compute_review_growth_asof
from shelflens.plans.report.batch import ReportBatch
from tests.stages import measured, max_rows_per_task, generate_single_shop_tables


def test_review_growth_respects_rows_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_TASK", 200)
    batch = ReportBatch(
        generate_single_shop_tables(spark, 100, 60, rating_count="n * day")
    )

    with measured(spark) as stages:
        growth = compute_review_growth_asof(batch).collect()

    assert {row.sku: row.new_ratings for row in growth} == {
        str(n): 7 * n for n in range(100)
    }
    assert max_rows_per_task(stages) <= 200

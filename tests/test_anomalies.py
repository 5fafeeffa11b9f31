"""Test task sizing in sales anomaly detection."""

from __future__ import annotations

from datetime import date

from shelflens.operators import splitting
from shelflens.plans.brands.history import detect_brand_sales_anomalies
from tests.stages import measured, max_rows_per_task, generate_single_shop_tables


def test_catalog_join_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(splitting, "ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    tables = generate_single_shop_tables(
        session, 400, 40, upd="IF(day = 9, 100, day % 3)"
    )

    with measured(spark) as stages:
        anomalies = (
            detect_brand_sales_anomalies(tables)
            .select("crawl_date", "units", "median_units", "mad")
            .collect()
        )

    assert anomalies == [(date(2025, 1, 10), 40_000, 400, 400)]
    assert (
        max_rows_per_task(stages) <= 1000 + 400 / 16
    )  # Observations per task plus its share of the catalog

"""Tests for the shuffle volume of a full report."""

from __future__ import annotations

from dataclasses import replace

from shelflens import brand_reports
from shelflens.sources import workspace
from tests.rows import create_tables
from tests.stages import measured, generate_single_shop_tables
from tests.worked_case import build_example_rows


def test_sellers_of_unrequested_brands_are_not_shuffled(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    seller_expr = "concat_ws('', transform(sequence(1, 8), i -> sha2(concat_ws(',', n, day, i), 512)))"  # 1,024 bytes
    tables = generate_single_shop_tables(
        session, 400, 14, 20, buybox=seller_expr, upd="n", bsr_2="1"
    )
    example_tables = create_tables(session, build_example_rows())

    with measured(spark) as stages:
        (report,) = brand_reports(
            replace(
                tables, domains=example_tables.domains, channels=example_tables.channels
            )
        ).collect()

    products = [
        (product.sku, product.curr_bsr, product.bb_curr_tot)
        for product in report.section_3.top_products
    ]
    assert products == [(str(400 - rank), rank, 7) for rank in (20, 40, 60, 80, 100)]
    assert sum(stage.bytes_shuffled for stage in stages) < 0.5 * 400 * 14 * 1024

"""Tests for the shuffle volume of price undercut detection."""

from __future__ import annotations

from shelflens.streaming.offers import PeerUndercuts
from tests.stages import measured, generate_single_shop_tables


def test_peer_links_are_joined_per_month_not_per_day(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    tables = generate_single_shop_tables(
        session,
        100,
        30,
        price="CASE WHEN n <> 50 THEN 100 WHEN day = 4 THEN 75 ELSE 75.01 END",
    )
    job = PeerUndercuts(session, str(tmp_path), tables)

    with measured(spark) as stages:
        job.store(tables.observations, 0)

    alerts = job.result().selectExpr("day(crawl_date)", "sku", "peer_sku").collect()
    assert sorted(alerts) == [(5, str(n), "50") for n in range(42, 50)]
    assert max(stage.rows_shuffled for stage in stages) <= 100 * 30

"""Tests that streaming jobs match the batch result despite out-of-order data and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelflens import SourceError, Tables
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import read_table, table_path
from shelflens.streaming.brands import BrandDaily, RollingShare
from shelflens.streaming.listings import ListingState, StockoutAlerts
from shelflens.streaming.offers import PeerUndercuts, UnauthorizedBuybox
from shelflens.streaming.requests import HeadlineShares
from shelflens.streaming.source import read_stream
from tests.compare import assert_matches_definition
from tests.stops import inject_commit_failure


@pytest.mark.parametrize(
    "definition, job_type, stop_after",
    [
        ("stream_brand_daily", BrandDaily, "table"),
        ("stream_rolling_share", RollingShare, "days"),
        ("stream_listing_state", ListingState, "table"),
        ("stream_stockout_alerts", StockoutAlerts, "table"),
        ("stream_unauthorized_buybox", UnauthorizedBuybox, "wins"),
        ("stream_peer_undercuts", PeerUndercuts, "table"),
        ("stream_report_requests", HeadlineShares, "table"),
    ],
)
def test_job_recovers_from_failure_between_write_and_checkpoint(
    spark, mixed_dir, tmp_path, definition, job_type, stop_after
):
    role = "requests" if job_type is HeadlineShares else "observations"
    static_tables = (
        []
        if job_type in (ListingState, StockoutAlerts)
        else [Tables.read(spark, mixed_dir)]
    )
    rows = pq.read_table(table_path(mixed_dir, role))
    rows = rows.take(random.Random(4).sample(range(len(rows)), len(rows)))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    pq.write_table(rows[: len(rows) * 2 // 3], landing_dir / "first.parquet")
    failing_job = job_type(spark, str(tmp_path / "job"), *static_tables)
    inject_commit_failure(getattr(failing_job, stop_after), after_writing=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.catch_up(read_stream(spark, str(landing_dir), role))

    pq.write_table(rows[len(rows) * 2 // 3 :], landing_dir / "late.parquet")
    result = job_type(spark, str(tmp_path / "job"), *static_tables).catch_up(
        read_stream(spark, str(landing_dir), role)
    )

    assert_matches_definition(result, definition, mixed_dir)


@pytest.mark.parametrize("in_many_files", [False, True])
def test_replays_source_table_in_multiple_micro_batches(
    spark, mixed_dir, sample_dir, tmp_path, in_many_files
):
    data_dir = mixed_dir
    if in_many_files:
        data_dir = str(tmp_path)
        observations = read_table(spark, mixed_dir, "observations")
        observations.write.partitionBy("channel_id").parquet(
            table_path(data_dir, "observations")
        )
    job = ListingState(spark, str(tmp_path / "job"))

    result = job.replay(data_dir, batches=2)

    assert_matches_definition(result, "stream_listing_state", mixed_dir)
    job.replay(data_dir)
    assert len(job.table.labels()) == 2
    with pytest.raises(SourceError, match="other rows"):
        job.replay(sample_dir)


@pytest.mark.parametrize(
    "definition, job_type",
    [
        ("stream_brand_daily", BrandDaily),
        ("stream_rolling_share", RollingShare),
        ("stream_unauthorized_buybox", UnauthorizedBuybox),
        ("stream_peer_undercuts", PeerUndercuts),
    ],
)
def test_snapshots_limit_folders_scanned_per_micro_batch(
    spark, mixed_dir, tmp_path, monkeypatch, definition, job_type
):
    original_scan, scan_calls = StoredTable._scan, []
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, folders: scan_calls.append(folders)
        or original_scan(table, folders),
    )
    job = job_type(spark, str(tmp_path / "a job"), Tables.read(spark, mixed_dir))
    job.batches_per_snapshot = 2

    result = job.replay(mixed_dir, batches=5)

    assert len(job.table.labels()) == 5
    assert max(map(len, scan_calls)) == 3
    assert_matches_definition(result, definition, mixed_dir)

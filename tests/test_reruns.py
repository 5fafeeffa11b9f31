"""Tests that jobs which persist results are idempotent and recover from failures."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from shelflens import Tables
from shelflens.operators.splitting import split_by_range
from shelflens.plans.brands.history import WeeklyShareHistory
from shelflens.plans.ingest.loading import ObservationStore
from shelflens.plans.ingest.master import run_listing_master
from shelflens.plans.ingest.upsert import LatestObservations
from shelflens.plans.report.archive import ReportArchive
from shelflens.plans.report.batch import ReportBatch
from shelflens.plans.report.restatement import (
    ShareLedger,
    compute_first_and_final_shares,
)
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import materialize
from tests.compare import assert_matches_definition, assert_same_table
from tests.rows import create_tables, write_tables
from tests.stops import InjectedCommitError, inject_commit_failure
from tests.worked_case import build_example_rows


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def observations(spark, mixed_dir):
    return read_table(spark, mixed_dir, "observations").filter(
        "crawl_date IS NULL OR day(crawl_date) = 2"
    )


def test_restatement_is_idempotent_and_only_updates_requests_with_late_rows(
    spark, mixed_dir, tmp_path
):
    shares = materialize(
        compute_first_and_final_shares(ReportBatch.read(spark, mixed_dir))
    )
    ledger = ShareLedger(spark, str(tmp_path))
    ledger.record(shares)
    assert ledger.read().filter("changed OR late_rows > 0").count() == 0

    ledger.refresh(shares)
    files_after_refresh = read_file_contents(tmp_path)
    ledger.record(shares)
    ledger.refresh(shares)

    assert read_file_contents(tmp_path) == files_after_refresh
    assert (
        ledger.table.read().count()
        == shares.count() + shares.filter("late_rows > 0").count()
    )
    assert_matches_definition(ledger.read(), "report_restatement", mixed_dir)
    ledger.compact()
    assert ledger.table.read().count() == shares.count()
    assert_matches_definition(ledger.read(), "report_restatement", mixed_dir)


def test_retry_after_partial_load_stores_each_row_once(spark, observations, tmp_path):
    failing_store = ObservationStore(spark, str(tmp_path))
    inject_commit_failure(failing_store.quarantine, after_writing=False)
    with pytest.raises(InjectedCommitError):
        failing_store.load(observations)

    store = ObservationStore(spark, str(tmp_path))
    store.load(observations)
    files_after_load = read_file_contents(tmp_path)
    store.load(observations)

    assert read_file_contents(tmp_path) == files_after_load
    quarantine_df = store.quarantine.read()
    assert {row.outcome for row in quarantine_df.collect()} == {
        "missing_key",
        "out_of_range",
        "repeat",
    }
    assert_same_table(
        store.observations().unionByName(quarantine_df.drop("outcome")).toArrow(),
        observations.toArrow(),
    )
    assert list(tmp_path.glob("loaded/_data/*/crawl_date=2025-01-02"))


def test_incremental_loads_deduplicate_overlapping_inputs(
    spark, observations, tmp_path
):
    store = ObservationStore(spark, str(tmp_path))
    for condition in (
        "coalesce(upd, 0) < 5",
        "coalesce(upd, 0) > 2",
        "loaded_at IS NULL",
    ):
        store.load(observations.filter(condition))

    stored_df = store.observations().unionByName(
        store.quarantine.read().drop("outcome")
    )
    assert_same_table(stored_df.toArrow(), observations.toArrow())
    assert store.observations().count() == store.observations().distinct().count()


@pytest.mark.parametrize("requested_at", [None, datetime(2023, 5, 3)])
def test_requests_with_same_timestamp_are_split_across_commits(
    spark, tmp_path, requested_at
):
    data = build_example_rows()
    data["requests"] = [
        data["requests"][0] | {"request_id": n, "requested_at": requested_at}
        for n in range(6)
    ]
    archive = ReportArchive(spark, str(tmp_path))
    archive.publish(create_tables(spark, data), commits=3, stop_after=1)
    assert sorted(row.request_id for row in archive.documents().collect()) == [0, 1]
    assert all(name.endswith(".parquet") for name in archive.published().inputFiles())


def test_retry_publishes_ids_indexed_before_failure(spark, tmp_path):
    tables = create_tables(spark, build_example_rows())
    failing_archive = ReportArchive(spark, str(tmp_path))
    inject_commit_failure(failing_archive._nested, after_writing=False)
    with pytest.raises(InjectedCommitError):
        failing_archive.publish(tables)

    archive = ReportArchive(spark, str(tmp_path))
    assert archive.find(1) is None
    archive.publish(tables)

    assert archive.published().count() == archive.documents().count() == 1


def test_rerun_overwrites_listing_master(spark, mixed_dir, tmp_path):
    run_listing_master(spark, mixed_dir, str(tmp_path / "master"))
    assert (
        run_listing_master(
            spark,
            write_tables(tmp_path, build_example_rows()),
            str(tmp_path / "master"),
        ).count()
        == 7
    )


def test_upsert_is_idempotent_and_order_independent(spark, observations, tmp_path):
    bulk_store = LatestObservations(spark, str(tmp_path / "at once"))
    bulk_store.merge(observations)
    first_df, second_df = split_by_range(observations, "rating_count", 2)
    incremental_store = LatestObservations(spark, str(tmp_path / "piecemeal"))
    incremental_store.merge(second_df)
    incremental_store.merge(first_df)
    rows_written = incremental_store.table.read().count()

    incremental_store.merge(second_df)

    assert incremental_store.table.read().count() == rows_written
    assert_same_table(incremental_store.read().toArrow(), bulk_store.read().toArrow())
    incremental_store.compact()
    assert_same_table(
        incremental_store.table.read().toArrow(), bulk_store.read().toArrow()
    )


def test_backfill_overwrites_only_target_weeks(spark, mixed_dir, tmp_path):
    tables = Tables.read(spark, mixed_dir)
    history = WeeklyShareHistory(spark, str(tmp_path))
    incomplete_df = tables.observations.filter(
        "crawl_date NOT BETWEEN DATE '2025-01-29' AND DATE '2025-02-09'"
    )
    history.backfill(replace(tables, observations=incomplete_df))
    recent_tables = replace(
        tables,
        observations=tables.observations.filter("crawl_date >= DATE '2025-01-15'"),
    )

    history.backfill(recent_tables, days=(date(2025, 1, 29), date(2025, 2, 4)))

    assert_matches_definition(history.read(), "weekly_brand_shares", mixed_dir)


def test_backfill_drops_empty_week_and_updates_following_week(spark, tmp_path):
    tables = create_tables(spark, build_example_rows())
    history = WeeklyShareHistory(spark, str(tmp_path))

    def backfill_and_collect(condition):
        history.backfill(
            replace(tables, observations=tables.observations.filter(condition)),
            (date(2023, 4, 26),) * 2,
        )
        weeks = (
            history.read()
            .filter("brand IN ('acme', 'dune')")
            .sort("week_start")
            .collect()
        )
        return [
            (row.week_start.day, float(row.ms_vol), float(row.prev_ms_vol))
            for row in weeks
        ]

    history.backfill(tables)

    assert backfill_and_collect("sku <> 'B1'") == [
        (17, 100, 0),
        (24, 37.29, 0),
        (1, 100, 37.29),
    ]
    assert backfill_and_collect("false") == [(17, 100, 0), (1, 100, 0)]


def test_failed_backfill_and_compaction_leave_history_unchanged(spark, tmp_path):
    tables = create_tables(spark, build_example_rows())
    history = WeeklyShareHistory(spark, str(tmp_path))
    history.backfill(tables)
    expected = history.read().toArrow()
    failing_history = WeeklyShareHistory(spark, str(tmp_path))
    inject_commit_failure(failing_history.backfills, after_writing=False)
    with pytest.raises(InjectedCommitError):
        failing_history.backfill(
            replace(tables, observations=tables.observations.filter("sku <> 'B1'"))
        )

    assert_same_table(history.read().toArrow(), expected)
    history.compact()
    assert_same_table(history.read().toArrow(), expected)
    assert history.weeks.read().count() == len(expected)

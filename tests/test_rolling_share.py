"""Tests for the shuffle volume and failure recovery of the sliding-window share job."""

from __future__ import annotations

from datetime import date

import pytest

from shelflens import Tables
from shelflens.streaming import brands
from shelflens.streaming.brands import RollingShare
from tests.compare import assert_matches_definition
from tests.rows import create_source_df, write_tables
from tests.stages import measured, generate_single_shop_tables
from tests.stops import InjectedCommitError, inject_commit_failure
from tests.worked_case import build_example_rows


def test_daily_rows_are_not_shuffled_once_per_window(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = generate_single_shop_tables(
        session, 200, 40, brands=200, overall_impressions="1"
    )
    job = RollingShare(session, str(tmp_path), tables)

    with measured(spark) as stages:
        job.store(tables.observations, 0)

    windows = job.result().collect()
    assert (
        len(windows) == 200 * 46
        and sum(row.impressions for row in windows) == 7 * 200 * 40
    )
    assert {float(row.sov) for row in windows} == {0.5}
    assert max(stage.rows_shuffled for stage in stages) <= len(windows)


def test_batch_does_not_reread_shuffle_output(spark, tmp_path):
    tables = generate_single_shop_tables(
        spark, 200, 40, brands=200, overall_impressions="1"
    )
    job = RollingShare(spark, str(tmp_path), tables)

    with measured(spark) as stages:
        job.store(tables.observations, 0)

    assert sum(stage.rows_fetched for stage in stages) <= sum(
        stage.rows_shuffled for stage in stages
    )


def test_batch_shuffles_each_day_and_window_about_once(spark, tmp_path):
    tables = generate_single_shop_tables(
        spark, 200, 40, brands=200, overall_impressions="1"
    )
    job = RollingShare(spark, str(tmp_path), tables)

    with measured(spark) as stages:
        job.store(tables.observations, 0)

    observation_rows = 200 * 40
    daily_rows = 200 * 40
    window_rows = 200 * 46
    assert sum(stage.rows_fetched for stage in stages) < 1.2 * (
        observation_rows + daily_rows + window_rows
    )


@pytest.mark.parametrize("brands_per_task", [1, 100])
def test_handles_null_duplicate_and_late_rows_after_failure_and_compaction(
    spark, tmp_path, monkeypatch, brands_per_task
):
    monkeypatch.setattr(brands, "ROWS_PER_TASK", brands_per_task)
    data = build_example_rows()
    early_rows, (base_row, *_) = data["observations"], data["observations"]
    late_rows = [
        base_row,
        base_row,
        *(base_row | {column: None} for column in ("client_id", "sku", "crawl_date")),
    ]
    late_rows.append(
        base_row | {"crawl_date": date(2023, 3, 5), "overall_impressions": None}
    )
    data["brands"] += [data["brands"][0], data["brands"][0] | {"brand": None}]
    data_dir = write_tables(tmp_path, data | {"observations": early_rows + late_rows})
    failing_job, resumed_job = (
        RollingShare(spark, str(tmp_path / "job"), Tables.read(spark, data_dir))
        for _ in range(2)
    )

    failing_job.store(create_source_df(spark, "observations", early_rows), 0)
    inject_commit_failure(failing_job.days, after_writing=True)
    with pytest.raises(InjectedCommitError):
        failing_job.store(create_source_df(spark, "observations", late_rows), 1)
    resumed_job.compact()
    resumed_job.store(create_source_df(spark, "observations", late_rows), 1)
    resumed_job.store(create_source_df(spark, "observations", []), 2)

    assert_matches_definition(resumed_job.result(), "stream_rolling_share", data_dir)

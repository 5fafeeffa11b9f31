from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelflens import SourceError, Tables
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.sinks.stored import StoredTable
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import read_table, table_path
from shelflens.sources.workspace import materialize, get_workspace_dir
from shelflens.streaming.days import filter_to_days, create_weekly_table, with_week

SCHEMA = "day int, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def contents(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_schema_validation_reports_all_errors(spark, tmp_path):
    spark.sql("SELECT 'one' AS id").write.parquet(table_path(str(tmp_path), "clients"))
    message = (
        "client_master: column id is string, expected bigint; column country is missing"
    )
    with pytest.raises(SourceError, match=message):
        Tables.read(spark, str(tmp_path), "clients")


def test_read_upcasts_narrower_types_and_drops_extra_columns(spark, tmp_path):
    source_df = spark.sql("SELECT 'x' AS note, 'IN' AS COUNTRY, 7 AS id")
    source_df.write.parquet(table_path(str(tmp_path), "clients"))
    connected_tables = Tables.connect(
        spark, {"client_master": source_df}.get, "clients"
    )

    for clients in (
        read_table(spark, str(tmp_path), "clients"),
        connected_tables.clients,
    ):
        assert clients.dtypes == [("id", "bigint"), ("country", "string")]
        assert clients.collect() == [(7, "IN")]


def test_partitioned_source_preserves_declared_column_order(spark, tmp_path):
    spark.sql("SELECT 7 AS id, 'IN' AS country").write.partitionBy("id").parquet(
        table_path(str(tmp_path), "clients")
    )
    assert (
        read_table(spark, str(tmp_path), "clients").schema == SOURCES["clients"].schema
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())

    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(cluster_session)


def test_labelled_commit_is_idempotent(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert contents(table) == []

    table.commit(rows((1, "a")), "day 1/=+")
    retry_df = table.commit(rows((1, "other")), "day 1/=+")
    table.commit(rows((1, "a")))

    assert retry_df.collect() == [(1, "a")]
    assert contents(table) == [(1, "a"), (1, "a")]
    assert table.labels() == ["day 1/=+", ""]


def test_write_without_commit_marker_is_ignored(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    table.commit(rows((1, "a")))
    # Simulate a partial file left behind by an interrupted writer.
    orphan_dir = tmp_path / "_data" / "batch=0000000001-abandoned-addition-"
    (orphan_dir / "day=2").mkdir(parents=True)
    (orphan_dir / "day=2" / "part-0.parquet").write_bytes(b"PAR1")

    assert contents(table) == [(1, "a")]
    table.commit(rows((2, "b"), (None, "c")))
    assert contents(table) == [(1, "a"), (2, "b"), (None, "c")]
    assert table.unused_folders() == [str(orphan_dir)]


def test_latest_batch_supersedes_all_earlier_rows_for_key(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.commit(rows((1, "a"), (1, "b"), (2, "kept"), (None, "old")))
    initial_df = table.read()
    table.commit(rows((1, "c"), (None, "new")))
    table.commit(rows())

    assert latest_batch_per_key(table.batches(), ["day"]).sort("name").collect() == [
        (1, "c"),
        (2, "kept"),
        (None, "new"),
    ]
    assert initial_df.count() == 4


def test_snapshot_supersedes_earlier_batches_but_retains_labels(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.commit(rows((1, "a"), (2, "b")), "first")
    table.commit(rows((1, "c")))
    table.replace(latest_batch_per_key(table.batches(), ["day"]))
    table.commit(rows((1, "a"), (2, "b")), "first")
    table.commit(rows((3, "d")))

    assert contents(table) == [(1, "c"), (2, "b"), (3, "d")]
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_batch_order_is_preserved_after_deleting_unused_folders(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for name in "ab":
        table.commit(rows((1, name)))
    table.replace(rows((1, "c")))
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    table.commit(rows((2, "d")))

    assert contents(table) == [(1, "c"), (2, "d")]


def test_direct_parquet_read_fails_instead_of_returning_superseded_rows(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(table.commit(rows((1, "a"))))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_week_partitioned_table_can_be_filtered_by_day(spark, tmp_path):
    days = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 20)]
    table = create_weekly_table(spark, str(tmp_path), "crawl_date date")
    table.commit(
        with_week(spark.createDataFrame([(day,) for day in days], "crawl_date date"))
    )

    assert sorted(filter_to_days(table.read(), days).collect()) == [
        (day,) for day in days
    ]
    assert sorted(filter_to_days(table.read(), [days[0], days[2]]).collect()) == [
        (days[0],),
        (days[2],),
    ]
    assert filter_to_days(table.read(), []).collect() == []

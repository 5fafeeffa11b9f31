"""Test the output written by the report archive."""

from __future__ import annotations

import json

import pytest

from shelflens import SourceError
from shelflens.plans.report.archive import ReportArchive
from shelflens.sinks.stored import StoredTable
from tests.rows import create_tables
from tests.worked_case import build_example_rows


def test_documents_are_compressed_and_readable_alongside_uncompressed_files(
    spark, tmp_path
):
    archive = ReportArchive(spark, str(tmp_path))
    archive.publish(create_tables(spark, build_example_rows()))
    document = archive.find(1)

    assert (
        sum(path.stat().st_size for path in tmp_path.glob("_data/*/shard=*/part-*"))
        < len(document) / 2
    )

    uncompressed_df = spark.sql(
        "SELECT 2L AS request_id, named_struct('client_id', 7L) AS report, 0 AS shard"
    )
    StoredTable(spark, str(tmp_path), uncompressed_df.schema, "shard", "json").commit(
        uncompressed_df
    )
    actual = {
        row.request_id: json.loads(row.report) for row in archive.documents().collect()
    }
    assert actual == {1: json.loads(document), 2: {"client_id": 7}}


def create_two_client_tables(spark, requests):
    """Create the example tables for clients 1 and 2, with one request per ``(request_id, client_id)`` pair."""
    rows_by_table = {
        table_name: rows + build_example_rows(2)[table_name]
        for table_name, rows in build_example_rows().items()
    }
    request_rows = [
        rows_by_table["requests"][0]
        | {"request_id": request_id, "client_id": shop_id, "channel_id": shop_id}
        for request_id, shop_id in requests
    ]
    return create_tables(spark, rows_by_table | {"requests": request_rows})


def test_publishes_each_shop_in_one_commit_and_keeps_null_shop_requests(
    spark, tmp_path
):
    requests = [(0, 2), (1, 1), (2, 2), (3, 1), (4, None)]
    tables = create_two_client_tables(spark, requests)
    archive = ReportArchive(spark, str(tmp_path))

    archive.publish(tables, commits=2, stop_after=1)
    assert sorted(row.request_id for row in archive.published().collect()) == [1, 3, 4]

    archive.publish(tables)
    assert (
        sorted(archive.reports().select("request_id", "client_id").collect())
        == requests
    )


def test_rejects_duplicate_request_id_across_shops(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    with pytest.raises(SourceError, match="request_id 7 is repeated"):
        archive.publish(create_two_client_tables(spark, [(7, 1), (7, 2)]), commits=2)
    assert archive.documents().isEmpty()


def test_publish_without_requests_leaves_archive_empty(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    archive.publish(create_two_client_tables(spark, []), commits=2)
    assert archive.documents().isEmpty()

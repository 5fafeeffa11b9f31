"""Test that an extract contains all the data needed to reproduce the reports for its requests."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from shelflens import SourceError
from shelflens.plans.report.category import run_market_share
from shelflens.plans.report.document import run_brand_report
from shelflens.plans.report.extract import open_extract, write_extract
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import table_path
from tests.rows import create_tables
from tests.worked_case import REQUEST, build_example_rows


def test_single_report_extract_preserves_empty_table_schemas_and_rejects_overwrite(
    spark, tmp_path
):
    tables = create_tables(
        spark, build_example_rows() | {"sellers": [], "requests": []}
    )

    extract = write_extract(tables, str(tmp_path), REQUEST)

    expected_counts = {"observations": 10, "peers": 2, "sellers": 0, "requests": 1}
    assert {
        table_name: getattr(extract, table_name).count()
        for table_name in expected_counts
    } == expected_counts
    assert all(
        spark.read.parquet(table_path(tmp_path, table_name)).schema
        == SOURCES[table_name].schema
        for table_name in SOURCES
    )
    assert list(map(float, run_market_share(spark, str(tmp_path)).first()[1:])) == [
        26,
        20,
        14.38,
        12.99,
    ]
    with pytest.raises(AnalysisException, match="exists"):
        write_extract(tables, str(tmp_path), REQUEST)


def test_rejects_incomplete_extract(spark, tmp_path):
    tables = create_tables(spark, build_example_rows())
    failing_df = tables.sellers.filter(
        "assert_true(seller_details IS NULL, 'stopped on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write_extract(replace(tables, sellers=failing_df), str(tmp_path))

    with pytest.raises(SourceError, match="no finished extract"):
        open_extract(spark, str(tmp_path))

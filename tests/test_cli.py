from __future__ import annotations

import json

import duckdb
import pytest

from shelflens.cli import main
from shelflens.jobs import discover_jobs
from shelflens.plans.report.archive import ReportArchive
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import read_table, table_path
from tests.compare import assert_same_table
from tests.rows import write_tables
from tests.worked_case import build_example_rows

EXAMPLE_REQUEST_ARGS = "--client 1 --channel 1 --category vitamins --brand acme --as-of 2023-05-02 --period-start 2023-04-26"


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path, build_example_rows())


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_run_writes_output_in_requested_format(data_dir, tmp_path):
    output_dir = tmp_path / "result"
    assert (
        main(
            [
                "run",
                "authorized_sellers",
                "--data",
                data_dir,
                "--output",
                str(output_dir),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert [part.read_text() for part in output_dir.glob("*.csv")] == [
        "client_id,seller,source_rows\n1,acme store,1\n"
    ]


def test_report_is_reproducible_from_extract(data_dir, tmp_path, capsys):
    extract_dir = str(tmp_path / "extract")
    assert (
        main(
            [
                "report",
                "--data",
                data_dir,
                "--extract",
                extract_dir,
                *EXAMPLE_REQUEST_ARGS.split(),
            ]
        )
        == 0
    )
    assert main(["report", "--data", extract_dir, *EXAMPLE_REQUEST_ARGS.split()]) == 0

    original, reproduced = (
        json.loads(line) | {"report_generated_at": None}
        for line in capsys.readouterr().out.splitlines()
    )
    assert original == reproduced and original["section_3"]["top_products"]


def test_report_prints_json(data_dir, capsys):
    request_args = "--client 1 --channel 1 --category vitamins --brand acme --as-of 2023-05-02 --period-start 2023-04-30"

    assert (
        main(["report", "--data", data_dir, "--equal-periods", *request_args.split()])
        == 0
    )

    (shares,) = json.loads(capsys.readouterr().out)["section_1"][
        "sec1_ms_discreet_values"
    ]
    assert (shares["curr_ms_vol"], shares["prev_ms_vol"]) == (100, 0)


def test_load_resumable_publish_and_report_end_to_end(spark, tmp_path, capsys):
    rows_by_table = build_example_rows()
    rows_by_table["observations"] += [
        rows_by_table["observations"][1],
        rows_by_table["observations"][1] | {"rating": 9},
    ]
    rows_by_table["requests"].append(rows_by_table["requests"][0] | {"request_id": 2})
    source_args = [
        "--data",
        write_tables(tmp_path, rows_by_table),
        "--store",
        str(tmp_path / "store"),
    ]
    publish_args = ["publish", *source_args, "--archive", str(tmp_path / "archive")]
    archive = ReportArchive(spark, str(tmp_path / "archive"))

    assert main(publish_args) == 1
    assert main(["load", *source_args]) == main(["load", *source_args]) == 0
    assert main([*publish_args, "--commits", "2", "--stop-after", "1"]) == 0
    assert archive.documents().count() == 1
    assert main(publish_args) == 0
    assert (
        main(
            [
                "report",
                *source_args[:2],
                "--folder",
                str(tmp_path / "store"),
                *EXAMPLE_REQUEST_ARGS.split(),
            ]
        )
        == 0
    )

    reports = [
        capsys.readouterr().out,
        *(row.report for row in archive.documents().collect()),
    ]
    shares = [
        json.loads(report)["section_1"]["sec1_ms_discreet_values"][0]["curr_ms_vol"]
        for report in reports
    ]
    assert shares == [14.38] * 3


def test_run_passes_date_and_folder_options_to_job(data_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "units_forecast", "--data", data_dir])
    assert "'cutoff'" in capsys.readouterr().err

    assert (
        main(["run", "units_forecast", "--data", data_dir, "--cutoff", "2023-04-25"])
        == 0
    )
    assert "2023-04-26" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "weekly_brand_shares",
                "--data",
                data_dir,
                "--folder",
                str(tmp_path / "weeks"),
            ]
        )
        == 0
    )
    assert list(tmp_path.glob("weeks/_data/*/week_start=2023-04-24"))


def test_csv_import_is_lossless(spark, mixed_dir, tmp_path):
    for table_name, source in SOURCES.items():
        duckdb.read_parquet(table_path(mixed_dir, table_name)).write_csv(
            str(tmp_path / f"{source.name}.csv")
        )
    imported_dir = str(tmp_path / "imported")

    assert main(["import", "--exports", str(tmp_path), "--data", imported_dir]) == 0

    for table_name in SOURCES:
        assert_same_table(
            read_table(spark, imported_dir, table_name).toArrow(),
            read_table(spark, mixed_dir, table_name).toArrow(),
        )


def test_invalid_source_schema_prints_one_line_error(spark, tmp_path, capsys):
    spark.sql("SELECT 1 AS client_id").write.parquet(
        table_path(str(tmp_path), "sellers")
    )
    assert main(["run", "authorized_sellers", "--data", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == "shelflens: preferred_sellers: column seller_details is missing\n"
    )

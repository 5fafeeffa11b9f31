"""Command-line interface. See ``python -m shelflens --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from shelflens.jobs import discover_jobs
from shelflens.plans.ingest.loading import ObservationStore
from shelflens.plans.report.archive import ReportArchive
from shelflens.plans.report.document import (
    all_brand_reports,
    as_documents,
    brand_report,
)
from shelflens.plans.report.end_to_end import load_and_report_one
from shelflens.plans.report.extract import write_extract
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.session import build_session
from shelflens.sources.exports import make_csv_reader, write_sources
from shelflens.sources.schemas import SOURCES, SourceError
from shelflens.sources.tables import REPORT_TABLES, Tables, read_table

_JOB_ARGUMENTS = ("folder", "as_of", "period_start", "cutoff")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except SourceError as error:
        print(f"shelflens: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(given: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(given: argparse.Namespace) -> None:
    job = discover_jobs()[given.job]
    job_kwargs = {
        name: getattr(given, name)
        for name in _JOB_ARGUMENTS
        if getattr(given, name) is not None
    }
    try:
        inspect.signature(job).bind(None, given.data, **job_kwargs)
    except TypeError as error:
        given.parser.error(f"{given.job}: {error}")
    _output_result(job(build_session(given.master), given.data, **job_kwargs), given)


def _load_observations(given: argparse.Namespace) -> None:
    spark = build_session(given.master)
    ObservationStore(spark, given.store).load(
        read_table(spark, given.data, "observations")
    )


def _run_brand_report(given: argparse.Namespace) -> None:
    request = ReportRequest(
        given.client,
        given.channel,
        given.category,
        given.brand,
        given.as_of,
        given.period_start,
    )
    tables = _read_tables(given, *REPORT_TABLES)
    options = _build_report_options(given)
    if given.extract is not None:
        tables = write_extract(tables, given.extract, request, options)
    if given.folder is None:
        print(as_documents(brand_report(tables, request, options)).first()["report"])
    else:
        print(load_and_report_one(tables, given.folder, request, options))


def _run_all_brand_reports(given: argparse.Namespace) -> None:
    reports_df = all_brand_reports(
        _read_tables(given, *REPORT_TABLES),
        given.as_of,
        given.period_start,
        _build_report_options(given),
    )
    _output_result(as_documents(reports_df), given)


def _publish_reports(given: argparse.Namespace) -> None:
    archive = ReportArchive(build_session(given.master), given.archive)
    archive.publish(
        _read_tables(given, *SOURCES),
        _build_report_options(given),
        given.commits,
        given.stop_after,
    )


def _read_tables(given: argparse.Namespace, *table_names: str) -> Tables:
    spark = build_session(given.master)
    if given.store is None:
        return Tables.read(spark, given.data, *table_names)
    store = ObservationStore(spark, given.store)
    if not store.loaded.labels():
        raise SourceError(f"nothing has been loaded into {given.store}")
    other_tables = Tables.read(
        spark, given.data, *(name for name in table_names if name != "observations")
    )
    return replace(other_tables, observations=store.observations())


def _import_csv_exports(given: argparse.Namespace) -> None:
    spark = build_session(given.master)
    write_sources(
        Tables.connect(spark, make_csv_reader(spark, given.exports), *given.tables),
        given.data,
    )


def _build_report_options(given: argparse.Namespace) -> ReportOptions:
    return ReportOptions(
        equal_periods=given.equal_periods, paid_index_base=given.paid_index_base
    )


def _output_result(result_df: DataFrame, given: argparse.Namespace) -> None:
    if given.output is None:
        result_df.show()
    else:
        result_df.write.format(given.format).options(
            header=True, ignoreNullFields=False
        ).save(given.output)


def _build_parser() -> argparse.ArgumentParser:
    source_args, output_args, period_args, report_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_args.add_argument(
        "--data", required=True, help="folder of the Parquet source tables"
    )
    source_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    output_args.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    output_args.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    period_args.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="last day of the current period",
    )
    period_args.add_argument(
        "--period-start", required=True, type=date.fromisoformat, help="its first day"
    )
    report_args.add_argument(
        "--store", help="take the observations from this folder of the load command"
    )
    report_args.add_argument(
        "--equal-periods",
        action="store_true",
        help="compare with an equally long earlier period",
    )
    report_args.add_argument(
        "--paid-index-base", default="organic", choices=["organic", "paid"]
    )

    parser = argparse.ArgumentParser(
        prog="shelflens", description="Brand analytics for online marketplaces."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[source_args, output_args], help="run a job by name"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--folder", help="where a job that stores a table keeps it, and resumes from"
    )
    for date_flag in ("--as-of", "--period-start", "--cutoff"):
        run_parser.add_argument(
            date_flag, type=date.fromisoformat, help="for the jobs that take this date"
        )
    run_parser.set_defaults(command=_run_job, parser=run_parser)

    load_parser = subparsers.add_parser(
        "load", parents=[source_args], help="add the observations that a store lacks"
    )
    load_parser.add_argument(
        "--store", required=True, help="folder of the loaded and the quarantined rows"
    )
    load_parser.set_defaults(command=_load_observations)

    report_parser = subparsers.add_parser(
        "report",
        parents=[source_args, period_args, report_args],
        help="print one report as JSON",
    )
    report_parser.add_argument("--client", required=True, type=int)
    report_parser.add_argument("--channel", required=True, type=int)
    report_parser.add_argument("--category", required=True, help="in lower case")
    report_parser.add_argument("--brand", required=True, help="in lower case")
    report_parser.add_argument(
        "--folder",
        help="first load the observations into this folder, and keep the report there",
    )
    report_parser.add_argument(
        "--extract",
        help="first copy the rows that the report needs into this new folder",
    )
    report_parser.set_defaults(command=_run_brand_report)

    all_brands_parser = subparsers.add_parser(
        "all-brands",
        parents=[source_args, period_args, report_args, output_args],
        help="report on every brand",
    )
    all_brands_parser.set_defaults(command=_run_all_brand_reports)

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[source_args, report_args],
        help="add the missing reports to an archive",
    )
    publish_parser.add_argument(
        "--archive", required=True, help="folder of the archive"
    )
    publish_parser.add_argument(
        "--commits",
        default=1,
        type=int,
        help="instalments, of which a stop loses one at most",
    )
    publish_parser.add_argument(
        "--stop-after", type=int, help="end after this many instalments"
    )
    publish_parser.set_defaults(command=_publish_reports)

    import_parser = subparsers.add_parser(
        "import", parents=[source_args], help="turn CSV exports into new source tables"
    )
    import_parser.add_argument(
        "--exports", required=True, help="folder of <table>.csv files or folders"
    )
    import_parser.add_argument(
        "--tables",
        nargs="+",
        default=[],
        choices=SOURCES,
        help="all of them if not given",
    )
    import_parser.set_defaults(command=_import_csv_exports)
    return parser

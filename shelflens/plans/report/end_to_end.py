"""Ingest raw deliveries and publish reports, keeping all state in one directory so an interrupted run can resume."""

from __future__ import annotations

import zlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.splitting import split_by_range
from shelflens.plans.ingest.loading import ObservationStore
from shelflens.plans.report.archive import ReportArchive
from shelflens.plans.report.document import (
    BODY_COLUMNS,
    create_request_df,
    with_json_body,
)
from shelflens.plans.report.extent import RequestBounds
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.sources.tables import Tables
from shelflens.sources.workspace import new_workspace_path

_SHOP_DAY_KEY = ["client_id", "channel_id", "crawl_date"]


def load_and_report(
    tables: Tables,
    output_dir: str,
    options: ReportOptions = ReportOptions(),
    deliveries: int = 3,
) -> DataFrame:
    """Load the observations in arrival order, then build every request's report from the stored table.

    Returns one row per request with its published report body as JSON. The ``loaded_rows`` and
    ``quarantined_rows`` counts for its client, channel and window indicate the quality of the underlying data.
    """
    store, archive = _load_and_publish(tables, output_dir, options, deliveries)
    reports = with_json_body(archive.reports()).select("request_id", *BODY_COLUMNS)
    return _count_rows_per_request(store, tables.requests, options).join(
        reports, "request_id"
    )


def load_and_report_one(
    tables: Tables,
    output_dir: str,
    request: ReportRequest,
    options: ReportOptions = ReportOptions(),
) -> str:
    """Load the observations, publish the report for a single request and return its JSON document."""
    request_df = create_request_df(tables.clients.sparkSession, request)
    _, archive = _load_and_publish(
        replace(tables, requests=request_df), output_dir, options, deliveries=1
    )
    return archive.find(request_df.first()["request_id"])


def _load_and_publish(
    tables: Tables, output_dir: str, options: ReportOptions, deliveries: int
) -> tuple[ObservationStore, ReportArchive]:
    spark = tables.requests.sparkSession
    store = ObservationStore(spark, output_dir)
    for delivery in split_by_range(tables.observations, "loaded_at", deliveries):
        store.load(delivery)
    # Published reports are immutable, so new rows or different options create a new archive version.
    version = f"{len(store.loaded.labels())}-{zlib.crc32(repr(options).encode()):08x}"
    archive = ReportArchive(spark, f"{output_dir}/reports/edition-{version}")
    archive.publish(replace(tables, observations=store.observations()), options)
    return store, archive


def _count_rows_per_request(
    store: ObservationStore, requests: DataFrame, options: ReportOptions
) -> DataFrame:
    stored_df = store.observations().unionByName(
        store.quarantine.read(), allowMissingColumns=True
    )
    count_exprs = {
        "loaded_rows": "count_if(outcome IS NULL)",
        "quarantined_rows": "count(outcome)",
    }
    bounds_predicate = RequestBounds(requests, options.window_start).condition(
        *_SHOP_DAY_KEY
    )
    daily_counts = (
        stored_df.filter(bounds_predicate)
        .groupBy(*_SHOP_DAY_KEY)
        .agg(*named_columns(**count_exprs))
    )
    window_dates = f"IF({options.window_start} <= as_of, sequence({options.window_start}, as_of), NULL)"
    request_daily_counts = requests.selectExpr(
        "*", f"explode_outer({window_dates}) AS crawl_date"
    ).join(prepare_for_skew_join(daily_counts), _SHOP_DAY_KEY, "left")
    return request_daily_counts.groupBy("request_id").agg(
        *named_columns(**{name: total(name) for name in count_exprs})
    )


def run_load_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries into a stored table, and publish every request's report from it."""
    return load_and_report(
        Tables.read(spark, data_dir),
        output_dir or new_workspace_path(spark, "load-and-report"),
    )

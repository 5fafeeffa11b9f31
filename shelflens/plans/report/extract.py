"""Snapshot the source rows for a set of requests, so their reports can be reproduced after the sources change.

An extract has the same layout as any source folder, including the requests table, so every report job can read it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.columns import named_columns
from shelflens.operators.joins import prepare_for_skew_join
from shelflens.operators.peer_lists import MONTH_KEY, CLIENT_CHANNEL_KEY
from shelflens.plans.report.document import create_request_df
from shelflens.plans.report.extent import RequestBounds, filter_to_requested_days
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.session import run_concurrently
from shelflens.sinks.stored import SUCCESS_MARKER_OPTIONS, has_success_marker
from shelflens.sources.schemas import SOURCES, SourceError
from shelflens.sources.tables import REPORT_TABLES, Tables, table_path
from shelflens.sources.workspace import materialize, new_workspace_path

_SHOP_MATCH_KEYS = {column: column for column in CLIENT_CHANNEL_KEY}
_COUNTRY_MATCH_KEYS = {"country": "lower(country_code)"}

# Semi-join keys per table, as request column -> SQL expression over the source row.
# A row is required if it matches at least one request on all of its table's keys.
_MATCH_KEYS_BY_TABLE = {
    "observations": _SHOP_MATCH_KEYS | {"day": "crawl_date"},
    "catalog": _SHOP_MATCH_KEYS | _COUNTRY_MATCH_KEYS | {"category": "lower(category)"},
    "brands": _SHOP_MATCH_KEYS,
    "peers": _SHOP_MATCH_KEYS
    | _COUNTRY_MATCH_KEYS
    | {column: column for column in MONTH_KEY},
    "sellers": {"client_id": "client_id"},
    "clients": {"client_id": "id"},
    "channels": {"channel_id": "id"},
    "domains": {"channel_id": "channel_id"} | _COUNTRY_MATCH_KEYS,
}
_PERIOD_EXPRS = {"observations": "crawl_date", "peers": "make_date(year, month, 1)"}


def filter_required_rows(
    tables: Tables, options: ReportOptions = ReportOptions()
) -> Tables:
    """Filter each source table to the rows required by any request, preserving values and duplicates."""
    window_start = options.window_start
    requests = tables.requests
    countries = tables.clients.selectExpr(
        "id AS client_id", "lower(country) AS country"
    )
    month_columns = named_columns(
        **{column: f"{column}(period_start)" for column in MONTH_KEY}
    )
    request_keys = requests.select(
        *CLIENT_CHANNEL_KEY,
        "category",
        "as_of",
        *named_columns(first_day=window_start),
        *month_columns,
    ).distinct()
    request_keys = materialize(request_keys.join(countries, "client_id", "left"))
    request_days = request_keys.filter("first_day <= as_of").selectExpr(
        *CLIENT_CHANNEL_KEY, "explode(sequence(first_day, as_of)) AS day"
    )

    bounds = RequestBounds(requests, window_start)
    prefiltered = bounds.narrow(tables)
    candidates = filter_to_requested_days(
        prefiltered.observations.filter(bounds.condition("crawl_date")),
        request_keys,
        "first_day",
    )
    prefiltered = replace(
        prefiltered, observations=candidates.select(*tables.observations.columns)
    )

    def filter_table(table: str, match_keys: dict[str, str]) -> DataFrame:
        keys = (request_days if "day" in match_keys else request_keys).select(
            *named_columns(**{f"wanted_{name}": name for name in match_keys})
        )
        join_condition = " AND ".join(
            f"{expr} = wanted_{name}" for name, expr in match_keys.items()
        )
        return getattr(prefiltered, table).join(
            prepare_for_skew_join(keys.distinct()), F.expr(join_condition), "left_semi"
        )

    return Tables(
        requests=requests,
        **{
            table: filter_table(table, match_keys)
            for table, match_keys in _MATCH_KEYS_BY_TABLE.items()
        },
    )


def write_extract(
    tables: Tables,
    folder: str,
    request: ReportRequest | None = None,
    options: ReportOptions = ReportOptions(),
) -> Tables:
    """Write the rows required by ``request`` (default: all of ``tables.requests``) to a new folder and open the extract.

    The requests table is written last and marks the extract as complete. Existing data is never overwritten, and an
    interrupted extract is not resumed, as that would mix rows from different points in time. Retry in a new folder.
    """
    spark = tables.clients.sparkSession
    requests = tables.requests if request is None else create_request_df(spark, request)
    required_tables = filter_required_rows(
        replace(tables, requests=materialize(requests.to(SOURCES["requests"].schema))),
        options,
    )

    def write_table(table: str) -> None:
        getattr(required_tables, table).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            table_path(folder, table)
        )

    run_concurrently(spark, *(partial(write_table, table) for table in REPORT_TABLES))
    write_table("requests")
    return open_extract(spark, folder)


def open_extract(spark: SparkSession, folder: str) -> Tables:
    """Read the tables of an extract, raising ``SourceError`` if it is missing or incomplete."""
    if not has_success_marker(spark, table_path(folder, "requests")):
        raise SourceError(f"{folder} holds no finished extract")
    return Tables.read(spark, folder)


def summarize_extract(extract: Tables) -> DataFrame:
    """Count rows by table, client, channel and ``period`` (a day or the first day of a month)."""

    def select_group_keys(table: str, match_keys: dict[str, str]) -> DataFrame:
        client_channel_exprs = {
            column: match_keys.get(column, "BIGINT(NULL)")
            for column in CLIENT_CHANNEL_KEY
        }
        columns = named_columns(
            table_name=f"'{SOURCES[table].name}'",
            **client_channel_exprs,
            period=_PERIOD_EXPRS.get(table, "DATE(NULL)"),
        )
        return getattr(extract, table).select(*columns)

    rows = reduce(
        lambda acc, df: acc.union(df),
        map(select_group_keys, _MATCH_KEYS_BY_TABLE, _MATCH_KEYS_BY_TABLE.values()),
    )
    return rows.groupBy(*rows.columns).agg(*named_columns(row_count="count(*)"))


def run_source_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the source rows required by the requests into an extract and return its row counts."""
    return summarize_extract(
        write_extract(
            Tables.read(spark, data_dir), folder or new_workspace_path(spark, "extract")
        )
    )

"""Detect requests that would silently produce an empty or truncated report."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.columns import named_columns
from shelflens.functions.text import normalize_name
from shelflens.operators.joins import join_null_safe
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.sources.tables import Tables

_ARGUMENTS = [field.name for field in fields(ReportRequest)]


def validate_requests(
    tables: Tables, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Flag each request's invalid arguments and count the days of each period within the lookback window.

    For a duplicate request, ``repeat_of`` is the lowest request ID with the same six arguments; otherwise it is null.
    """

    def count_days_in_lookback(min_age: str, max_age: str) -> str:
        """Build SQL counting a range's days within the lookback window. Bounds are inclusive, in days before ``as_of``."""
        overlap_expr = (
            f"least({max_age}, {options.lookback_days}) - greatest({min_age}, 0) + 1"
        )
        return f"IF(start_age IS NULL, 0, greatest({overlap_expr}, 0))"

    first_requests_df = tables.requests.groupBy(*_ARGUMENTS).agg(
        *named_columns(first_request="min(request_id)")
    )
    clients_df = tables.clients.selectExpr(
        "id AS client_id", "true AS client_found"
    ).distinct()
    channels_df = tables.channels.selectExpr(
        "id AS channel_id", "true AS channel_found"
    ).distinct()
    validation_columns = named_columns(
        missing_argument=" OR ".join(f"{argument} IS NULL" for argument in _ARGUMENTS),
        unknown_client="client_id IS NOT NULL AND client_found IS NULL",
        unknown_channel="channel_id IS NOT NULL AND channel_found IS NULL",
        unmatchable_text=f"coalesce(category <> lower(category) OR brand <> {normalize_name('brand')}, false)",
        current_days=count_days_in_lookback("0", "start_age"),
        previous_days=count_days_in_lookback(
            "start_age + 1", f"start_age + {options.previous_days}"
        ),
        repeat_of="nullif(first_request, request_id)",
    )
    return (
        join_null_safe(tables.requests, first_requests_df, _ARGUMENTS)
        .join(clients_df, "client_id", "left")
        .join(channels_df, "channel_id", "left")
        .selectExpr("*", "datediff(as_of, period_start) AS start_age")
        .select("request_id", *validation_columns)
    )


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's arguments and flag duplicates of earlier requests."""
    return validate_requests(
        Tables.read(spark, data_dir, "requests", "clients", "channels")
    )

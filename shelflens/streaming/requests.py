"""Streaming job that processes report requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.operators.market import daily_sales, market_observations
from shelflens.plans.report.batch import SCOPE_ARGUMENTS, RequestScopes
from shelflens.plans.report.category import HEADLINE_SHARES, compute_brand_shares
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import MARKET_TABLES, Tables
from shelflens.sources.workspace import materialize, new_workspace_path
from shelflens.streaming.job import StreamingJob

_MEASURES = ["revenue", "upd", "paid_impressions", "organic_impressions"]


class HeadlineShares(StreamingJob):
    """Writes one row of market share and share-of-voice metrics per request, with exactly-once semantics.

    Observations are pre-aggregated by brand and day when the job is created, and micro-batches read
    only those aggregates. Recreate the job with the same folder to pick up newer observations.
    """

    source = "requests"
    columns = ("request_id", "brand", *SCOPE_ARGUMENTS)

    def __init__(self, spark: SparkSession, folder: str, tables: Tables) -> None:
        schema = ", ".join(
            [
                "request_id bigint",
                *(f"{share} decimal(15,2)" for share in HEADLINE_SHARES),
            ]
        )
        super().__init__(folder, StoredTable(spark, f"{folder}/answers", schema))
        self._market_days = materialize(
            daily_sales(market_observations(tables), ["brand"], _MEASURES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scopes = RequestScopes(batch_df)
        sales_df = scopes.sum_periods(
            self._market_days, ["brand"], list(HEADLINE_SHARES.values())
        )
        self.table.commit(
            compute_brand_shares(scopes, sales_df, HEADLINE_SHARES), f"batch-{batch_id}"
        )


def run_stream_report_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the report requests and return the headline shares for each one."""
    folder = folder or new_workspace_path(spark, "headline-shares")
    return HeadlineShares(
        spark, folder, Tables.read(spark, data_dir, *MARKET_TABLES)
    ).replay(data_dir)

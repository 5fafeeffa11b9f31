"""An archive of published reports that supports resuming interrupted runs."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelflens.functions.columns import named_columns
from shelflens.functions.text import REPORT_JSON_OPTIONS
from shelflens.operators.peer_lists import CLIENT_CHANNEL_KEY
from shelflens.operators.splitting import split_by_range
from shelflens.plans.report.document import BODY_COLUMNS, HEADER_COLUMNS, brand_reports
from shelflens.plans.report.options import ReportOptions
from shelflens.plans.report.schema import ARRAY_PATHS, DOCUMENT_SCHEMA
from shelflens.sinks.stored import StoredTable
from shelflens.sources.tables import Tables, require_unique_ids
from shelflens.sources.workspace import materialize, new_workspace_path


class ReportArchive:
    """Stores one JSON line per request, ``{"request_id": ..., "report": {...}}``.

    Records are hash-partitioned by id into ``shards`` directories, so a point lookup reads one shard
    of one batch. The shard count must not change for the life of the archive. Files are written with
    gzip, since field names make up most of a report; uncompressed files beside them are read as well.

    A narrow Parquet index maps each id to its batch (the ``instalment`` column), so resuming reads no
    documents. The index is written first, and its rows are ignored until their batch is committed.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 16) -> None:
        def make_table(report_type: str) -> StoredTable:
            schema = f"request_id bigint, report {report_type}, shard int"
            return StoredTable(
                spark,
                path,
                schema,
                "shard",
                "json",
                REPORT_JSON_OPTIONS | {"compression": "gzip"},
            )

        self._nested = make_table(f"struct<{DOCUMENT_SCHEMA}>")
        self._verbatim = make_table("string")
        self._index = StoredTable(
            spark, f"{path}/_index", "request_id bigint, instalment string"
        )
        self._shards = shards

    def publish(
        self,
        tables: Tables,
        options: ReportOptions = ReportOptions(),
        commits: int = 1,
        stop_after: int | None = None,
    ) -> None:
        """Build and write the reports missing from the archive, leaving existing reports unchanged.

        Reports are committed in up to ``commits`` batches, so an interruption loses only the current batch.
        Requests are sorted by client, channel and id, so that batches don't each reprocess the same
        observations. ``stop_after`` limits the run to that many batches, to fit a maintenance window.
        """
        unpublished = tables.requests.join(self.published(), "request_id", "left_anti")
        queue = materialize(
            unpublished.sort(*CLIENT_CHANNEL_KEY, "request_id").withColumn(
                "turn", monotonically_increasing_id()
            )
        )
        # Validate up front: a duplicate id split across two batches would pass both per-batch checks.
        require_unique_ids(replace(tables, requests=queue), "requests")
        for batch in split_by_range(queue, "turn", commits)[:stop_after]:
            requests = batch.drop("turn")
            if requests.isEmpty():
                continue
            reports = brand_reports(replace(tables, requests=requests), options)
            batch_id = uuid.uuid4().hex
            columns = named_columns(
                report=f"struct({', '.join(HEADER_COLUMNS + BODY_COLUMNS)})",
                shard=self._shard("request_id"),
            )
            self._index.commit(
                requests.select("request_id", lit(batch_id).alias("instalment"))
            )
            self._nested.commit(reports.select("request_id", *columns), batch_id)

    def published(self) -> DataFrame:
        """Return the ``request_id`` and batch id (``instalment``) of every committed report."""
        return self._index.read().filter(col("instalment").isin(self._nested.labels()))

    def documents(self) -> DataFrame:
        """Return every ``request_id`` with its ``report`` as a JSON string."""
        return self._verbatim.read().drop("shard")

    def reports(self) -> DataFrame:
        """Return every report in the nested schema produced by ``brand_reports``."""
        return self._nested.read().select("request_id", "report.*")

    def find(self, request_id: int) -> str | None:
        """Return one report as a JSON string, or ``None`` if it has not been published."""
        id_literal = f"{request_id:d}L"
        index_entry = self.published().filter(f"request_id = {id_literal}").first()
        if index_entry is None:
            return None
        documents = self._verbatim.committed(index_entry["instalment"])
        return documents.filter(
            f"shard = {self._shard(id_literal)} AND request_id = {id_literal}"
        ).first()["report"]

    def _shard(self, request_id_expr: str) -> str:
        return f"pmod(hash({request_id_expr}), {self._shards})"


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Parse each document and add its client, date, and null-array and element counts to expose empty reports."""
    array_columns = [f"parsed.{path}" for path in ARRAY_PATHS]
    null_array_count = " + ".join(
        f"IF({column} IS NULL, 1, 0)" for column in array_columns
    )
    element_count = " + ".join(
        f"coalesce(array_size({column}), 0L)" for column in array_columns
    )
    return documents.selectExpr(
        "*", f"from_json(report, '{DOCUMENT_SCHEMA}') AS parsed"
    ).selectExpr(
        "request_id",
        "parsed.client_id",
        "parsed.data_start_date AS as_of",
        f"{null_array_count} AS null_arrays",
        f"{element_count} AS elements",
        "report",
    )


def run_report_archive_resume(
    spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 1
) -> DataFrame:
    """Publish the reports missing from the archive and summarize its contents.

    With multiple ``runs``, each run reopens the archive and stops after one batch of the missing reports.
    """
    tables = Tables.read(spark, data_dir)
    folder = folder or new_workspace_path(spark, "report-archive")
    for remaining_runs in range(runs, 0, -1):
        ReportArchive(spark, folder).publish(
            tables, commits=remaining_runs, stop_after=1
        )
    return summarize_documents(ReportArchive(spark, folder).documents())

"""Base class for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelflens.sinks.stored import StoredTable
from shelflens.streaming.source import replay_table


class StreamingJob:
    """Incrementally maintains ``result`` from a stream by appending each micro-batch's rows to ``table``.

    Tables and checkpoints are stored under ``folder``. Jobs use no watermark, so late rows are never dropped.
    Spark may reprocess the last micro-batch after a restart, so every ``store`` implementation must be idempotent.

    Attributes:
        source: The ``SOURCES`` key of the table to stream.
        columns: The source columns that the job reads.
        batches_per_snapshot: The number of micro-batches between compactions. A higher value means fewer full-table
            rewrites, but readers must open up to that many batch directories.
    """

    source = "observations"
    columns: Sequence[str]
    batches_per_snapshot = 100

    def __init__(self, folder: str, table: StoredTable) -> None:
        self.folder = folder
        self.table = table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed rows."""
        return stream_df.select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output to the stored tables."""
        self.table.commit(batch_df)

    def result(self) -> DataFrame:
        """Return the current result as a query over ``table``."""
        return self.table.read()

    def compact(self) -> None:
        """Write each table's current rows as a snapshot so that readers can skip all earlier batches."""
        self.table.replace(self.result())

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to Spark, e.g. ``processingTime="1 hour"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_compact)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def replay(self, data_dir: str, batches: int = 3) -> DataFrame:
        """Run or resume the job over the entire stored source table, split into micro-batches."""
        spark = self.table.spark
        staging_dir = f"{self.folder}/deliveries"
        return self.catch_up(
            replay_table(
                spark, data_dir, self.source, self.columns, staging_dir, batches
            )
        )

    def _store_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self.compact()

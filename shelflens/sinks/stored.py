"""Append-only result tables with atomic commits, so an interrupted job can safely be rerun.

Each write is regular Spark output in a new folder, and is committed once Spark writes its ``_SUCCESS`` marker::

    <path>/_data/batch=0000000007-9f3c41d07be2-snapshot-/
    <path>/_data/batch=0000000008-51be02a4c7d9-addition-<label>/

Readers load the latest snapshot and the appends after it. If later rows supersede earlier ones, the job that
owns the table deduplicates them in its own query.

Nothing is overwritten or deleted, so writes never affect readers and object stores work as well as HDFS. A table
supports one writer at a time. Superseded and uncommitted folders sit alongside the active ones, so all are hidden
under ``_data``: reading ``<path>`` directly fails instead of double-counting rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
}  # override the cluster default


class _BatchFolder(NamedTuple):
    batch: str
    attempt: str
    kind: str
    quoted_label: str

    def __str__(self) -> str:
        return "-".join(self)


class StoredTable:
    """A table written in atomic batches.

    Rows are shuffled by ``partition_by`` before they are written. If the input has just been shuffled, callers
    can disable ``rebalance``, at the cost of one file per task and partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._data = f"{path}/_data"
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._file_format = file_format
        self._write_options = {**(write_options or {}), **SUCCESS_MARKER_OPTIONS}

    def commit(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Atomically append ``rows`` and return them as stored.

        A labeled commit is idempotent: a retry returns the rows of the original commit.
        """
        if label and label in self.labels():
            return self.committed(label)
        return self._scan([self._write(rows, "addition", label)]).drop("batch")

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with ``rows``. Passing the current rows compacts the table."""
        self._write(rows, "snapshot", "")

    def read(self) -> DataFrame:
        """Read the table as of this call; later writes do not affect the returned DataFrame."""
        return self.batches().drop("batch")

    def batches(self) -> DataFrame:
        """Like ``read``, but include the ``batch`` column, a string that sorts in write order."""
        return self._scan(self._live())

    def last_batch(self) -> str:
        """Return the ``batch`` prefix that uniquely identifies the latest write. Requires at least one write."""
        return self._finished()[-1].batch.removeprefix("batch=")

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first, with an empty string for each unlabeled commit."""
        return [
            unquote(folder.quoted_label)
            for folder in self._finished()
            if folder.kind == "addition"
        ]

    def committed(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        matching_folders = [
            folder
            for folder in self._finished()
            if unquote(folder.quoted_label) == label
        ]
        return self._scan(matching_folders).drop("batch")

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted once the owning job completes successfully."""
        folder_names = {
            path.rpartition("/")[2]
            for path in _glob_paths(self.spark, f"{self._data}/*")
        }
        return [
            f"{self._data}/{name}"
            for name in sorted(folder_names - set(map(str, self._live())))
        ]

    def _finished(self) -> list[_BatchFolder]:
        markers = _glob_paths(self.spark, f"{self._data}/*/_SUCCESS")
        return sorted(
            _BatchFolder(*marker.split("/")[-2].split("-", 3)) for marker in markers
        )

    def _live(self) -> list[_BatchFolder]:
        folders = self._finished()
        return folders[
            max(
                (
                    index
                    for index, folder in enumerate(folders)
                    if folder.kind == "snapshot"
                ),
                default=0,
            ) :
        ]

    def _write(self, rows: DataFrame, kind: str, label: str) -> _BatchFolder:
        batch_number = max(
            (
                int(folder.batch.removeprefix("batch=")) + 1
                for folder in self._finished()
            ),
            default=0,
        )
        folder = _BatchFolder(
            f"batch={batch_number:010d}",
            uuid.uuid4().hex[:12],
            kind,
            quote(label, safe=""),
        )
        rows = rows.to(self.schema)
        if self._partition_by is None:
            writer = rows.write
        elif not self._rebalance:
            writer = rows.write.partitionBy(self._partition_by)
        else:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            writer = rows.hint("rebalance", self._partition_by).write.partitionBy(
                self._partition_by
            )
        writer.format(self._file_format).options(**self._write_options).save(
            f"{self._data}/{folder}"
        )
        return folder

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", StringType())])
        reader = self.spark.read.format(self._file_format).schema(schema)
        if folders:
            reader = reader.option("basePath", self._data)
        return reader.load([f"{self._data}/{folder}" for folder in folders]).selectExpr(
            *schema.names
        )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, meaning Spark finished writing it."""
    return bool(_glob_paths(spark, f"{folder}/_SUCCESS"))


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List matching paths through the Hadoop FileSystem API, because Spark's readers ignore ``_SUCCESS`` files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    return [status.getPath().toString() for status in statuses or []]

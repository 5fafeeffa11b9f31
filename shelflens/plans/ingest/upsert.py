"""Upsert late-arriving, duplicate and corrected observations into one row per listing and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.dates import in_dates
from shelflens.operators.listing_days import (
    HAS_LISTING_DAY_KEY,
    LISTING_DAY_KEY,
    collect_distinct_days,
    repartition_by_day_range,
)
from shelflens.operators.ranking import latest_batch_per_key, top_n_rows
from shelflens.operators.splitting import split_by_range, estimate_num_partitions
from shelflens.sinks.stored import StoredTable
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import new_workspace_path

_SCHEMA = SOURCES["observations"].schema
_PRECEDENCE_COLUMNS = ["loaded_at", "upd", "price", "revenue"]

# Structs compare field by field, with nulls smallest. The row hash is the final tiebreaker, so
# the selected row's other columns don't depend on batch order either.
_PRECEDENCE_EXPR = f"struct({', '.join(_PRECEDENCE_COLUMNS)}, xxhash64({', '.join(_SCHEMA.names)}) AS content) AS precedence"


class LatestObservations:
    """A table of the latest row per listing and day, by load time, with ties broken by highest units, price and revenue."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, _SCHEMA, partition_by="crawl_date", rebalance=False
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's rows that are new or supersede the stored row, in a single commit.

        Only the batch's date partitions are read, and only inserts and updates are written. Batches may
        arrive in any order, and replaying one after an interruption is idempotent.
        """
        valid_rows = batch.filter(HAS_LISTING_DAY_KEY)
        stored = self.table.read().filter(
            in_dates("crawl_date", collect_distinct_days(valid_rows))
        )
        incoming = valid_rows.selectExpr(
            *_SCHEMA.names, _PRECEDENCE_EXPR, "true AS is_new"
        )
        existing = stored.selectExpr(
            *LISTING_DAY_KEY, _PRECEDENCE_EXPR, "false AS is_new"
        )
        candidates = repartition_by_day_range(
            incoming.unionByName(existing, allowMissingColumns=True),
            estimate_num_partitions(batch, stored),
        )
        self.table.commit(
            top_n_rows(
                candidates, LISTING_DAY_KEY, "precedence DESC, is_new", 1
            ).filter("is_new")
        )

    def read(self) -> DataFrame:
        """Return each key's row from its latest batch, as rows are only written if they supersede all earlier ones."""
        batches = self.table.batches()
        return latest_batch_per_key(
            repartition_by_day_range(batches, estimate_num_partitions(batches)),
            LISTING_DAY_KEY,
        )

    def compact(self) -> None:
        """Rewrite the current rows as a snapshot so that readers don't scan superseded ones."""
        self.table.replace(self.read())


def run_observation_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the observations in arrival order and return the latest row per listing and day."""
    latest = LatestObservations(
        spark, folder or new_workspace_path(spark, "latest-observations")
    )
    for batch in split_by_range(
        read_table(spark, data_dir, "observations"), "loaded_at", num_batches
    ):
        latest.merge(batch)
    return latest.read().select(*LISTING_DAY_KEY, *_PRECEDENCE_COLUMNS)

"""Market shares as of request time, and restated to include late-arriving observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.arithmetic import percent, total
from shelflens.functions.columns import named_columns
from shelflens.operators.joins import join_null_safe, prepare_for_skew_join
from shelflens.operators.market import weighted_market_sum
from shelflens.operators.ranking import latest_batch_per_key
from shelflens.operators.timeline import reverse_cumulative_sums
from shelflens.plans.report.batch import ReportBatch
from shelflens.sinks.stored import StoredTable
from shelflens.sources.workspace import materialize, new_workspace_path

_SHARE_MEASURES = {"ms_value": "revenue", "ms_vol": "upd"}
_FIRST_SHARE_COLUMNS = [f"first_{share}" for share in _SHARE_MEASURES]
_FINAL_SHARE_COLUMNS = [f"final_{share}" for share in _SHARE_MEASURES]

# Emit each row once for the market-wide timeline (null key) and once for its brand's timeline, if it has a brand.
_TIMELINE_EXPR = "explode(array_distinct(array(NULL, brand))) AS timeline"


def compute_first_and_final_shares(batch: ReportBatch) -> DataFrame:
    """Compute each request's current-period shares excluding (``first_``) and including (``final_``) its ``late_rows``.

    A row is late if it was loaded after the request was made. Load and request events are unioned into one
    timeline per scope and one per brand, and reverse cumulative sums give the totals loaded after each request.
    """
    first_requests = batch.arguments.groupBy("scope").agg(
        *named_columns(first_request="min(requested_at)")
    )
    measure_aggs = {
        "row_count": "sum(copies)",
        **{
            measure: weighted_market_sum(measure)
            for measure in _SHARE_MEASURES.values()
        },
    }
    # Rows loaded by the time of the scope's first request are never late, so group them under a null timestamp.
    load_events = (
        batch.observe_current(
            batch.listings().join(prepare_for_skew_join(first_requests), "scope")
        )
        .groupBy(
            "scope",
            "brand",
            *named_columns(moment="IF(loaded_at > first_request, loaded_at, NULL)"),
        )
        .agg(*named_columns(**measure_aggs))
        .selectExpr("scope", _TIMELINE_EXPR, "moment", *measure_aggs)
    )
    request_events = batch.arguments.selectExpr(
        "request_id", "brand", "scope", _TIMELINE_EXPR, "requested_at AS moment"
    )
    cumulative_sums = reverse_cumulative_sums(
        load_events.unionByName(request_events, allowMissingColumns=True),
        ["scope", "timeline"],
        "moment",
        list(measure_aggs),
    )

    def build_share_expr(amount_expr: str) -> str:
        return percent(
            total(amount_expr, "timeline = brand"),
            total(amount_expr, "timeline IS NULL"),
        )

    metrics = named_columns(
        late_rows=total("later_row_count", "timeline IS NULL"),
        **{
            f"first_{name}": build_share_expr(f"all_{measure} - later_{measure}")
            for name, measure in _SHARE_MEASURES.items()
        },
        **{
            f"final_{name}": build_share_expr(f"all_{measure}")
            for name, measure in _SHARE_MEASURES.items()
        },
    )
    return (
        join_null_safe(request_events, cumulative_sums, ["scope", "timeline", "moment"])
        .groupBy("request_id")
        .agg(*metrics)
    )


class ShareLedger:
    """A table of originally reported and restated shares, keyed by request.

    ``record`` and ``refresh`` take the output of ``compute_first_and_final_shares`` and write only new or changed rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        shares_ddl = ", ".join(
            f"{share} decimal(15,2)"
            for share in _FIRST_SHARE_COLUMNS + _FINAL_SHARE_COLUMNS
        )
        self.table = StoredTable(
            spark, path, f"request_id bigint, late_rows bigint, {shares_ddl}"
        )

    def record(self, shares: DataFrame) -> None:
        """Insert requests that are not yet in the ledger, with their shares as of request time."""
        initial_final_exprs = [
            f"{first} AS {final}"
            for first, final in zip(_FIRST_SHARE_COLUMNS, _FINAL_SHARE_COLUMNS)
        ]
        new_shares = shares.join(self.table.read(), "request_id", "left_anti")
        self._store(
            new_shares.selectExpr(
                "request_id",
                "0L AS late_rows",
                *_FIRST_SHARE_COLUMNS,
                *initial_final_exprs,
            )
        )

    def refresh(self, shares: DataFrame) -> None:
        """Update existing entries whose late-arriving rows are not yet reflected in the ledger."""
        restated_columns = ["request_id", "late_rows", *_FINAL_SHARE_COLUMNS]
        stored_shares = self._entries().selectExpr(
            "request_id",
            *_FIRST_SHARE_COLUMNS,
            f"struct({', '.join(restated_columns)}) AS stored",
        )
        restated_shares = shares.filter("late_rows > 0").select(*restated_columns)
        self._store(
            restated_shares.join(stored_shares, "request_id").filter(
                f"struct({', '.join(restated_columns)}) <> stored"
            )
        )

    def read(self) -> DataFrame:
        """Return the latest entries, with a ``changed`` flag set if any share differs from its originally reported value."""
        changed_expr = " OR ".join(
            f"{first} <> {final}"
            for first, final in zip(_FIRST_SHARE_COLUMNS, _FINAL_SHARE_COLUMNS)
        )
        return self._entries().selectExpr("*", f"{changed_expr} AS changed")

    def compact(self) -> None:
        """Write the latest entries as a snapshot, so readers don't have to scan superseded versions."""
        self.table.replace(self._entries())

    def _entries(self) -> DataFrame:
        return latest_batch_per_key(self.table.batches(), ["request_id"])

    def _store(self, df: DataFrame) -> None:
        df = materialize(df)
        if not df.isEmpty():
            self.table.commit(df)


def run_report_restatement(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Record each report's original shares, restate them with late-arriving data, and flag the ones that changed."""
    ledger = ShareLedger(spark, folder or new_workspace_path(spark, "share-ledger"))
    shares = materialize(
        compute_first_and_final_shares(ReportBatch.read(spark, data_dir))
    )
    ledger.record(shares)
    ledger.refresh(shares)
    return ledger.read()

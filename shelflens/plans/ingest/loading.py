"""Load raw observations into a date-partitioned table, quarantining rejected rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from shelflens.functions.arithmetic import filtered_agg, total
from shelflens.functions.columns import named_columns
from shelflens.functions.dates import in_dates
from shelflens.operators.listing_days import HAS_LISTING_DAY_KEY
from shelflens.operators.splitting import repeat_rows, estimate_num_partitions
from shelflens.sinks.stored import StoredTable
from shelflens.sources.schemas import SCORES, SOURCES
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import materialize, new_workspace_path

_SCHEMA = SOURCES["observations"].schema
_IS_OUT_OF_RANGE = f"least({', '.join(SCORES)}) < 0 OR greatest({', '.join(SCORES)}) > 100 OR rating < 0 OR rating > 5"
_REJECT_REASON_EXPR = f"CASE WHEN NOT ({HAS_LISTING_DAY_KEY}) THEN 'missing_key' WHEN {_IS_OUT_OF_RANGE} THEN 'out_of_range' END"
_DATE_FIRST_COLUMNS = [
    "crawl_date",
    *(name for name in _SCHEMA.names if name != "crawl_date"),
]

_CONTENT = f"xxhash64({', '.join(_SCHEMA.names)})"
_SLOT_BITS = 20  # caps the duplicate filter at about a million 64-bit slots
_LOW_DUPLICATE_RATIO = (
    0.25  # above this ratio, handling duplicates separately saves too little
)
_MAX_FILE_AMPLIFICATION = (
    8  # allows for late-arriving rows, which add a few dates to each task
)


class ObservationStore:
    """Store accepted observations unchanged in ``loaded``, and rejected rows in ``quarantine`` with the reason as ``outcome``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.loaded = StoredTable(
            spark,
            f"{folder}/loaded",
            _SCHEMA,
            "crawl_date",
            write_options={"compression": "zstd"},
            rebalance=False,
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", f"{_SCHEMA.toDDL()}, outcome string"
        )

    def load(self, batch: DataFrame) -> None:
        """Append the rows of a batch that are not already stored.

        Rows with a missing key or an out-of-range value are quarantined, as are the extra copies of
        exact duplicates. Distinct rows for the same listing and day are all loaded.

        Rows are identified by their full content, including ``loaded_at``, rather than by a batch ID. Loads are
        therefore idempotent: batches may be replayed, overlap or arrive out of order, and an interrupted load can be rerun.
        """
        batch = batch.select(*_SCHEMA.names).to(_SCHEMA)
        pruning_predicate = _build_pruning_predicate(batch)
        valid_rows = batch.filter(f"{_REJECT_REASON_EXPR} IS NULL")
        stored = self.loaded.read().filter(pruning_predicate)
        signed_rows = _union_signed_rows(valid_rows, stored)
        duplicate_filter, distinct_count, duplicate_count = _profile_duplicates(
            signed_rows
        )
        if (
            duplicate_count <= _LOW_DUPLICATE_RATIO * distinct_count
            and _is_clustered_by_day(batch)
        ):
            # Rows with a unique hash are new and are written without a shuffle. Only possible duplicates are compared.
            deduplicated = _get_new_rows(
                _flag_duplicates(signed_rows, duplicate_filter).filter("seen_twice")
            ).hint("rebalance", "crawl_date")
            new_rows = (
                _flag_duplicates(valid_rows, duplicate_filter)
                .filter("NOT seen_twice")
                .select(*_SCHEMA.names)
                .union(deduplicated)
            )
        else:
            # A single range shuffle co-locates duplicates and limits each task to writing a few date partitions.
            new_rows = _get_new_rows(
                signed_rows.repartitionByRange(
                    estimate_num_partitions(batch, stored), *_DATE_FIRST_COLUMNS
                )
            )
        if distinct_count > stored.count() or not new_rows.isEmpty():
            self.loaded.commit(new_rows)

        committed_rows = (
            self.loaded.read()
            .unionByName(self.quarantine.read().drop("outcome"))
            .filter(pruning_predicate)
        )
        quarantine_candidates = _flag_duplicates(
            _union_signed_rows(batch, committed_rows), duplicate_filter
        ).filter(f"{_REJECT_REASON_EXPR} IS NOT NULL OR delivered_twice")
        missing_counts = materialize(
            quarantine_candidates.groupBy(*_SCHEMA.names)
            .agg(*named_columns(missing="sum(change)"))
            .filter("missing > 0")
        )
        if not missing_counts.isEmpty():
            rejected_rows = repeat_rows(missing_counts, "missing")
            self.quarantine.commit(
                rejected_rows.select(
                    "*",
                    *named_columns(
                        outcome=f"coalesce({_REJECT_REASON_EXPR}, 'repeat')"
                    ),
                )
            )

    def observations(self) -> DataFrame:
        """Return the loaded rows, for use as ``Tables.observations``."""
        return self.loaded.read()

    def outcomes(self) -> DataFrame:
        """Return row counts and unit totals per day and outcome, computed from the stored tables."""
        stored = (
            self.observations()
            .selectExpr("*", "'loaded' AS outcome")
            .unionByName(self.quarantine.read())
        )
        return stored.groupBy("crawl_date", "outcome").agg(
            *named_columns(row_count="count(*)", units=total("upd"))
        )


def _union_signed_rows(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Union both inputs, setting ``change`` to 1 for incoming rows and -1 for stored rows."""
    return delivered.selectExpr(*_SCHEMA.names, "1 AS change").union(
        stored.selectExpr(*_SCHEMA.names, "-1")
    )


def _get_new_rows(signed_rows: DataFrame) -> DataFrame:
    """Return the distinct incoming rows from ``_union_signed_rows`` that are not already stored."""
    return (
        signed_rows.groupBy(*_SCHEMA.names)
        .agg(*named_columns(is_new="min(change) > 0"))
        .filter("is_new")
        .drop("is_new")
    )


def _is_clustered_by_day(rows: DataFrame) -> bool:
    """Check whether writing without a shuffle keeps the file count within a small factor of a date-sorted write."""
    output_files = rows.select(
        "crawl_date", spark_partition_id().alias("task")
    ).distinct()
    sorted_file_count_expr = "count(DISTINCT task) + count(DISTINCT crawl_date)"
    return output_files.selectExpr(
        f"count(*) <= {_MAX_FILE_AMPLIFICATION} * ({sorted_file_count_expr})"
    ).first()[0]


def _profile_duplicates(signed_rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a bitmap filter of duplicates, a lower bound on the distinct row count and an upper bound on the duplicate count.

    Only row hashes are shuffled.
    """
    hash_counts = signed_rows.groupBy(*named_columns(content=_CONTENT)).agg(
        *named_columns(count="count(*)", delivered="count_if(change > 0)")
    )
    bitmask_expr = "bit_or(shiftleft(1L, INT(content & 63)))"
    bitmasks = named_columns(
        seen_bits=bitmask_expr,
        delivered_bits=filtered_agg(bitmask_expr, "delivered > 1"),
    )
    slots = hash_counts.groupBy(
        *named_columns(slot=f"IF(count > 1, {_slot_expr('content')}, NULL)")
    )
    slots = materialize(
        slots.agg(*bitmasks, *named_columns(contents="count(*)", rows="sum(count)"))
    )
    counts = slots.selectExpr(
        total("contents"), total("rows", "slot IS NOT NULL")
    ).first()
    return slots.drop("contents", "rows"), *counts


def _flag_duplicates(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add the ``seen_twice`` and ``delivered_twice`` flags. As with a Bloom filter, false positives are possible."""
    hashed = rows.select("*", *named_columns(content=_CONTENT))
    hashed = hashed.join(
        broadcast(repeats), expr(f"slot = {_slot_expr('content')}"), "left"
    )
    is_bit_set = "bit_get(coalesce({}, 0), INT(content & 63)) = 1".format
    flags = named_columns(
        seen_twice=is_bit_set("seen_bits"), delivered_twice=is_bit_set("delivered_bits")
    )
    return hashed.select(*rows.columns, *flags)


def _slot_expr(content: str) -> str:
    return f"shiftrightunsigned({content}, {64 - _SLOT_BITS})"


def _build_pruning_predicate(batch: DataFrame) -> str:
    """Build a predicate from literals that prunes the scan to stored rows that could match a row in the batch."""
    crawl_days, min_loaded_at, max_loaded_at = batch.selectExpr(
        "collect_set(unix_date(crawl_date))",
        "string(min(loaded_at))",
        "string(max(loaded_at))",
    ).first()
    loaded_at_predicate = (
        f"loaded_at BETWEEN TIMESTAMP_NTZ '{min_loaded_at}' AND TIMESTAMP_NTZ '{max_loaded_at}'"
        if min_loaded_at
        else "false"
    )
    return f"(crawl_date IS NULL OR {in_dates('crawl_date', crawl_days)}) AND (loaded_at IS NULL OR {loaded_at_predicate})"


def run_observation_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the observations and return daily counts of loaded rows and of quarantined rows by reason."""
    store = ObservationStore(
        spark, folder or new_workspace_path(spark, "observation-store")
    )
    store.load(read_table(spark, data_dir, "observations"))
    return store.outcomes()

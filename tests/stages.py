"""Collect Spark stage metrics and generate synthetic source tables of any size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from shelflens import Tables
from shelflens.sources.schemas import SOURCES
from shelflens.sources.workspace import materialize_as_parquet

START_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    rows_fetched: int
    rows_shuffled: int
    bytes_shuffled: int


@contextmanager
def measured(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc, stages = spark._jsc.sc(), []
    status_store = sc.statusStore()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(
            stage_id
        ):  # Spark evicts skipped stages from the status store first
            attempt = status_store.lastStageAttempt(stage_id)
            shuffle_records = (
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
            )
            stages.append(
                StageMetrics(
                    attempt.numTasks(), *shuffle_records, attempt.shuffleWriteBytes()
                )
            )


def max_rows_per_task(stages: list[StageMetrics]) -> float:
    return max(stage.rows_fetched / stage.tasks for stage in stages if stage.tasks)


def generate_single_shop_tables(
    spark: SparkSession,
    num_listings: int,
    num_days: int,
    brands: int = 1,
    **observation_exprs: str,
) -> Tables:
    """Generate source tables for a single shop with one observation per listing per day.

    ``observation_exprs`` maps column names to SQL expressions over the listing index ``n`` and the offset ``day``.
    """

    def generate_table(table_name: str, num_rows: int, **column_exprs: str):
        column_exprs = {
            "client_id": "1",
            "channel_id": "1",
            "country_code": "'in'",
            "category": "'tea'",
        } | column_exprs
        columns = [
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SOURCES[table_name].schema
        ]
        index_df = spark.range(0, num_rows, 1, 2).selectExpr(
            f"id % {num_listings} AS n", f"INT(id DIV {num_listings}) AS day"
        )
        return materialize_as_parquet(index_df.selectExpr(*columns), table_name)

    start_date_sql = f"DATE '{START_DATE}'"
    return Tables(
        observations=generate_table(
            "observations",
            num_listings * num_days,
            sku="n",
            crawl_date=f"{start_date_sql} + day",
            **observation_exprs,
        ),
        catalog=generate_table("catalog", num_listings, channel_sku_id="n"),
        brands=generate_table(
            "brands", num_listings, channel_sku_id="n", brand=f"n % {brands}"
        ),
        clients=generate_table("clients", 1, id="1", country="'in'"),
        sellers=generate_table("sellers", 1, seller_details="to_json(map('own', 1))"),
        peers=generate_table(
            "peers",
            8 * num_listings,
            year="2025",
            month="1",
            asin="n",
            prod_target=f"(n + day + 1) % {num_listings}",
        ),
        requests=generate_table(
            "requests",
            1,
            request_id="1",
            brand="0",
            as_of=f"{start_date_sql} + 13",
            period_start=f"{start_date_sql} + 7",
        ),
    )

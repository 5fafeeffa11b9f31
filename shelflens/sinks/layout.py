"""Bucketed storage layout for observations that eliminates the jobs' largest shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelflens.operators.market import LISTING_KEY


def append_bucketed(observations_df: DataFrame, table_name: str, buckets: int) -> None:
    """Append observations to a catalog table partitioned by day and bucketed by listing.

    When read through ``Tables.connect(spark, spark.table)``, the table can be joined and grouped by listing
    without a shuffle: data is shuffled once on write instead of in every job. Spark cannot split a bucket,
    so this suits data with no heavily skewed listing, such as the upsert output with one row per listing and day.
    """
    bucket_id = expr(f"pmod(hash({', '.join(LISTING_KEY)}), {buckets})")
    repartitioned_df = observations_df.repartition("crawl_date", bucket_id)
    repartitioned_df.write.partitionBy("crawl_date").bucketBy(
        buckets, *LISTING_KEY
    ).saveAsTable(table_name, "parquet", "append")

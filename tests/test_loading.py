"""Tests for shuffle volume, deduplication and output file count when loading observations."""

from __future__ import annotations

from shelflens.plans.ingest import loading
from shelflens.plans.ingest.loading import ObservationStore
from tests.stages import measured, generate_single_shop_tables


def count_rows_by_outcome(store):
    return dict(store.outcomes().groupBy("outcome").sum("row_count").collect())


def test_full_rows_are_shuffled_at_most_once(spark, tmp_path):
    review_expr = "concat_ws('', transform(sequence(1, 8), i -> sha2(concat_ws(',', n, day, i), 512)))"  # 1,024 bytes
    df = generate_single_shop_tables(spark, 1000, 3, review=review_expr).observations
    store = ObservationStore(spark, str(tmp_path))

    with measured(spark) as stages:
        store.load(df.union(df.filter("sku = '7'")))

    assert count_rows_by_outcome(store) == {"loaded": 3000, "repeat": 3}
    assert sum(stage.bytes_shuffled for stage in stages) < 1.5 * 3000 * 1024


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loading, "_CONTENT", "xxhash64(client_id)")
    df = generate_single_shop_tables(spark, 10, 3).observations
    store = ObservationStore(spark, str(tmp_path))

    store.load(df.filter("sku < '5'"))
    store.load(df.union(df.filter("sku = '7'")))

    assert count_rows_by_outcome(store) == {"loaded": 30, "repeat": 3}


def test_input_clustered_by_date_shuffles_only_duplicates(spark, tmp_path):
    review_expr = "concat_ws('', transform(sequence(1, 8), i -> sha2(concat_ws(',', n, day, i), 512)))"  # 1,024 bytes
    df = generate_single_shop_tables(spark, 1000, 3, review=review_expr).observations
    store = ObservationStore(spark, str(tmp_path))
    store.load(df.filter("sku = '8'"))

    with measured(spark) as stages:
        store.load(df.union(df.filter("sku = '7'")))

    assert count_rows_by_outcome(store) == {"loaded": 3000, "repeat": 3}
    assert sum(stage.bytes_shuffled for stage in stages) < 0.1 * 3000 * 1024


def test_dates_spread_across_partitions_do_not_create_many_small_files(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))

    store.load(
        generate_single_shop_tables(spark, 100, 20).observations.repartition(20, "sku")
    )

    assert count_rows_by_outcome(store) == {"loaded": 2000}
    assert (
        len(store.observations().inputFiles())
        <= 20 + spark.sparkContext.defaultParallelism
    )

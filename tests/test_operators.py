"""Test the shared operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import asc, desc

from shelflens.operators.nesting import ArraySpec, with_nested_arrays
from shelflens.operators.ranking import with_dense_ranks
from shelflens.operators.rivals import find_top_competitors
from shelflens.operators.splitting import repeat_rows, split_by_range
from shelflens.operators.timeline import reverse_cumulative_sums


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge the small test partitions into a single range."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize(
    "max_rows_per_task", [10, 10_000], ids=["in ranges", "in windows"]
)
def test_dense_ranks_match_brute_force(spark, many_partitions, max_rows_per_task):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaaaaabcd"),
            f"sku{n}",
            rng.choice([0, 0, 0, rng.randrange(-5, 60)]),
        )
        for n in range(900)
    ]
    rows += [("tiny", "sku1", 3), ("tiny", "sku2", 3)]
    orderings = {"number": [desc("units"), asc("sku")], "dense": [desc("units")]}

    products_df = spark.createDataFrame(rows, "market string, sku string, units long")
    ranked_df = with_dense_ranks(products_df, ["market"], orderings, max_rows_per_task)

    def build_expected_row(market, sku, units):
        sort_keys = [
            (-row_units, row_sku)
            for row_market, row_sku, row_units in rows
            if row_market == market
        ]
        preceding_keys = [key for key in sort_keys if key < (-units, sku)]
        return (
            market,
            sku,
            units,
            len(preceding_keys) + 1,
            len(
                {
                    negated_units
                    for negated_units, _ in preceding_keys
                    if negated_units < -units
                }
            )
            + 1,
        )

    assert sorted(ranked_df.collect()) == sorted(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("places", [1, 3])
def test_competitor_ranking_excludes_target_brand(spark, places):
    rng = random.Random(2)
    rows = [
        (market, brand, rng.randrange(6))
        for market in range(60)
        for brand in [None, *"abcdefg"][: market % 9]
    ]
    target_brands = [
        (market, brand) for market in range(60) for brand in [None, *"abcz"]
    ]

    result_df = find_top_competitors(
        spark.createDataFrame(target_brands, "market int, brand string"),
        spark.createDataFrame(rows, "market int, brand string, strength long"),
        ["market"],
        places,
    )

    expected = []
    for market, brand in target_brands:
        competitors = {
            name: strength
            for row_market, name, strength in rows
            if row_market == market and brand and name and name != brand
        }
        top_strengths = sorted(set(competitors.values()), reverse=True)[:places]
        expected += [
            (market, brand, name, top_strengths.index(strength) + 1)
            for name, strength in competitors.items()
            if strength in top_strengths
        ]
    assert sorted(
        result_df.select("market", "brand", "rival", "ranks").collect()
    ) == sorted(expected)


def test_reverse_cumulative_sums_cross_hour_and_day_boundaries(spark):
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 22) + timedelta(minutes=20 * step)
            for step in range(12)
        ),
    ]
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(timestamps),
            rng.choice([None, -1, 2, 5]),
        )
        for _ in range(120)
    ]

    result_df = reverse_cumulative_sums(
        spark.createDataFrame(rows, "name string, at timestamp_ntz, n long"),
        ["name"],
        "at",
        ["n"],
    )

    def build_expected_row(name, timestamp):
        group = [
            (row_time, n or 0) for row_name, row_time, n in rows if row_name == name
        ]
        return (
            name,
            timestamp,
            sum(
                n
                for row_time, n in group
                if row_time and timestamp and row_time > timestamp
            ),
            sum(n for _, n in group),
        )

    assert Counter(map(tuple, result_df.collect())) == Counter(
        {build_expected_row(name, timestamp) for name, timestamp, _ in rows}
    )


def test_arrays_are_sorted_by_code_point_with_nulls_last_and_never_empty(spark):
    names_df = spark.createDataFrame(
        [(0, name) for name in ("😀", None, "b", "Ａ", "B", "b")],
        "id long, name string",
    )
    sizes_df = spark.createDataFrame([(1, 5)], "id long, size int")
    array_specs = {
        "names": ArraySpec(names_df, ["name"], order=["name"]),
        "sizes": ArraySpec(sizes_df, ["size AS n"]),
    }

    arrays_by_id = {
        row.id: (row.names, row.sizes)
        for row in with_nested_arrays(spark.range(3), "id", array_specs).collect()
    }

    expected_names = [(name,) for name in ("B", "b", "b", "Ａ", "😀", None)]
    assert arrays_by_id == {
        0: (expected_names, None),
        1: (None, [(5,)]),
        2: (None, None),
    }


@pytest.mark.parametrize(
    "kind, values, sizes",
    [
        ("bigint", [None, *range(9)], [4, 3, 3]),
        ("bigint", [7] * 5, [5, 0]),
        ("bigint", [None, None], [2]),
        (
            "timestamp_ntz",
            [datetime(2025, 1, day, microsecond=day) for day in range(1, 7)],
            [2, 2, 2],
        ),
    ],
)
def test_range_splits_contain_each_row_once_in_order(spark, kind, values, sizes):
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    splits = [
        [row.value for row in split_df.collect()]
        for split_df in split_by_range(df, "value", 3)
    ]
    assert [len(split) for split in splits] == sizes
    assert sum(splits, []) == values


def test_repeat_rows_handles_counts_across_block_boundaries(spark):
    counts = {"none": 0, "one": 1, "block": 100_000, "more": 200_001}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, copies long"), "copies"
    )
    assert Counter(dict(repeated_df.groupBy("name").count().collect())) == Counter(
        counts
    )

"""Verify that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows, collect_values
from upswell.operators.ranking import top_n_per_group
from upswell.operators.skew import (
    SkewAwareLookup,
    SkewAwareWindow,
    exact_median,
    join_many_to_many,
    salted_join,
    with_row_number,
)

ROWS = "key string, id int, value double"
LOOKUP = [("hot", "x"), ("hot", "y"), ("key1", "z"), ("unused", "w"), (None, "v")]


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    keys = ["hot"] * 200 + [f"key{rng.randrange(40)}" for _ in range(200)] + ["single"]
    return [
        (key, i, rng.choice([None, *map(float, range(30))]))
        for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_lookup_matches_standard_join(any_spark, skewed, how):
    df = make_df(any_spark, ROWS, [*skewed, *skewed[:3], *[(None, 0, 0.0)] * 50])
    lookup_df = make_df(any_spark, "key string, label string", LOOKUP)
    assert_rows(
        SkewAwareLookup(lookup_df, "key").join(df, how), df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    def make_lookup(size_mb):
        return SkewAwareLookup(
            spark.range(size_mb).withColumn("text", F.repeat(F.lit("x"), 2**20)), "id"
        )

    assert make_lookup(1).is_small
    assert not make_lookup(65).is_small


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_distributes_hot_key_across_partitions(cramped_spark, key):
    df = make_df(cramped_spark, ROWS, [(key, i, 0.0) for i in range(200)])
    joined_df = salted_join(
        df, make_df(cramped_spark, "key string", [("hot",)]), ["key"], "left"
    )
    rows_per_partition = Counter(collect_values(joined_df, F.spark_partition_id()))
    assert rows_per_partition.total() == 200
    assert len(rows_per_partition) == 3


def test_skew_aware_window_matches_standard_window(cramped_spark, skewed):
    df = make_df(cramped_spark, ROWS, skewed)
    standard_window = Window.partitionBy("key").orderBy("id")
    skew_aware_window = SkewAwareWindow(["key"], ["id"])
    sliced_df = skew_aware_window.split(df)
    assert len(set(collect_values(sliced_df.filter("key = 'hot'"), "_slice"))) > 1
    assert_rows(
        skew_aware_window.with_totals(sliced_df, F.col("id")).select(
            "id", "running_total", "group_total"
        ),
        df.select(
            "id",
            F.sum("id").over(standard_window),
            F.sum("id").over(Window.partitionBy("key")),
        ),
    )
    for offset in (1, -1):
        lagged_df = skew_aware_window.with_lag(
            sliced_df, "id", offset, "neighbour"
        ).select("id", "neighbour")
        assert_rows(
            lagged_df, df.select("id", F.lag("id", offset).over(standard_window))
        )


def test_row_numbers_are_consecutive_across_slices(cramped_spark, skewed):
    df = make_df(cramped_spark, ROWS, skewed)
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_rows(with_row_number(df, ["key"], [-F.col("id")]), expected_df)


def test_exact_median(any_spark, skewed):
    values_by_key = {}
    for key, _, value in skewed:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    medians_df = exact_median(
        make_df(any_spark, ROWS, skewed), ["key"], "value", "median"
    )
    assert_rows(
        medians_df, [(key, median(values)) for key, values in values_by_key.items()]
    )


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group_respects_limit(spark, limit):
    df = spark.range(5000, numPartitions=2).withColumn("key", F.lit("hot"))
    top_n_df = top_n_per_group(df, ["key"], [F.desc("id")], limit)
    assert_rows(
        top_n_df.select("id", "place"),
        [(5000 - rank, rank) for rank in range(1, limit + 1)],
    )


def test_many_to_many_join_distributes_every_hot_key(cramped_spark, monkeypatch):
    monkeypatch.setattr("upswell.operators.skew._MOST_SALTED_KEYS", 1)
    left_df = make_df(
        cramped_spark, ROWS, [(f"key{i % 5}", i, 0.0) for i in range(500)]
    )
    joined_df = join_many_to_many(
        left_df, left_df.select("key", F.col("id").alias("other")), ["key"]
    )
    grouped_by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    distribution_df = grouped_by_key.agg(F.count("*"), F.count_distinct("task"))
    assert_rows(distribution_df, [(f"key{i}", 100 * 100, 3) for i in range(5)])

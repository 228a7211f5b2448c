"""Tests that hot keys and large duplicate groups are split across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spanhouse.functions.literals import create_local_df
from spanhouse.operators.keys import number_rows, add_surrogate_keys
from spanhouse.operators.matching import find_new_rows
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.operators.ordered import (
    ForwardFill,
    BackwardFill,
    RunningMax,
    RunningSum,
    add_running_aggregates,
)
from spanhouse.operators.skew import (
    MAX_BROADCAST_ROWS,
    two_sided_salted_join,
    lookup_join,
    salted_join,
)
from tests.helpers import assert_dense_keys, bag, second, setting, table, values

ROW_COUNT = 6000


@pytest.fixture
def plain_shuffles(spark, tiny_slices):
    """Disable AQE coalescing and automatic broadcast joins so partition sizes can be measured."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "8"),
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 90% of the rows have key 0."""
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    return spark.range(0, ROW_COUNT, 1, 8).select(key.alias("key"), "id")


def get_max_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_match_window_functions(spark, tiny_slices):
    rng = random.Random(1)
    timestamps = [None, *(second(step / 8) for step in range(599))]
    rows = [
        (
            rng.choice([None, 1, 1]),
            rng.choice([None, 'a"', 'a"', "b"]),
            timestamp,
            value,
        )
        for timestamp, value in zip(
            timestamps, rng.choices([None] * 40 + [-3, 1, 5], k=600)
        )
    ]
    df = table(
        spark, "k int, j string, t timestamp_ntz, v int", [*rows, (9, "c", None, 2)]
    )
    window = Window.partitionBy("k", "j").orderBy("t")
    v = F.col("v")
    preceding = Window.unboundedPreceding
    following = Window.unboundedFollowing
    cases = {
        "a": (RunningSum(v), F.zeroifnull(F.sum(v).over(window))),
        "b": (
            RunningSum(v, False),
            F.zeroifnull(F.sum(v).over(window.rowsBetween(preceding, -1))),
        ),
        "c": (RunningMax(v, False), F.max(v).over(window.rowsBetween(preceding, -1))),
        "d": (ForwardFill(v), F.last(v, True).over(window)),
        "e": (BackwardFill(v), F.first(v, True).over(window.rowsBetween(0, following))),
        "f": (
            BackwardFill(v, False),
            F.first(v, True).over(window.rowsBetween(1, following)),
        ),
    }
    first_step = {name: aggregate for name, (aggregate, _) in cases.items()}
    actual_df = add_running_aggregates(
        df, ["k", "j"], ["t"], first_step, {"g": RunningSum(F.col("a"))}
    )
    expected_df = df.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    expected_df = expected_df.withColumn("g", F.sum("a").over(window))
    assert actual_df.columns == expected_df.columns
    assert bag(actual_df) == bag(expected_df)


def test_running_aggregates_split_hot_key_across_partitions(skewed, plain_shuffles):
    result_df = add_running_aggregates(
        skewed, ["key"], ["id"], {"n": RunningSum(F.lit(1))}
    )
    assert result_df.agg(F.max("n")).first()[0] == skewed.filter("key = 0").count()
    assert get_max_partition_fraction(result_df.filter("n > 0")) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    left_df = table(
        spark, "key int, a int", [(1, 0)] * 50 + [(None, 0), (2, 1), (3, 2)] * 20
    )
    right_df = table(
        spark, "key bigint, b int", [(1, 1), (1, 2), (None, 3), (3, 4), (4, 5)]
    )
    assert bag(salted_join(left_df, right_df, ["key"], how)) == bag(
        left_df.join(right_df, "key", how)
    )


def test_joins_split_hot_key_across_partitions(spark, skewed, plain_shuffles):
    lookup_df = spark.range(ROW_COUNT).toDF("key")
    with setting(spark, MAX_BROADCAST_ROWS, "10"):
        shuffle_joined_df = lookup_join(
            skewed, lookup_df.withColumn("b", F.lit(1)), ["key"]
        )
    for joined_df in (
        two_sided_salted_join(lookup_df, skewed, ["key"]),
        shuffle_joined_df,
    ):
        assert bag(joined_df.select("key", "id")) == bag(skewed)
        assert get_max_partition_fraction(joined_df) < 0.35


def test_find_new_rows_splits_duplicates_across_partitions(
    spark, skewed, plain_shuffles
):
    new_df = find_new_rows(skewed.select("key"), spark.range(1, ROW_COUNT).toDF("key"))
    assert bag(new_df) == bag(skewed.filter("key = 0").select("key"))
    assert get_max_partition_fraction(new_df) < 0.35


def test_sorted_surrogate_keys_split_duplicates_across_partitions(
    skewed, plain_shuffles
):
    keyed_df = add_surrogate_keys(skewed.select("key"), ["key"])
    assert_dense_keys(keyed_df)
    assert values(keyed_df.orderBy("srg_key"), "key") == sorted(values(skewed, "key"))
    assert get_max_partition_fraction(keyed_df) < 0.35


def test_row_numbers_are_stable_across_transformations(spark):
    numbered = number_rows(spark.range(100).repartition(7), "n", after=41)
    df, expected = numbered.rows, bag(numbered.rows)
    assert numbered.numbers == range(42, 142)
    assert bag(df.coalesce(1)) == expected
    assert bag(df.filter("id < 50").union(df.filter("id >= 50"))) == expected
    assert bag(df.join(spark.range(100), "id").select("n", "id")) == expected


@pytest.mark.parametrize("length", [0, 3, 20_000])
def test_create_local_df_handles_any_row_count(spark, length):
    rows = [(i, f"file {i}") for i in range(length)]
    assert bag(create_local_df(spark, rows, "n bigint, name string")) == bag(rows)


def test_key_filter_handles_any_number_of_incoming_keys(spark):
    existing_df = table(spark, "key bigint", [(None,), (0,), (1,), (1,), (2,), (6,)])
    incoming_df = table(spark, "key int", [(None,), (1,), (1,), (5,)])
    assert bag(build_key_filter(incoming_df, ["key"])(existing_df)) == bag(
        [(None,), (1,), (1,)]
    )
    assert bag(
        build_key_filter(incoming_df.filter("key IS NULL"), ["key"])(existing_df)
    ) == bag([(None,)])
    assert build_key_filter(incoming_df.limit(0), ["key"])(existing_df).isEmpty()
    # These broadcast limits fit all distinct incoming keys, only the matching keys, and neither set.
    for limit in ("3", "2", "1"):
        with setting(spark, MAX_BROADCAST_ROWS, limit):
            assert bag(build_key_filter(incoming_df, ["key"])(existing_df)) == bag(
                [(None,), (1,), (1,)]
            )

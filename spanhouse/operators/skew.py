"""Utilities for skewed data, where one key or one duplicated row makes up much of a table.

A *slice* is the target number of rows per task for a single key: a quarter of an average
shuffle partition, but at least ``spark.spanhouse.minSliceRows``. A key with more rows is *hot*.
Hot keys are detected by sampling, which affects how work is distributed but never the result.
There cannot be more hot keys than slices, so their number scales with the cluster rather than
the data, and they are safe to collect and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanhouse.functions.literals import create_local_df
from spanhouse.layout import column
from spanhouse.session import materialize, shuffle_partitions
from spanhouse.sources.footers import row_count_upper_bound

MIN_SLICE_ROWS = "spark.spanhouse.minSliceRows"
MAX_BROADCAST_ROWS = "spark.spanhouse.maxBroadcastRows"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 40


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which splitting a key costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "50000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming a few bytes per row."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``reference_df``, so hashes match across tables."""
    types = (field.dataType for field in reference_df.select(*map(column, keys)).schema)
    return F.xxhash64(
        *(column(name).try_cast(dtype) for name, dtype in zip(keys, types))
    )


@dataclass(frozen=True)
class SliceSample:
    """A sample in which ``per_slice`` rows represent one slice of the input."""

    rows: DataFrame
    per_slice: int


def sample_slices(df: DataFrame, row_count: int | None = None) -> SliceSample | None:
    """Sample a fixed number of rows per slice, or return None if all rows fit in one slice.

    For a selection from Parquet tables, slices are sized from the full tables to avoid a count.
    """
    spark = df.sparkSession
    total = row_count_upper_bound(df) if row_count is None else row_count
    target_rows = math.ceil(total / (shuffle_partitions(spark) * _SLICES_PER_PARTITION))
    slice_rows = max(target_rows, min_slice_rows(spark))
    if total <= slice_rows:
        return None
    per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return SliceSample(df.sample(per_slice / slice_rows, seed=0), per_slice)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_rows: int | None = None,
) -> DataFrame:
    """Equi-join, salting the left side's hot keys. The right side should have few rows per key.

    A hot key's left rows are spread across salt buckets and its right rows are replicated to
    every bucket. Pass ``left_rows``, if known, to avoid a count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the right rows that are copied into lanes"
        )
    salt_counts = _hot_key_salt_counts(left, keys, left_rows)
    if salt_counts is None:
        return left.join(right, list(keys), how)
    salted, replicated = _add_salt(left, right, keys, salt_counts, "_lane")
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    table_rows: int | None = None,
) -> DataFrame:
    """Left join a narrow lookup table with one row per key, broadcasting it if small enough."""
    row_count = lookup_df.count() if table_rows is None else table_rows
    if row_count <= max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, "left")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner equi-join that salts the hot keys of both sides."""
    salt_counts = _hot_key_salt_counts(right, keys)
    if salt_counts is None:
        return salted_join(left, right, keys)
    salted, replicated = _add_salt(right, left, keys, salt_counts, "_right_lane")
    return salted_join(replicated, salted, [*keys, "_right_lane"]).drop("_right_lane")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys whose exact row count exceeds ``threshold``, or None if there are none."""
    hot_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > threshold).drop("count")
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys_df`` and the rest. The keys must be distinct."""
    flags = keys_df.withColumn("_chosen", F.lit(True))
    flagged = materialize(salted_join(df, flags, keys_df.columns, "left"))
    is_matched = F.col("_chosen").isNotNull()
    return flagged.filter(is_matched).drop("_chosen"), flagged.filter(~is_matched).drop(
        "_chosen"
    )


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame with stable partitioning and row order, and the size of each partition."""

    rows: DataFrame
    partition_sizes: list[int]


def materialize_with_sizes(
    df: DataFrame, count_col: str | None = None
) -> MaterializedRows:
    """Materialize ``df``, repeating each row by its value in ``count_col``, if given.

    Rows are replicated lazily, when the result is read. If that would inflate a partition, the
    counts are first split into slices and repartitioned across all tasks.
    """
    materialized = materialize(df)
    if count_col is None:
        return MaterializedRows(
            materialized, _partition_totals(materialized, F.lit(1))[0]
        )
    spark, count = df.sparkSession, F.col(count_col)
    limit = min_slice_rows(spark)
    row_counts, sizes = _partition_totals(materialized, count)
    if any(size > 2 * row_count + limit for row_count, size in zip(row_counts, sizes)):
        materialized = materialize(
            materialized.withColumn(
                "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(limit)))
            )
            .withColumn(count_col, F.least(count - F.col("_done"), F.lit(limit)))
            .drop("_done")
            .repartition(shuffle_partitions(spark))
        )
        _, sizes = _partition_totals(materialized, count)
    repeated = materialized.withColumn("_copy", F.explode(F.sequence(F.lit(1), count)))
    return MaterializedRows(repeated.drop("_copy", count_col), sizes)


def _partition_totals(df: DataFrame, weight: Column) -> tuple[list[int], list[int]]:
    """Return the row count and total weight of each partition, in partition order."""
    totals = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum(weight)).collect()
    )
    num_partitions = max((index + 1 for index, _, _ in totals), default=0)
    counts = [0] * num_partitions
    weights = [0] * num_partitions
    for index, count, total in totals:
        counts[index], weights[index] = count, total
    return counts, weights


def _hot_key_salt_counts(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame | None:
    """Return each hot key's hash and salt count (one per slice), or None if no key is hot."""
    sample = sample_slices(df.select(key_hash(df, keys).alias("hash")), row_count)
    if sample is None:
        return None
    hot_keys = (
        sample.rows.groupBy("hash").count().filter(F.col("count") > sample.per_slice)
    )
    counts = [
        (hashed, math.ceil(count / sample.per_slice))
        for hashed, count in hot_keys.collect()
    ]
    return (
        create_local_df(df.sparkSession, counts, "_hot bigint, _lanes int")
        if counts
        else None
    )


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed`` row, and replicate ``other`` across its key's salts."""

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash(skewed, keys) == F.col("_hot"), "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop(*salt_counts.columns)

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(column, skewed.columns))
    num_salts = F.coalesce("_lanes", F.lit(1))
    return (
        with_salt(skewed, F.pmod(row_hash, num_salts).cast("int")),
        with_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )

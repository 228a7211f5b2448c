"""Estimate statistics for very large sources in one scan, shuffling summaries instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.aggregates import total
from spanhouse.layout import column
from spanhouse.operators.mapping import map_columns
from spanhouse.operators.profiling import aggregate_to_rows

# 2**14 registers: at most 8 KiB per stored sketch, for a standard error of 0.8 %.
SKETCH_BITS = 14

# Items tracked per item reported. A frequent-items sketch has an error of at most
# 3.5 * row count / items tracked, so this keeps it below a quarter of the requested share.
_TRACKED_PER_REPORTED = 8

# Each task builds its own sketches, which are merged into this many groups before the final merge.
_MERGE_GROUPS = 512


def estimate_members(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Estimate the dimension cardinality for each candidate list of attributes."""
    columns = dict.fromkeys(name for attributes in candidates for name in attributes)
    groups = _sketch_groups(
        map_columns(df, columns), [], [*map(_member_sketch, candidates)]
    )
    estimates = [
        F.struct(
            F.lit(",".join(attributes)).alias("attributes"),
            total("_rows").alias("source_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col("_sketches")[i])).alias(
                "estimated_rows"
            ),
        )
        for i, attributes in enumerate(candidates)
    ]
    return aggregate_to_rows(groups, estimates)


def summarize_batches(
    df: DataFrame, batch_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each batch's row count and a storable, mergeable HLL sketch of its members."""
    members = map_columns(df, [batch_col, *attributes])
    groups = _sketch_groups(members, [batch_col], [_member_sketch(attributes)])
    return groups.groupBy(batch_col).agg(
        total("_rows").alias("batch_rows"),
        F.hll_union_agg(F.col("_sketches")[0]).alias("sketch"),
    )


def estimate_member_growth(summaries: DataFrame, batch_col: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct member counts from one summary per batch."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(batch_col))
    return summaries.select(
        batch_col,
        "batch_rows",
        F.hll_sketch_estimate("sketch").alias("batch_members"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_members"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of the rows.

    All such values are reported, and none below half that share. Columns must have the same type.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = F.lit(top_k * _TRACKED_PER_REPORTED)
    sketches = [
        F.call_function("approx_top_k_accumulate", column(n), max_tracked)
        for n in columns
    ]
    column_sketches = F.explode(F.map_from_arrays(F.lit(list(columns)), "_sketches"))
    merged = F.call_function("approx_top_k_combine", F.col("_sketch"), max_tracked)
    top_k_df = (
        _sketch_groups(df, [], sketches)
        .select("_rows", column_sketches.alias("column_name", "_sketch"))
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias(
                "_top"
            ),
            F.sum("_rows").alias("source_rows"),
        )
    )
    key_counts = F.inline("_top").alias("key_value", "estimated_rows")
    candidates = top_k_df.select("column_name", key_counts, "source_rows")
    is_heavy_hitter = F.col("estimated_rows") >= 0.75 * min_share * F.col("source_rows")
    return candidates.filter(is_heavy_hitter & F.col("key_value").isNotNull())


def text_size_quantiles(
    df: DataFrame, text_col: str, per_mille: Sequence[int]
) -> DataFrame:
    """Compute quantiles of the UTF-8 byte length of a column's non-empty values.

    The quantiles come from an exact histogram of lengths, whose number of bins is bounded by the
    byte length of the longest value.
    """
    length = F.octet_length(column(text_col))
    histogram = df.filter(length > 0).groupBy(length.alias("size")).count()
    summary = histogram.agg(
        total("count").alias("filled_rows"),
        F.max("size").alias("max_bytes"),
        F.sort_array(F.collect_list(F.struct("size", "count"))).alias("_bins"),
    )
    quantiles = summary.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
    target_rank = F.greatest(
        F.ceil(F.col("filled_rows") * F.col("per_mille") / 1000), F.lit(1)
    )

    def accumulate_to_rank(acc: Column, entry: Column) -> Column:
        next_acc = entry.withField("count", acc["count"] + entry["count"])
        return F.when(acc["count"] < target_rank, next_acc).otherwise(acc)

    initial = F.struct(F.lit(None), F.lit(0)).cast("struct<size: int, count: bigint>")
    size = F.aggregate("_bins", initial, accumulate_to_rank)["size"].alias("size_bytes")
    label = F.lit(text_col).alias("column_name")
    return quantiles.select(label, "per_mille", "filled_rows", "max_bytes", size)


def _sketch_groups(
    df: DataFrame, keys: Sequence[str], sketches: Sequence[Column]
) -> DataFrame:
    """Compute the row count and partial sketches for each group of input partitions."""
    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    return grouped.groupBy(*keys, "_group").agg(
        F.count("*").alias("_rows"), F.array(*sketches).alias("_sketches")
    )


def _member_sketch(attributes: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (
        expr for name in attributes for expr in (column(name).isNull(), column(name))
    )
    return F.hll_sketch_agg(F.xxhash64(*hash_inputs), SKETCH_BITS)

"""Generate consecutive row numbers and surrogate keys without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.literals import long_array
from spanhouse.operators.ordered import RunningSum, add_running_aggregates
from spanhouse.operators.skew import materialize_with_sizes, salted_join
from spanhouse.session import materialize
from spanhouse.spec import KEY

# A row's location: the id of its part (a file or partition) and its index within that part.
PART = "_part"
POSITION = "_position"

# Each offset row is two numbers, so broadcasting this many takes a few hundred megabytes.
_MAX_BROADCAST_PARTS = 20_000_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with a leading row number column, and the range of numbers assigned."""

    rows: DataFrame
    numbers: range


def row_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)


def number_rows(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
    copies: str | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``after + 1``, ordered by ``order_by`` if given.

    The rows are materialized first, so a retried task assigns the same numbers. Each partition
    is then offset by the total size of the preceding ones. Only the partition sizes are
    collected, and unordered numbering needs no shuffle. If ``copies`` names a column, each row
    is replicated that many times.
    """
    if order_by:
        materialized = materialize_with_sizes(
            _stable_sort(
                materialize_with_sizes(rows, copies).rows if copies else rows, order_by
            )
        )
    else:
        materialized = materialize_with_sizes(rows, copies)
    offsets = list(accumulate(materialized.partition_sizes, initial=after + 1))
    row_number = long_array(offsets)[F.spark_partition_id()] + row_in_partition()
    return NumberedRows(
        materialized.rows.select(row_number.alias(name), "*"),
        range(offsets[0], offsets[-1]),
    )


def add_row_positions(rows: DataFrame) -> DataFrame:
    """Materialize the rows and add a stable partition id and row index to each."""
    position_cols = {
        PART: F.spark_partition_id().cast("long"),
        POSITION: row_in_partition(),
    }
    return materialize(rows).withColumns(position_cols)


def add_file_row_positions(scan: DataFrame) -> DataFrame:
    """Add the file path hash and the row index within the file to all rows of a Parquet scan.

    Files are immutable, so these values are deterministic without copying or shuffling the rows.
    """
    position_cols = {
        PART: F.xxhash64("_metadata.file_path"),
        POSITION: F.col("_metadata.row_index"),
    }
    return scan.withColumns(position_cols)


def part_extent_aggs() -> list[Column]:
    """Return the per-part row count and position bounds that ``number_by_position`` requires."""
    bounds = F.min(POSITION).alias("_lowest"), F.max(POSITION).alias("_highest")
    return [F.count("*").alias("_rows"), *bounds]


def number_by_position(
    positioned_rows: DataFrame, name: str, part_stats: DataFrame, part_count: int
) -> DataFrame:
    """Number rows from 1 by part and position, given each part's ``part_extent_aggs`` results."""
    is_contiguous = F.col("_highest") - F.col("_lowest") + 1 == F.col("_rows")
    part_size = F.when(is_contiguous, F.col("_rows")).otherwise(
        F.raise_error("rows share a position")
    )
    running_aggs = {"_before": RunningSum(part_size, inclusive=False)}
    # The running sum spans all parts under one key, which is split as a hot key if there are many.
    keyed_stats = part_stats.withColumn("_all", F.col("_rows") > 0)
    cumulative = add_running_aggregates(
        keyed_stats, ["_all"], [PART], running_aggs, row_count=part_count
    )
    offsets = cumulative.select(
        PART, (F.col("_before") + 1 - F.col("_lowest")).alias("_offset")
    )
    if part_count <= _MAX_BROADCAST_PARTS:
        joined = positioned_rows.join(F.broadcast(offsets), PART, "left")
    else:
        joined = salted_join(positioned_rows, offsets, [PART], "left")
    row_number = (F.col("_offset") + F.col(POSITION)).alias(name)
    return joined.select(row_number, "*").drop(PART, POSITION, "_offset")


def add_surrogate_keys(
    rows: DataFrame, order_by: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Prepend a ``srg_key`` column with consecutive values starting at ``after + 1``."""
    return number_rows(rows, KEY, order_by, after).rows


def last_key(table: DataFrame | None) -> int:
    """Return the maximum surrogate key, or 0 if the table is missing or empty."""
    if table is None:
        return 0
    return int(table.agg(F.max(KEY)).first()[0] or 0)


def _stable_sort(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Breaking ties by source partition lets the sort split a skewed sort key across tasks.
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    return tagged.orderBy(*order_by, "_origin").drop("_origin")

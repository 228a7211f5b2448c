"""Skew-tolerant running aggregates over the ordered rows of each key.

A standard window sorts all rows of a key in one task. Here a hot key is split into slices at
sampled boundaries. Each slice gets its own window and is also aggregated to one summary row.
Each window result is then combined with the summaries of the key's other slices. Without hot
keys this is identical to a standard window.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from spanhouse.functions.comparison import sorts_after
from spanhouse.layout import quoted
from spanhouse.operators.skew import sample_slices
from spanhouse.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A running aggregate of ``value`` per key, including or excluding the current row."""

    value: Column
    inclusive: bool = True

    @abstractmethod
    def along(self, name: str, window: WindowSpec, inclusive: bool) -> Column:
        """Return the window expression over the column ``name``."""

    @abstractmethod
    def summary(self, value: Column, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes a whole slice."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Combine the result within a row's slice with the carry-over from the other slices."""


class RunningSum(RunningAggregate):
    """Cumulative sum, or 0 if there are no values."""

    def along(self, name: str, window: WindowSpec, inclusive: bool) -> Column:
        return F.coalesce(
            F.sum(name).over(_cumulative_frame(window, inclusive)), F.lit(0)
        )

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


class RunningMax(RunningAggregate):
    """Cumulative maximum."""

    def along(self, name: str, window: WindowSpec, inclusive: bool) -> Column:
        return F.max(name).over(_cumulative_frame(window, inclusive))

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.max(value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.greatest(partial, carry)


class ForwardFill(RunningAggregate):
    """Forward fill with the most recent non-null value."""

    def along(self, name: str, window: WindowSpec, inclusive: bool) -> Column:
        return F.last(name, ignorenulls=True).over(_cumulative_frame(window, inclusive))

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), sort_key))

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


class BackwardFill(RunningAggregate):
    """Backward fill with the next non-null value."""

    def along(self, name: str, window: WindowSpec, inclusive: bool) -> Column:
        next_value = F.expr(f"lead({name}) IGNORE NULLS").over(window)
        return F.coalesce(name, next_value) if inclusive else next_value

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), sort_key))

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    spread_like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregate columns per key, ordered by ``order_cols`` ascending, nulls first.

    Each step defines new columns and may reference those of earlier steps; all steps share one
    shuffle and one sort. Rows that tie on ``order_cols`` stay in one slice, so pre-aggregate
    large ties or add a tiebreaker column.

    Hot keys are detected by sampling the key and order columns. This requires a count first,
    unless they are read directly from Parquet tables or ``row_count`` is given. If ``df`` is
    expensive to compute, pass as ``spread_like`` a cheaper DataFrame in which those columns have
    a similar distribution.
    """
    boundaries = _find_slice_boundaries(
        df if spread_like is None else spread_like, keys, order_cols, row_count
    )
    partition_cols, hot_df = list(keys), None
    if boundaries is not None:
        df = df.withColumn(_SLICE, boundaries.slice_number())
        partition_cols.append(_SLICE)
        # Materialize the hot-key rows, because later steps' summaries depend on earlier steps.
        hot_df = (
            materialize(df.filter(boundaries.may_be_hot)) if len(steps) > 1 else None
        )
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    for step in steps:
        inputs = {_input_col_name(name): agg.value for name, agg in step.items()}
        results = {
            n: agg.along(_input_col_name(n), window, agg.inclusive)
            for n, agg in step.items()
        }
        input_df = df.withColumns(inputs)
        df = input_df.withColumns(results).drop(*inputs)
        if hot_df is not None:
            hot_df = hot_df.withColumns(inputs)
            carries_df = materialize(boundaries.carries(hot_df, step))
            hot_df = _apply_slice_carries(
                hot_df.withColumns(results).drop(*inputs), carries_df, step
            )
            df = _apply_slice_carries(df, carries_df, step)
        elif boundaries is not None:
            df = _apply_slice_carries(df, boundaries.carries(input_df, step), step)
    return df.drop(_SLICE)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split hot keys into slices.

    ``cuts`` is a sorted constant array of ``length`` structs, each holding the key and order
    values at which a slice starts. ``may_be_hot`` is a cheap prefilter that all hot-key rows pass.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column
    length: int
    may_be_hot: Column

    def slice_number(self) -> Column:
        """Find a row's 1-based slice number by binary search; null if its key is not hot."""

        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            pairs = self._beside_cut(next_index, [*self.keys, *self.order])
            can_advance = (next_index <= self.length) & sorts_after(
                pairs, or_equal=True
            )
            return F.when(can_advance, next_index).otherwise(index)

        def check_key(index: Column) -> Column:
            matches = (
                value.eqNullSafe(boundary)
                for value, boundary in self._beside_cut(index, self.keys)
            )
            return F.when(reduce(and_, matches), index)

        strides = F.lit([1 << bit for bit in reversed(range(self.length.bit_length()))])
        return F.when(
            self.may_be_hot, F.aggregate(strides, F.lit(0), advance, check_key)
        )

    def _beside_cut(
        self, index: Column, col_names: Sequence[str]
    ) -> list[tuple[Column, Column]]:
        """Pair each column with its value in the boundary at the 1-based ``index``."""
        return [(F.col(name), F.get(self.cuts[name], index - 1)) for name in col_names]

    def carries(self, df: DataFrame, step: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice with the carry-over from the other slices of its key."""
        inputs = {_input_col_name(name): agg for name, agg in step.items()}
        has_value = reduce(or_, map(F.isnotnull, inputs))
        boundaries_df = df.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(self.cuts)
        )
        all_slices_df = boundaries_df.select(
            (F.col("pos") + 1).alias(_SLICE), *(f"col.{name}" for name in self.keys)
        )
        sort_key = F.struct(*self.order)
        summaries_df = (
            df.filter(self.may_be_hot & has_value)
            .unionByName(all_slices_df, allowMissingColumns=True)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(agg.summary(F.col(n), sort_key).alias(n) for n, agg in inputs.items())
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return summaries_df.select(
            _SLICE,
            *(
                agg.along(_input_col_name(n), key_window, False).alias(
                    _carry_col_name(n)
                )
                for n, agg in step.items()
            ),
        )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], row_count: int | None
) -> _SliceBoundaries | None:
    """Place a boundary every ``per_slice`` sampled rows of a key; return None if no key is hot."""
    sample = sample_slices(df.select(*keys, *order_cols), row_count)
    if sample is None:
        return None
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    is_boundary = (F.col("_before") > 0) & (F.col("_before") % sample.per_slice == 0)
    boundaries_df = sample.rows.withColumn("_before", row_index).filter(is_boundary)

    # Boundaries are serialized as strings. One without order values marks the start of its key.
    typed_schema = sample.rows.schema.toNullable()
    string_schema = StructType(
        [StructField(name, StringType()) for name in typed_schema.names]
    )
    boundary_rows = boundaries_df.select(
        F.xxhash64(*keys), F.struct(*typed_schema.names).cast(string_schema)
    ).collect()
    if not boundary_rows:
        return None
    json_boundaries = {json.dumps(boundary.asDict()) for _, boundary in boundary_rows}
    json_boundaries |= {
        json.dumps({name: boundary[name] for name in keys})
        for _, boundary in boundary_rows
    }
    parsed = F.from_json(
        F.lit(f"[{','.join(sorted(json_boundaries))}]"), ArrayType(string_schema)
    )
    sorted_boundaries = F.sort_array(parsed.cast(ArrayType(typed_schema)))
    hashes = ", ".join(sorted({f"{key_hash}L" for key_hash, _ in boundary_rows}))
    may_be_hot = F.expr(f"xxhash64({', '.join(map(quoted, keys))}) IN ({hashes})")
    return _SliceBoundaries(
        keys, order_cols, sorted_boundaries, len(json_boundaries), may_be_hot
    )


def _apply_slice_carries(
    df: DataFrame, carries_df: DataFrame, step: Mapping[str, RunningAggregate]
) -> DataFrame:
    # Safe to broadcast: there are at most a few slices per shuffle partition at any data size.
    joined_df = df.join(F.broadcast(carries_df), _SLICE, "left")
    results = {
        n: agg.combine(F.col(n), F.col(_carry_col_name(n))) for n, agg in step.items()
    }
    return joined_df.withColumns(results).drop(*map(_carry_col_name, step))


def _cumulative_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _input_col_name(name: str) -> str:
    return f"_input_{name}"


def _carry_col_name(name: str) -> str:
    return f"_carried_{name}"

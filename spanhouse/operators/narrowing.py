"""Prune a large target table to the rows that can match a batch of source rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from spanhouse.layout import column, is_exact_number, quoted
from spanhouse.operators.skew import key_hash, max_broadcast_rows, salted_join
from spanhouse.session import materialize

KeyFilter = Callable[[DataFrame], DataFrame]

_HASH = "_touched"


def build_key_filter(source: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a filter that prunes a target table to the keys in a ``source`` of any size.

    The filter keeps or drops all rows of a key together, and may return false positives. The
    source's numeric and time key ranges are pushed down to the scan for file skipping.
    """
    row_count, range_predicate = _count_and_range_predicate(
        source.select(*map(column, keys))
    )
    hash_filter = build_key_hash_filter(source, keys, row_count)
    return lambda target: hash_filter(target.filter(range_predicate))


def build_key_hash_filter(
    source: DataFrame, keys: Sequence[str], row_count: int
) -> KeyFilter:
    """Build a semi-join filter on the key hashes of ``source``, which has ``row_count`` rows.

    The hashes are broadcast if they fit the broadcast limit, if necessary after deduplicating and
    then dropping those missing from the target; both steps shuffle only hashes. If they still
    exceed the limit, the filter falls back to a salted join that shuffles the target rows.
    """
    broadcast_limit = max_broadcast_rows(source.sparkSession)
    hash_expr = key_hash(source, keys)
    source_hashes = source.select(hash_expr.alias(_HASH))
    if row_count > broadcast_limit:
        source_hashes = materialize(source_hashes.distinct())
        row_count = source_hashes.count()

    def filter_by_hash(target: DataFrame) -> DataFrame:
        hashed_target = target.withColumn(_HASH, hash_expr)
        hashes = source_hashes
        hash_count = row_count
        if hash_count > broadcast_limit:
            hashes = materialize(
                hashed_target.select(_HASH)
                .distinct()
                .join(source_hashes, _HASH, "left_semi")
            )
            hash_count = hashes.count()
        if hash_count > broadcast_limit:
            return salted_join(hashed_target, hashes, [_HASH], "left_semi").drop(_HASH)
        return hashed_target.join(F.broadcast(hashes), _HASH, "left_semi").drop(_HASH)

    return filter_by_hash


def _count_and_range_predicate(df: DataFrame) -> tuple[int, Column]:
    """Return the row count and a min/max predicate covering all numeric and time column values."""
    range_fields = [
        field for field in df.schema if _has_lossless_string_cast(field.dataType)
    ]
    stats_exprs = (
        f"struct(try_cast(min({name}) AS STRING), try_cast(max({name}) AS STRING), count({name}))"
        for name in (quoted(field.name) for field in range_fields)
    )
    row_count, *column_stats = df.selectExpr("count(*)", *stats_exprs).first()
    range_predicate = F.lit(True)
    for field, (min_value, max_value, non_null_count) in zip(
        range_fields, column_stats
    ):
        value = column(field.name)
        in_range = value.between(
            *(F.lit(bound).cast(field.dataType) for bound in (min_value, max_value))
        )
        range_predicate &= (
            in_range if non_null_count == row_count else in_range | value.isNull()
        )
    return row_count, range_predicate


def _has_lossless_string_cast(data_type: DataType) -> bool:
    """Return whether values of the type round-trip through a string cast.

    Timezone-aware timestamps are excluded: their strings are ambiguous in the repeated DST hour.
    """
    return is_exact_number(data_type) or isinstance(
        data_type, (DateType, TimestampNTZType)
    )

"""Multi-column predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[Column | str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def all_not_null(*columns: Column | str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return ~any_null(columns)


def sorts_after(
    pairs: Sequence[tuple[Column, Column]], or_equal: bool = False
) -> Column:
    """Check whether the left values sort lexicographically after the right, with nulls first.

    This matches struct ordering without building structs, and is much faster inside a lambda.
    """
    result = F.lit(or_equal)
    for left, right in reversed(pairs):
        is_greater = F.coalesce(left > right, left.isNotNull())
        result = F.when(left.eqNullSafe(right), result).otherwise(is_greater)
    return result

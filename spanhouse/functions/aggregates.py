"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null values and cast to ``data_type``, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(data_type)


def has_multiple_values(column: Column | str) -> Column:
    """Check if a group has multiple distinct values, including null, without a distinct count."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )

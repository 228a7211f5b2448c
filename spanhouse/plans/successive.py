"""Replay a source one extract at a time and trace each row to the load that inserted it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanhouse.operators.batches import batch_numbers
from spanhouse.plans.loader import LoadResult, load
from spanhouse.sources.store import Store
from spanhouse.spec import KEY, LoadSpec


def load_each_extract(
    source_df: DataFrame, batch_col: str, warehouse: Store, spec: LoadSpec
) -> dict[int, LoadResult]:
    """Run one load per extract, each over all source rows up to and including that extract.

    An empty source is loaded once so that the table is still created.
    """
    batches = batch_numbers(source_df, batch_col) or [0]
    return {
        n: load(source_df.filter(F.col(batch_col) <= n), warehouse, spec)
        for n in batches
    }


def is_added_by_load(result: LoadResult) -> Column:
    """Return a predicate matching the target rows inserted by this load."""
    return F.col(KEY).between(result.keys.start, result.keys.stop - 1)


def added_by(results: Mapping[int, LoadResult]) -> Column:
    """Return the ``results`` key of the load that inserted each row, or null if none did."""
    return F.coalesce(
        *(F.when(is_added_by_load(result), batch) for batch, result in results.items())
    )

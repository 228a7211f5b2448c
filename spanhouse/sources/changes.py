"""Change log tables, which store new row versions and tombstones for deleted rows.

The tombstone column's metadata holds the table's key, so any reader can resolve the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REMOVED = "_removed"


def tombstone_column(is_removed: Column | bool, key_cols: Sequence[str]) -> Column:
    """Build a change log's tombstone flag, with the key columns recorded in its metadata."""
    return F.lit(is_removed).alias(REMOVED, metadata={"key": list(key_cols)})


def resolve_current_rows(changes_df: DataFrame, version_col: str) -> DataFrame:
    """Return the latest row for each key, dropping keys whose latest row is a tombstone."""
    key_cols = changes_df.schema[REMOVED].metadata["key"]
    output_cols = [
        name for name in changes_df.columns if name not in (version_col, REMOVED)
    ]
    # Within one write, a key's new version takes precedence over the tombstone for its old one.
    precedence = F.col(version_col) * 2 - F.col(REMOVED).cast("int")
    non_key_cols = [name for name in (*output_cols, REMOVED) if name not in key_cols]
    latest_values = (F.max_by(name, precedence).alias(name) for name in non_key_cols)
    return (
        changes_df.groupBy(*key_cols)
        .agg(*latest_values)
        .filter(~F.col(REMOVED))
        .select(*output_cols)
    )

"""Find owners that are past a retention cutoff and filter out their rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.clock import timestamp_ntz_literal
from spanhouse.operators.skew import lookup_join
from spanhouse.session import materialize
from spanhouse.spec import KEY

OWNER = "_owner"


def find_inactive_owners(
    snapshots_df: DataFrame, entity_col: str, time_col: str, cutoff: datetime
) -> DataFrame:
    """Return owners whose latest snapshot predates ``cutoff``, skipping those with no timestamp."""
    latest_df = snapshots_df.groupBy(F.col(entity_col).alias(OWNER)).agg(
        F.max(time_col).alias("_latest")
    )
    return materialize(
        latest_df.filter(F.col("_latest") < timestamp_ntz_literal(cutoff))
        .select(OWNER)
        .dropna()
    )


def attach_owner(
    fact_df: DataFrame, foreign_key: str, dimension_df: DataFrame
) -> DataFrame:
    """Add the owner of the dimension row that each fact row references, or null if unmatched."""
    owners_df = dimension_df.select(F.col(KEY).alias(foreign_key), OWNER)
    return lookup_join(fact_df, owners_df, [foreign_key]).select(
        *fact_df.columns, OWNER
    )


def exclude_owners(df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return the rows whose owner is null or not in ``owners_df``, which must be distinct."""
    flagged_df = lookup_join(df, owners_df.withColumn("_erased", F.lit(True)), [OWNER])
    return flagged_df.filter(F.col("_erased").isNull()).select(*df.columns)

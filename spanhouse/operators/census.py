"""Collect the statistics a fact load needs before writing, in a single scan of its source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.layout import column
from spanhouse.operators.dates import DAY
from spanhouse.operators.keys import PART, POSITION, part_extent_aggs
from spanhouse.operators.mapping import Conversion, violation_checks
from spanhouse.session import materialize


@dataclass(frozen=True)
class SourceStats:
    """A source's row count, part extents, distinct days and violation count per check."""

    rows: int
    parts: DataFrame
    part_count: int
    days: DataFrame
    misfits: list[int | None]


def collect_source_stats(
    source: DataFrame, mapping: Sequence[Conversion], time_columns: Sequence[str]
) -> SourceStats:
    """Aggregate a source by part and by day. Without a ``PART`` column, all rows form one part."""
    if PART not in source.columns:
        source = source.withColumns({PART: F.lit(0), POSITION: F.lit(0)})
    checks = {
        f"_misfit_{index}": check
        for index, check in enumerate(violation_checks(mapping))
    }
    days = F.array(
        F.lit(None).cast("date"), *(column(name).cast("date") for name in time_columns)
    )
    exploded_df = source.withColumns(checks).select(
        PART, POSITION, *checks, F.posexplode(days).alias("_mark", DAY)
    )
    stats = materialize(
        exploded_df.groupBy(
            F.when(F.col("_mark") == 0, F.col(PART)).alias(PART), DAY
        ).agg(*part_extent_aggs(), *(F.count_if(name).alias(name) for name in checks))
    )
    parts = stats.dropna(subset=PART)
    part_count, row_count, *violations = parts.agg(
        F.count("*"), *map(F.sum, ["_rows", *checks])
    ).first()
    return SourceStats(
        row_count or 0, parts, part_count, stats.select(DAY).dropna(), violations
    )

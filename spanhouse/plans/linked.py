"""Load a dimension and a fact table that references it, handling late-arriving members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.functions.comparison import all_not_null
from spanhouse.layout import time_columns
from spanhouse.operators.keys import last_key, add_surrogate_keys
from spanhouse.operators.mapping import map_columns
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.operators.periods import bounding_periods
from spanhouse.operators.skew import lookup_join
from spanhouse.plans.loader import load_days
from spanhouse.session import run_concurrently, materialize
from spanhouse.sources.keyed import KeyedTable
from spanhouse.sources.parquet import ParquetStore
from spanhouse.spec import END, KEY, START

ADDED_BY = "added_by"
KNOWN_FROM = "known_from"
LOADED_BY = "loaded_by"


class LinkedLoad:
    """A ``dimension`` with one row per ``entity_col`` ID, referenced by ``fact`` via ``fk_col``.

    A fact row with an unknown ID creates an inferred member, whose ``known_from`` is null. Later
    snapshots fill it in under the same surrogate key, so fact rows never need updating.
    """

    def __init__(
        self,
        warehouse: ParquetStore,
        dimension: str,
        fact: str,
        entity_col: str,
        fk_col: str,
    ):
        self.warehouse = warehouse
        self.dimension = KeyedTable(warehouse, dimension, [entity_col])
        self.fact = fact
        self.entity = entity_col
        self.link = fk_col

    def apply(
        self, extract_no: int, snapshots: DataFrame, time_col: str, facts: DataFrame
    ) -> None:
        """Load one extract's snapshots and fact rows. Facts without an ID get a null foreign key.

        The fact table is written last and tagged with the extract number, so referential integrity
        always holds, an interrupted run can be retried, and a completed run is skipped.
        """
        tag = f"extract-{extract_no}"
        if self.warehouse.has_tag(self.fact, tag):
            return
        members, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._update_members(extract_no, snapshots, time_col, facts),
            lambda: (
                load_days(facts, self.warehouse) if time_columns(facts.schema) else None
            ),
        )
        key_lookup = members.select(self.entity, F.col(KEY).alias(self.link))
        linked = lookup_join(
            map_columns(facts, facts.columns), key_lookup, [self.entity]
        )
        linked = linked.drop(self.entity).withColumn(LOADED_BY, F.lit(extract_no))
        max_key = last_key(self.warehouse.find(self.fact))
        self.warehouse.append(self.fact, add_surrogate_keys(linked, after=max_key), tag)

    def _update_members(
        self, extract_no: int, snapshots: DataFrame, time_col: str, facts: DataFrame
    ) -> DataFrame:
        """Upsert the members referenced by an extract and return them with their surrogate keys."""
        bounds = F.col(time_col).alias(START), F.col(time_col).alias(END)
        candidates = (
            snapshots.select(self.entity, *bounds, F.lit(extract_no).alias(KNOWN_FROM))
            .unionByName(facts.select(self.entity), allowMissingColumns=True)
            .filter(all_not_null(self.entity))
            .withColumns({ADDED_BY: F.lit(extract_no), KEY: F.lit(None).cast("long")})
        )
        existing, max_key = None, 0
        if self.dimension.exists():
            existing = materialize(
                self.dimension.read(build_key_filter(candidates, [self.entity]))
            )
            candidates = candidates.unionByName(existing)
            max_key = last_key(self.dimension.changes())
        min_aggs = (F.min(name).alias(name) for name in (ADDED_BY, KNOWN_FROM, KEY))
        merged = materialize(bounding_periods(candidates, [self.entity], *min_aggs))
        new_members = merged.filter(F.col(KEY).isNull()).drop(KEY)
        members = add_surrogate_keys(new_members, after=max_key).unionByName(
            merged.filter(all_not_null(KEY))
        )
        self.dimension.exchange(existing, members)
        return members

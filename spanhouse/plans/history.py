"""Incrementally maintain a change history table from new and late-arriving snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanhouse.operators.history import SnapshotSpec, change_history, sightings
from spanhouse.operators.matching import find_new_distinct_rows
from spanhouse.operators.narrowing import build_key_filter
from spanhouse.session import run_concurrently
from spanhouse.sources.keyed import KeyedTable
from spanhouse.sources.parquet import ParquetStore


class HistoryTable:
    """A table ``name`` with one row per version, plus its observations in ``name_sightings``.

    A late-arriving snapshot can split an existing version. The underlying observations are
    retained because they are needed to determine when the previous state resumes.
    """

    def __init__(self, warehouse: ParquetStore, name: str, spec: SnapshotSpec):
        self.warehouse = warehouse
        self.tracking = spec
        self.sightings_table = f"{name}_sightings"
        self.versions = KeyedTable(warehouse, name, [spec.entity, "valid_from"])

    def read(self) -> DataFrame:
        return self.versions.read()

    def apply(self, snapshots: DataFrame) -> None:
        """Insert, update and delete versions of the entities in ``snapshots``.

        This is idempotent, and reapplying the same snapshots completes an interrupted run.
        """
        spec = self.tracking
        entity_filter = build_key_filter(spec.usable(snapshots), [spec.entity])
        new_observations, observations = sightings(snapshots, spec), spec.usable(
            snapshots
        )
        existing = self.warehouse.find(self.sightings_table)
        if existing is not None:
            new_observations = find_new_distinct_rows(
                new_observations, entity_filter(existing)
            )
            observations = observations.unionByName(entity_filter(existing))
        old_versions = (
            self.versions.read(entity_filter) if self.versions.exists() else None
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.append(self.sightings_table, new_observations),
            lambda: self.versions.exchange(
                old_versions, self._versions_from(observations)
            ),
        )

    def _versions_from(self, snapshots: DataFrame) -> DataFrame:
        entity_col = self.tracking.entity
        state_cols = self.tracking.state
        history = change_history(snapshots, self.tracking)
        return history.select(
            entity_col, "valid_from", "valid_to", *state_cols, "sightings"
        )

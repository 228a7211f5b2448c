"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spanhouse.errors import SpanhouseError
from spanhouse.sources.files import Location, Workspace

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 4

# These settings are for performance and housekeeping only; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A load runs many short queries, so cache their generated classes and skip class lookups
    # in session-scoped artifacts during compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "spanhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors must be able to access.

    Falls back to the SparkContext's checkpoint directory. If neither is set, a local session
    gets a temporary directory and any other session raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise SpanhouseError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanhouse-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory.

    Later reads see the same rows with the same partitioning and order, even after executor
    loss.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class WorkingTables:
    """Temporary Parquet tables that hold the state of an iterative algorithm.

    Loops use these instead of ``materialize`` because Spark knows a table's actual size, whereas
    a checkpoint inherits a size estimate that each round of self-joins would square.
    """

    def __init__(self, folder: Workspace):
        self.folder = folder

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return its full contents."""
        path = (self.folder / name).path
        rows.write.parquet(path, mode="append")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write rows to a new table and read them back."""
        return self.add(uuid.uuid4().hex, rows)

    def discard(self, name: str) -> None:
        """Delete a table, or one of its partitions, ahead of the final cleanup."""
        self.folder.discard(name)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[WorkingTables]:
    """Yield temporary table storage under the checkpoint directory, deleted on exit."""
    with Location(spark, get_checkpoint_dir(spark)).workspace() as temp_dir:
        yield WorkingTables(temp_dir)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs overlap with large ones."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

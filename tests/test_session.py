"""Tests for checkpoint directories, working tables and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spanhouse import SpanhouseError
from spanhouse.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    get_checkpoint_dir,
    working_tables,
)


def make_cluster_session_stub(conf):
    """Return a minimal stub of a cluster SparkSession for resolving the checkpoint directory."""
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    sc.setCheckpointDir = sc.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session_stub({CHECKPOINT_DIR: "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert session.sparkContext.chosen == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(SpanhouseError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(make_cluster_session_stub({}))


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with working_tables(spark) as tables:
        tables.add("numbers", spark.range(2))
        numbers_df = tables.add("numbers", spark.range(3))
        assert numbers_df.count() == 5
        data_file = Path(urlparse(numbers_df.inputFiles()[0]).path)
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    assert (
        data_file.is_relative_to(checkpoint_dir)
        and checkpoint_dir.exists()
        and not data_file.exists()
    )


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "warehouse")
    try:
        results = run_concurrently(
            spark, lambda: sc.getLocalProperty("team"), spark.range(4).count
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == ["warehouse", 4]

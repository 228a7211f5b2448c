"""Tests for streaming queries across checkpoint restarts and micro-batch replays."""

from datetime import timedelta
from pathlib import Path

import pytest

from spanhouse import LoadSpec
from spanhouse.operators.history import SnapshotSpec
from spanhouse.plans.history import HistoryTable
from spanhouse.spec import DATE_DIMENSION, KEY
from spanhouse.streaming.arrivals import Schedule, read_parquet_stream
from spanhouse.streaming.inserts import stream_days, stream_fact
from spanhouse.streaming.upserts import (
    StreamingDimension,
    StreamingLatestState,
    StreamingSessions,
)
from tests.helpers import assert_dense_keys, at, bag, table, values

SCHEMA = "id int, state string, seen timestamp_ntz"


def day(day_number):
    return at("2024-01-01") + timedelta(days=day_number - 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that streams rows, then replays the last batch to simulate crash recovery."""
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"

    def run_and_replay(start_query, rows):
        table(spark, SCHEMA, rows).coalesce(1).write.mode("append").parquet(input_dir)
        start_query(
            read_parquet_stream(spark, input_dir, SCHEMA), Schedule(str(checkpoint_dir))
        ).awaitTermination()
        delete_last_commit(checkpoint_dir)
        replay_query = start_query(
            read_parquet_stream(spark, input_dir, SCHEMA), Schedule(str(checkpoint_dir))
        )
        replay_query.awaitTermination()
        assert "addBatch" in replay_query.recentProgress[0].durationMs

    return run_and_replay


def delete_last_commit(checkpoint_dir: Path):
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_stream_fact_deduplicates_and_preserves_surrogate_keys(warehouse, deliver):
    def start_query(stream_df, config):
        return stream_fact(
            stream_df, warehouse, LoadSpec.fact("f", "id", "state", "seen"), config
        )

    deliver(start_query, [(1, "a", day(9)), (1, "a", day(9)), (None, "", None)])
    initial_rows = bag(warehouse.read("f"))
    deliver(start_query, [(1, "a", day(9)), (None, None, None), (1, "b", day(1))])
    fact_df = warehouse.read("f")
    assert bag(fact_df.drop(KEY)) == bag(
        [(1, "a", day(9)), (None, None, None), (1, "b", day(1))]
    )
    assert initial_rows < bag(fact_df)
    assert_dense_keys(fact_df)
    dates_df = warehouse.read(DATE_DIMENSION).select(KEY, "full_date_arabic")
    assert bag(dates_df) == bag([(1, "09/01/2024"), (2, "01/01/2024")])


def test_surrogate_keys_are_contiguous_across_micro_batches(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    spec = LoadSpec.fact("f", "id")
    for ids in ([1, 2], [2], [2, 3]):
        table(spark, "id int", zip(ids)).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    stream_df = read_parquet_stream(spark, input_dir, "id int", max_batch_bytes=1)
    query = stream_fact(
        stream_df, warehouse, spec, Schedule(str(tmp_path / "progress"))
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert sorted(values(warehouse.read("f"), "id")) == [1, 2, 3]
    assert_dense_keys(warehouse.read("f"))


def test_date_dimension_merges_two_streams_and_accepts_late_data(warehouse, deliver):
    def start_query(stream_df, config):
        next_day_df = stream_df.selectExpr("seen + INTERVAL 1 DAY AS due")
        return stream_days([stream_df, next_day_df], warehouse, config)

    deliver(start_query, [(1, "a", at("2099-12-30")), (1, "a", day(2))])
    deliver(start_query, [(1, "a", day(1)), (2, "a", None)])
    dates = values(warehouse.read(DATE_DIMENSION), "full_date_arabic")
    assert sorted(dates) == [
        "01/01/2024",
        "02/01/2024",
        "03/01/2024",
        "30/12/2099",
        "31/12/2099",
    ]
    assert_dense_keys(warehouse.read(DATE_DIMENSION))


def test_dimension_member_keeps_surrogate_key_when_period_extends(warehouse, deliver):
    dimension = StreamingDimension(warehouse, "d", ["id", "state"], "seen")
    deliver(dimension.follow, [(1, "", day(5))])
    deliver(dimension.follow, [(1, None, day(1)), (None, "a", None)])
    assert bag(dimension.read()) == bag(
        [(1, 1, None, day(1), day(5)), (2, None, "a", None, None)]
    )


def test_late_snapshot_does_not_overwrite_newer_state(warehouse, deliver):
    latest_state = StreamingLatestState(
        warehouse, "s", SnapshotSpec("id", "seen", ("state",))
    )
    deliver(
        latest_state.follow, [(1, None, day(5)), (2, "a", day(5)), (None, "a", day(5))]
    )
    deliver(
        latest_state.follow,
        [(1, "old", day(1)), (2, "b", day(5)), (3, "undated", None)],
    )
    assert bag(latest_state.read()) == bag(
        [(1, day(1), day(5), None), (2, day(5), day(5), "b")]
    )


def test_late_row_merges_sessions_and_replay_is_idempotent(warehouse, deliver):
    sessions = StreamingSessions(warehouse, "p", ["id"], "seen", timedelta(days=3))
    past_max_gap = day(10) + timedelta(seconds=1)
    deliver(
        sessions.follow,
        [(None, "", day(1)), (None, "", day(7)), (None, "", past_max_gap)],
    )
    assert sessions.read().count() == 3
    deliver(sessions.follow, [(None, "", day(4)), (None, "", day(4))])
    expected = [(None, day(1), day(7), 4), (None, past_max_gap, past_max_gap, 1)]
    assert bag(sessions.read()) == bag(expected)


def test_late_snapshots_split_and_merge_history_versions(spark, warehouse):
    history = HistoryTable(
        warehouse, "h", SnapshotSpec("id", "seen", ("state",), ("batch",))
    )

    def apply_batch(batch_no, rows):
        history.apply(
            table(spark, f"{SCHEMA}, batch int", [(*row, batch_no) for row in rows])
        )
        return bag(history.read().filter("id = 1").drop("id"))

    initial_rows = [
        (1, "A", day(1)),
        (1, "A", day(5)),
        (1, "A", day(9)),
        (2, "A", day(1)),
    ]
    assert apply_batch(1, initial_rows) == bag([(day(1), None, "A", 3)])
    split_versions = bag(
        [(day(1), day(3), "A", 1), (day(3), day(5), "B", 1), (day(5), None, "A", 2)]
    )
    assert apply_batch(2, [(1, "B", day(3))]) == split_versions
    assert apply_batch(2, [(1, "B", day(3))]) == split_versions
    assert apply_batch(3, [(1, "A", day(3))]) == bag([(day(1), None, "A", 4)])
    assert bag(history.read().filter("id = 2")) == bag([(2, day(1), None, "A", 1)])

"""Tests comparing temporal joins with brute force on the paths for few and many periods per key."""

import random
from decimal import Decimal

import pytest

from spanhouse.operators.linking import as_of_join
from spanhouse.operators.overlap import overlap_join
from spanhouse.operators.timeline import SINCE, VALID_KEY, VALID_ROWS, build_timeline
from spanhouse.operators.totals import totals_per_period
from tests.helpers import bag, second, table

PERIOD_SCHEMA = "k int, start_date timestamp_ntz, end_date timestamp_ntz"
FACT_SCHEMA = "k int, t timestamp_ntz, hours decimal(5,2)"

JOIN_KEYS = [1] * 12 + [2, 3, None]
OFFSETS = [None, -3e9, *range(24), 7.000001, 7.5, 4096, 80_000, 86_400, 200_000, 3e9]

# With a limit of 20, only key 1 has too many periods for the direct path.
LIMITS = [20, 1000]


def generate_periods(seed, count=90):
    rng = random.Random(seed)
    return [
        (period_id, rng.choice(JOIN_KEYS), *map(second, rng.choices(OFFSETS, k=2)))
        for period_id in range(count)
    ]


def generate_facts(seed):
    rng = random.Random(seed)
    offsets = [*OFFSETS, 3.5, 7.499999, 100_000]
    hours = [None, Decimal("1.25"), Decimal("-8")]
    return [
        (rng.choice(JOIN_KEYS), second(rng.choice(offsets)), rng.choice(hours))
        for _ in range(120)
    ]


def holds(period, key, timestamp):
    _, period_key, start, end = period
    return (
        None not in (key, timestamp, start, end)
        and period_key == key
        and start <= timestamp <= end
    )


@pytest.mark.parametrize("limit", LIMITS)
def test_overlap_join_returns_each_overlapping_pair_once(spark, limit):
    left_periods = generate_periods(1)
    right_periods = generate_periods(2)
    input_dfs = table(spark, f"a int, {PERIOD_SCHEMA}", left_periods), table(
        spark, f"b int, {PERIOD_SCHEMA}", right_periods
    )
    joined_df = overlap_join(*input_dfs, ["k"], limit)
    expected = [
        (left[0], right[0], max(left[2], right[2]), min(left[3], right[3]))
        for left in left_periods
        for right in right_periods
        if any(
            holds(left, right[1], t) and holds(right, left[1], t)
            for t in (left[2], right[2])
        )
    ]
    assert len(expected) > 100
    assert bag(joined_df.select("a", "b", "start_date", "end_date")) == bag(expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_timeline_counts_valid_rows_and_selects_max_surrogate_key(
    spark, tiny_slices, limit
):
    periods = generate_periods(3)
    facts = generate_facts(4)
    timeline_df = build_timeline(
        table(spark, f"srg_key bigint, {PERIOD_SCHEMA}", periods), ["k"], limit
    )
    joined_df = as_of_join(
        table(spark, FACT_SCHEMA, facts), timeline_df, ["k"], "t", SINCE
    )
    valid_keys = [
        [period[0] for period in periods if holds(period, k, t)] for k, t, _ in facts
    ]
    expected = [
        (k, t, len(keys), max(keys, default=None))
        for (k, t, _), keys in zip(facts, valid_keys)
    ]
    actual_df = joined_df.fillna(0, [VALID_ROWS]).select(
        "k", "t", VALID_ROWS, VALID_KEY
    )
    assert bag(actual_df) == bag(expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_period_totals_count_fact_in_every_containing_period(spark, tiny_slices, limit):
    period_without_facts = (-1, 1, second(0.25), second(0.75))
    periods = [*generate_periods(5), period_without_facts]
    facts = generate_facts(6)
    dimension_df = table(spark, f"n int, {PERIOD_SCHEMA}", periods)
    totals_df = totals_per_period(
        dimension_df, table(spark, FACT_SCHEMA, facts), ["k"], "t", ["hours"], limit
    )
    expected = []
    for period in periods:
        matches = [(t, hours or 0) for k, t, hours in facts if holds(period, k, t)]
        days = {t.date() for t, _ in matches}
        expected.append(
            (period[0], len(matches), sum(hours for _, hours in matches), len(days))
        )
    assert bag(totals_df.select("n", "fact_rows", "hours", "fact_days")) == bag(
        expected
    )

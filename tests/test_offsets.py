"""Validate offset range operators against a brute-force comparison of every message with every range."""

import random

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import offsets
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

_rng = random.Random(11)
POSITIONS = [(0, offset) for offset in range(-70, 400) if _rng.random() < 0.9]
POSITIONS += [(0, 2**40), (1, 63), (1, 64), (1, 2**62)]
RANGES = [(0, _rng.randrange(-90, 450), _rng.randrange(-90, 450)) for _ in range(30)]
RANGES += [(0, 64, 128), (0, 300, 2**50), (1, 64, 64), (1, 0, 2**62), (7, 0, 10)]


def range_contains(offset_range: tuple, position: tuple) -> bool:
    return (
        offset_range[0] == position[0]
        and offset_range[1] <= position[1] < offset_range[2]
    )


@pytest.fixture
def messages(spark):
    return make_df(spark, "partition_id bigint, msg_offset bigint", POSITIONS)


@pytest.fixture
def ranges(spark):
    schema = (
        "number bigint, partition_id bigint, from_offset bigint, until_offset bigint"
    )
    return make_df(
        spark,
        schema,
        [(index, *offset_range) for index, offset_range in enumerate(RANGES)],
    )


def test_range_message_count_excludes_missing_offsets(messages, ranges):
    expected = [
        (
            *offset_range,
            sum(range_contains(offset_range, position) for position in POSITIONS),
        )
        for offset_range in RANGES
    ]
    assert_same_rows(
        offsets.with_message_count(ranges, messages, "size").drop("number"), expected
    )


def test_messages_join_exactly_their_covering_ranges(messages, ranges):
    covered_df = offsets.with_covering_range_stats(
        messages, messages, ranges, {"numbers": F.collect_list("number")}
    )
    actual = [
        (partition, offset, sorted(sum(partials or [], [])))
        for partition, offset, partials in collect_rows(covered_df)
    ]
    expected = [
        (
            *position,
            [
                index
                for index, offset_range in enumerate(RANGES)
                if range_contains(offset_range, position)
            ],
        )
        for position in POSITIONS
    ]
    assert_same_rows(actual, expected)


def test_offset_runs_continue_across_bitmap_words(messages):
    run_starts = [
        partition
        for partition, offset in POSITIONS
        if (partition, offset - 1) not in POSITIONS
    ]
    assert_same_rows(
        offsets.count_offset_runs(messages),
        [(partition, run_starts.count(partition)) for partition in (0, 1)],
    )

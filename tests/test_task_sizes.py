"""Check that per-task data size is independent of input split size and the session's shuffle partition count."""

import re

import pytest

from fleetgauge.operators import shares
from fleetgauge.plans.catalog import discover_queries
from fleetgauge.sources.topic import EARLIEST
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams
from fleetgauge.streaming.windowed import start_sessions
from tests.building import START, make_reading, write_tables
from tests.comparing import assert_same_rows


def extract_scan_stage(plan: str) -> str:
    """Return the plan text between the first shuffle and the scan that feeds it."""
    return plan[: plan.index("FileScan")].rpartition("Exchange")[2]


@pytest.fixture
def check_shares(spark, tmp_path, capsys, monkeypatch):
    """Return a function that checks a query on one device's 450 readings (225 duplicate pairs) in five-row shards."""
    monkeypatch.setattr(shares, "ROWS_PER_SHARE", 5)
    data_dir = write_tables(
        tmp_path,
        device_readings=[
            make_reading("pump", second, second) for second in range(1, 226)
        ]
        * 2,
    )

    def check_query(name: str, num_tasks: int, expected: list[tuple]) -> str:
        result_df = discover_queries()[name](spark, data_dir)
        assert_same_rows(result_df, expected)
        result_df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        assert "Aggregate" not in extract_scan_stage(plan)
        assert re.match(
            rf".*, {max(num_tasks, spark.sparkContext.defaultParallelism)}\)",
            extract_scan_stage(plan),
        )
        return plan

    return check_query


@pytest.mark.parametrize("num_rows", [1, 10**6, 10**8, 10**9, 10**12])
def test_shard_size_stays_within_limit(num_rows):
    assert num_rows / shares.compute_num_shards(num_rows) <= shares.MAX_ROWS_PER_SHARD


def test_readings_are_deduplicated_within_shards(check_shares):
    stddev = ((225**2 - 1) / 12 * 450 / 449) ** 0.5
    plan = check_shares(
        "daily_duration_stats",
        90,
        [("pump", START.date(), 450, 225, 113.0, stddev, True)],
    )
    assert plan.count("Exchange") == 2


def test_daily_percentile_value_counts_are_sharded(check_shares):
    duration_row = (
        "pump",
        START.date(),
        "event_duration",
        450,
        1.0,
        113.0,
        203.0,
        214.0,
        223.0,
        225.0,
    )
    check_shares(
        "daily_exact_percentiles",
        180,
        [duration_row, ("pump", START.date(), "temperature", 450, *[25.0] * 6)],
    )


def test_hourly_median_value_counts_are_sharded(check_shares):
    check_shares("duration_change_points", 90, [("pump", 1, START, START, 1, 113.0)])


def test_sessionization_does_not_sort_in_scan_stage(rig, capsys):
    rig.spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    rig.send(("pump", 0))
    query = start_sessions(
        rig.spark, rig.topic, rig.output, rig.checkpoint, AVAILABLE_NOW, EARLIEST
    )
    await_streams([query])
    query.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in extract_scan_stage(plan)
    assert "MergingSessions" in plan.split("Exchange")[-2]


def test_multi_hour_session_is_not_split(spark, rig):
    rig.send(*[("pump", second) for second in range(0, 9001, 300)], ("fan", 10_000))
    rig.run(start_sessions)
    sessions_df = spark.read.parquet(rig.output).select(
        "device_id", "first_time", "num_events"
    )
    assert_same_rows(sessions_df, [("pump", START, 31)])

"""Test that sketch-based estimates match exact results within their documented error bounds."""

import pytest

from fleetgauge.plans.archive.queries import (
    approx_active_devices,
    approx_threshold_counts,
)
from fleetgauge.plans.catalog import load_sql_definitions
from fleetgauge.plans.durations.queries import running_daily_p95_stream
from tests.comparing import nearest_rank_percentile, collect_rows, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VALID_READINGS_CLAUSE = (
    "FROM device_readings WHERE device_id IS NOT NULL AND event_time IS NOT NULL"
)


def join_with_exact(result_df, exact_rows: list[tuple]) -> list[tuple]:
    """Join estimated and exact rows one-to-one on their first two columns and return pairs of non-key values."""
    actual = collect_rows(result_df)
    expected = {row[:2]: row[2:] for row in exact_rows}
    assert len(actual) == len(expected) and {row[:2] for row in actual} == set(expected)
    return [(row[2:], expected[row[:2]]) for row in actual]


def is_close(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_devices(spark, data_dir):
    periods = {
        "hour": "date_trunc('hour', event_time)",
        "day": "date_trunc('day', event_time)",
        "all": "NULL",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, count(*), count(DISTINCT device_id) {VALID_READINGS_CLAUSE} GROUP BY ALL HAVING count(*) > 0"
        for grain, start in periods.items()
    )
    for actual, expected in join_with_exact(
        approx_active_devices(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    ):
        assert actual[0] == expected[0] and is_close(actual[1], expected[1])


def test_distinct_readings_per_day(spark, data_dir):
    exact_sql = f"""SELECT device_id, event_time::DATE, count(*),
                       count(DISTINCT (event_time, event_duration, temperature, status)) {VALID_READINGS_CLAUSE} GROUP BY ALL"""
    daily_counts = join_with_exact(
        approx_threshold_counts(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    )
    for (num_rows, estimate, exceeds_threshold), (
        expected_num_rows,
        num_distinct,
    ) in daily_counts:
        assert 1 <= estimate <= num_rows == expected_num_rows and is_close(
            estimate, num_distinct
        )
        assert exceeds_threshold == (estimate > 200)


def test_running_daily_percentile(spark, data_dir):
    exact_sql = f"""SELECT device_id, event_time::DATE, list(event_duration) FROM ({load_sql_definitions()["accepted_events"]})
                WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(event_duration) GROUP BY ALL"""
    for (num_events, estimate), (durations,) in join_with_exact(
        running_daily_p95_stream(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    ):
        assert num_events == len(durations) and nearest_rank_percentile(
            durations, 93
        ) <= estimate <= nearest_rank_percentile(durations, 97)

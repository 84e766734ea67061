"""Test named queries on small boundary-case datasets against hand-computed results."""

import math

import pytest

from fleetgauge.plans.archive.queries import device_history_across_stores
from fleetgauge.plans.devices import queries as devices
from fleetgauge.plans.minute_table.queries import (
    stored_window_gap_fill,
    stored_window_rollup,
)
from fleetgauge.plans.monitoring import queries as monitoring
from tests.building import START, at, body, make_reading, write_tables
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_status_rows(*events: tuple[int, str]) -> list[tuple]:
    """Build message rows for a single device from (second, status) pairs."""
    return [
        (0, offset, START, b"pump", body(second, status=status))
        for offset, (second, status) in enumerate(events)
    ]


def make_temperature_rows(*points: tuple[float, float]) -> list[tuple]:
    """Build readings for a single device from (second, temperature) pairs."""
    return [
        make_reading("pump", second, temperature=temperature)
        for second, temperature in points
    ]


def window(
    device_id: str | None,
    start_minute: int,
    temperature: float,
    num_events: int,
    minutes: int = 1,
) -> tuple:
    bounds = {
        "start_time": at(60 * start_minute),
        "end_time": at(60 * (start_minute + minutes)),
    }
    return device_id, bounds, temperature, 10.0, num_events, "any label"


def make_arrival_rows(*messages: tuple[int, float]) -> list[tuple]:
    """Build message rows for partition 0 from (offset, arrival second) pairs."""
    return [
        (0, offset, at(second), b"pump", body(second)) for offset, second in messages
    ]


def batch(
    batch_id: int,
    offsets: tuple[int, int],
    started_at: float,
    committed_at: float | None,
    partition=0,
) -> tuple:
    return (
        "job",
        batch_id,
        partition,
        *offsets,
        at(started_at),
        None if committed_at is None else at(committed_at),
    )


def test_error_episode_spans_gaps_and_ends_at_any_other_status(spark, tmp_path):
    events = (
        (0, "ok"),
        (10, "error"),
        (9000, "error"),
        (9000, "ERROR"),
        (9010, "error"),
        (9030, "ok"),
        (9510, "error"),
    )
    data_dir = write_tables(tmp_path, device_messages=make_status_rows(*events))
    expected = [
        ("pump", 1, at(10), at(9000), 2, at(9000), 8990),
        ("pump", 2, at(9010), at(9010), 1, at(9030), 20),
        ("pump", 3, at(9510), at(9510), 1, None, None),
    ]
    assert_same_rows(devices.error_episodes(spark, data_dir), expected)
    assert_same_rows(
        devices.device_reliability(spark, data_dir),
        [("pump", 3, 4750.0, 4505.0, 8990, True)],
    )


def test_status_transitions_exclude_gaps_over_five_minutes(spark, tmp_path):
    events = (3400, "ok"), (3700, "ok"), (3700, "odd"), (4001, "ok"), (4011, "ok")
    result_df = devices.status_transition_times(
        spark, write_tables(tmp_path, device_messages=make_status_rows(*events))
    )
    assert_same_rows(
        result_df,
        [("pump", "ok", "ok", 2, 310, 2 / 3), ("pump", "ok", "other", 1, 0, 1 / 3)],
    )


def test_excursion_requires_readings_over_thirty_degrees_at_most_five_minutes_apart(
    spark, tmp_path
):
    points = (
        (-100, 35),
        (-100, 20),
        (200, 35),
        (300, math.nan),
        (500, 31),
        (801, 32),
        (802, 30),
        (802.5, 33),
    )
    result_df = devices.temperature_excursions(
        spark, write_tables(tmp_path, device_readings=make_temperature_rows(*points))
    )
    expected = [
        (-100, 500, 3, 35.0, -100),
        (801, 801, 1, 32.0, 801),
        (802.5, 802.5, 1, 33.0, 802.5),
    ]
    assert_same_rows(
        result_df,
        [
            ("pump", at(start), at(end), count, peak, at(peak_time))
            for start, end, count, peak, peak_time in expected
        ],
    )


def test_stuck_sensor_run_requires_twenty_distinct_timestamps_with_same_value(
    spark, tmp_path
):
    points = [(1000 * step, 21.5) for step in range(40)] * 2 + [(20_000, 22)]
    result_df = devices.stuck_sensor_runs(
        spark, write_tables(tmp_path, device_readings=make_temperature_rows(*points))
    )
    assert_same_rows(result_df, [("pump", at(0), at(19_000), 20, 21.5)])


def test_time_weighted_temperature_caps_intervals_at_one_minute_and_splits_by_hour(
    spark, tmp_path
):
    points = (-15, 10), (-15, 10), (-15, 30), (100, 40), (114.5, 50)
    result_df = devices.time_weighted_temperature(
        spark, write_tables(tmp_path, device_readings=make_temperature_rows(*points))
    )
    second_hour_avg = (45 * 20 + 14.5 * 40 + 60 * 50) / 119.5
    assert_same_rows(
        result_df,
        [("pump", at(-3600), 15.0, 20.0), ("pump", START, 119.5, second_hour_avg)],
    )


def test_consumer_lag_includes_offset_gaps_and_is_never_negative(spark, tmp_path):
    batches = [
        *[batch(0, (10, 12), 5, 20)] * 2,
        batch(0, (0, 0), 5, 20, 1),
        batch(1, (12, 40), 30, 31),
    ]
    tables = {"consumer_batches": [*batches, batch(2, (40, 41), 40, None)]}
    data_dir = write_tables(
        tmp_path,
        device_messages=make_arrival_rows((10, 0), (15, 5), (16, 21), (30, 20)),
        **tables,
    )
    expected = [
        ("job", 0, 0, at(20), 6, 19),
        ("job", 0, 1, at(20), 0, 0),
        ("job", 1, 0, at(31), 19, 0),
    ]
    assert_same_rows(monitoring.consumer_lag_history(spark, data_dir), expected)


def test_batch_rates_use_message_counts_and_require_positive_duration(spark, tmp_path):
    batches = [
        *[batch(0, (10, 16), 0, 0.5)] * 2,
        batch(3, (16, 31), 4, None),
        batch(4, (31, 99), 4, 4),
    ]
    messages = make_arrival_rows((10, 0), (15, 0), (16, 0), (20, 0), (30, 0))
    data_dir = write_tables(
        tmp_path, device_messages=messages, consumer_batches=batches
    )
    result_df = monitoring.batch_progress_metrics(spark, data_dir)
    expected = [
        (0, at(0), 2, 500.0, 4.0, None),
        (3, at(4), 3, None, None, 0.75),
        (4, at(4), 0, 0.0, None, None),
    ]
    assert_same_rows(result_df.drop("job_name"), expected)


def test_detects_offset_ranges_skipped_or_committed_twice(spark, tmp_path):
    batches = [
        batch(0, (0, 4), 0, 1),
        batch(1, (2, 6), 2, 3),
        batch(2, (6, 9), 4, None),
        batch(3, (9, 12), 6, 7),
    ]
    messages = make_arrival_rows(*[(offset, 0) for offset in range(14) if offset != 7])
    data_dir = write_tables(
        tmp_path, device_messages=messages, consumer_batches=batches
    )
    assert_same_rows(
        monitoring.misread_offset_ranges(spark, data_dir),
        [("job", 0, 2, 4, 2, 2), ("job", 0, 6, 9, 0, 2)],
    )


def test_only_drops_of_on_time_events_are_attributed_to_fast_clocks(spark, tmp_path):
    events = [
        ("fast", 0, 420),
        ("a", 30, 30),
        ("a", 60, 60),
        ("b", 359, 359),
        ("b", 360, 360),
        ("tardy", 120, 0),
    ]
    messages = [
        (0, arrival, at(arrival), device_id.encode(), body(second))
        for device_id, arrival, second in events
    ]
    result_df = monitoring.fast_clock_damage(
        spark, write_tables(tmp_path, device_messages=messages)
    )
    assert_same_rows(result_df, [("fast", 2, 2, at(60), at(300))])


def test_rollup_weights_windows_by_event_count(spark, tmp_path):
    windows = [
        *[window("pump", 0, 20, 1)] * 2,
        window("pump", 0, 24, 3),
        window(None, 60, math.nan, 5),
    ]
    windows += [window("pump", 1, 99, 0), window("pump", 5, 99, 9, minutes=5)]
    result_df = stored_window_rollup(
        spark, write_tables(tmp_path, stored_windows=windows)
    ).drop("avg_event_duration")
    expected = [
        *[("device", grain, "pump", START, 4, 1, 23.0) for grain in ("hour", "day")],
        ("device", "hour", None, at(3600), 5, 1, None),
        ("device", "day", None, START, 5, 1, None),
        ("fleet", "hour", None, START, 4, 1, 23.0),
        ("fleet", "hour", None, at(3600), 5, 1, None),
        ("fleet", "day", None, START, 9, 2, 23.0),
    ]
    assert_same_rows(result_df, expected)


def test_gap_fill_interpolates_five_minute_gaps_but_not_six(spark, tmp_path):
    windows = [
        window("pump", -3, 20, 1),
        window("pump", 0, math.nan, 1),
        window("pump", 3, 26, 1),
    ]
    result_df = stored_window_gap_fill(
        spark,
        write_tables(tmp_path, stored_windows=[*windows, window("pump", 10, 0, 1)]),
    )
    filled_rows = [
        ("pump", at(60 * minute), 23.0 + minute, abs(minute) < 3)
        for minute in range(-3, 4)
    ]
    assert_same_rows(result_df, [*filled_rows, ("pump", at(600), 0.0, False)])


def test_device_history_deduplicates_replays_and_prefers_events_to_windows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        stored_windows=[
            window("pump", 0, 99, 7),
            window("pump", 1, 20, 3),
            window(None, 0, math.inf, 2),
        ],
        device_readings=make_temperature_rows(
            (1, 25), (1, 25), (2, math.nan), (None, 99)
        ),
        device_messages=make_status_rows(
            (1, "ok"), (1, "warning"), (1, "warning"), (60, "error")
        ),
    )
    expected = [
        ("pump", START, 3, 2, 1, 22.0, 10.0),
        (None, START, 2, 0, 0, None, 10.0),
    ]
    assert_same_rows(device_history_across_stores(spark, data_dir), expected)

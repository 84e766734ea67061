"""Tests for watermarked window streams: output timing, late data and stream metrics."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.minute_table import check_minute_table
from fleetgauge.jobs.topic import run_streams
from fleetgauge.operators.clocks import late_drops
from fleetgauge.plans.catalog import load_sql_definitions
from fleetgauge.plans.monitoring.queries import live_stream_metrics
from fleetgauge.schemas import RAW_WRITER, WINDOW_AGGREGATOR
from fleetgauge.sources.minute_table import read_minute_table
from fleetgauge.streaming import windowed
from fleetgauge.streaming.metrics import metrics_table
from tests.building import at, body
from tests.comparing import assert_same_rows, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_each_window_is_written_once_when_the_watermark_passes_it(spark, rig):
    steps = [
        ([("d1", 1, 10), ("d1", 30, 12), ("d2", 59, 10)], []),
        ([("d1", 121, 10)], [("d1", "00_00", 11.0, 2), ("d2", "00_00", 10.0, 1)]),
        ([("d1", 5, 99), ("d1", 90, 10)], []),
        ([("d1", 185, 10)], [("d1", "00_01", 10.0, 1)]),
        ([("d1", 61, 7), (None, 186, 3)], []),
        (
            [("d1", 400, 1)],
            [
                ("d1", "00_02", 10.0, 1),
                ("d1", "00_03", 10.0, 1),
                (None, "00_03", 3.0, 1),
            ],
        ),
    ]
    expected = []
    for events, closed_windows in steps:
        rig.send(*events)
        rig.run(windowed.start_minute_aggregates)
        expected += [
            (device, f"2026-03-16 {minute}", *aggregates)
            for device, minute, *aggregates in closed_windows
        ]
        minute_df = read_minute_table(spark, rig.output)
        assert_same_rows(
            minute_df.select(
                "device_id", "window_start", "avg_event_duration", "num_events"
            ),
            expected,
        )


def test_default_output_is_partitioned_by_device_and_minute_and_passes_validation(
    spark, rig
):
    rig.send(("007", 1, 8, 20), ("007", 120))
    rig.run(windowed.start_minute_aggregates)
    rig.forget_last_commit()
    rig.run(windowed.start_minute_aggregates)
    assert Path(rig.output, "device_id=007", "window_start=2026-03-16 00_00").is_dir()
    minute_df = read_minute_table(spark, rig.output)
    assert_same_rows(
        minute_df.select("device_id", "time_window.*", "avg_temperature"),
        [("007", at(0), at(60), 20.0)],
    )
    assert check_minute_table(spark, rig.output).filter("required").count() == 5


def test_late_drop_audit_matches_events_dropped_by_stream(spark, rig):
    event_seconds_by_arrival_minute = [
        [10, 70],
        [5, 180],
        [59, 119, 120, 600],
        [130, 539, 540, 9000],
    ]
    for minute, seconds in enumerate(event_seconds_by_arrival_minute):
        rig.deliver(
            [
                (0, second, at(60 * minute), str(second).encode(), body(second))
                for second in seconds
            ]
        )
        rig.run(windowed.start_minute_aggregates, partition_by=())
    dropped_ids = {
        int(row.device_id) for row in late_drops(rig.topic.read(spark)).collect()
    }
    written_ids = {
        int(row.device_id) for row in read_minute_table(spark, rig.output).collect()
    }
    assert dropped_ids == {59, 119, 130, 539}
    assert written_ids == {5, 10, 70, 120, 180, 540, 600}


@pytest.mark.parametrize(("max_lead_seconds", "num_events"), [(None, 1), (60, 2)])
def test_future_timestamp_causes_late_drops_unless_max_lead_is_set(
    spark, rig, max_lead_seconds, num_events
):
    rig.deliver([(1, 0, at(0), b"fast", body(10 * 365 * 86400))])
    for events in ([("pump", 1)], [("pump", 2), ("pump", 120)]):
        rig.send(*events)
        rig.run(windowed.start_minute_aggregates, max_lead_seconds=max_lead_seconds)
    assert_same_rows(
        read_minute_table(spark, rig.output).select("device_id", "num_events"),
        [("pump", num_events)],
    )


def test_open_session_state_is_restored_after_restart(spark, rig):
    rig.send(("pump", 0, 4), ("fan", 0))
    rig.run(windowed.start_sessions)
    rig.send(("pump", 300, 8), ("fan", 301), ("valve", 660))
    rig.run(windowed.start_sessions)
    expected = [
        ("pump", at(0), at(300), 2, 25.0, 6.0),
        ("fan", at(0), at(0), 1, 25.0, 10.0),
    ]
    assert_same_rows(
        spark.read.schema(windowed.SESSION_SCHEMA).parquet(rig.output), expected
    )


def test_minute_table_with_no_closed_windows_passes_validation(spark, rig):
    rig.send(("pump", 1))
    rig.run(windowed.start_minute_aggregates)
    assert check_minute_table(spark, rig.output).filter("required").count() == 5


def test_sliding_window_state_is_restored_after_restart(spark, rig):
    for events in (
        [("pump", 59, 4, 20, "warning"), ("fan", 120)],
        [("pump", 60, 8, 30), ("fan", 240)],
    ):
        rig.send(*events)
        rig.run(windowed.start_sliding_means)
    expected = [
        ("pump", at(-240), at(60), 20.0, 4.0, 1, 1),
        ("pump", at(-180), at(120), 25.0, 6.0, 2, 1),
        ("pump", at(-120), at(180), 25.0, 6.0, 2, 1),
        ("fan", at(-120), at(180), 25.0, 10.0, 1, 0),
    ]
    assert_same_rows(
        spark.read.schema(windowed.SLIDING_WINDOW_SCHEMA).parquet(rig.output), expected
    )


def test_error_rate_alert_applies_count_and_rate_thresholds_across_restart(spark, rig):
    error_counts = {"half": 5, "below half": 5, "too few": 9}
    healthy_counts = {"half": 5, "below half": 6}
    rig.send(
        *[
            (device, 0, None, 25, "error")
            for device, count in error_counts.items()
            for _ in range(count)
        ]
    )
    rig.run(windowed.start_error_rate_alerts)
    rig.send(
        *[
            (device, 299)
            for device, count in healthy_counts.items()
            for _ in range(count)
        ]
    )
    rig.send(("too few", 300), ("fan", 360))
    rig.run(windowed.start_error_rate_alerts)
    alerts_df = spark.read.schema(windowed.ERROR_RATE_ALERT_SCHEMA).parquet(rig.output)
    assert_same_rows(alerts_df, [("half", at(0), at(300), 10, 5, 0.5)])


def test_recorded_metrics_count_all_messages_and_late_events(spark, awkward_dir):
    counts_sql = f"""WITH events AS (
                   SELECT event_time, broker_time < '2026-03-16 14:00:30' AS first
                   FROM ({load_sql_definitions()["accepted_events"]}) JOIN device_messages USING (partition_id, msg_offset)
               )
               SELECT count(*), (SELECT count(*) FROM device_messages) FROM events
               WHERE NOT first AND event_time >= '1970-01-01' AND date_trunc('minute', event_time)
                   <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM events WHERE first)"""
    [(num_late, num_messages)] = fetch_sql_rows(awkward_dir, counts_sql)
    metrics_df = live_stream_metrics(spark, awkward_dir)
    job_summary_df = metrics_df.groupBy("job_name").agg(
        F.sum("input_rows"),
        F.count("*") == F.count_distinct("batch_id"),
        F.min("latency_ms") > 0,
        F.max("processing_rate") > 0,
        F.sum("missed_batches"),
        F.sum("late_drops"),
    )
    expected_common = (num_messages, True, True, True, 0)
    assert num_late > 0
    assert_same_rows(
        job_summary_df,
        [
            (RAW_WRITER, *expected_common, 0),
            (WINDOW_AGGREGATOR, *expected_common, num_late),
        ],
    )
    first, second = sorted(
        metrics_df.filter(F.col("job_name") == RAW_WRITER).collect(),
        key=lambda row: row.batch_id,
    )
    elapsed_seconds = (second.started_at - first.started_at).total_seconds()
    assert first.input_rate is None and second.input_rate == pytest.approx(
        second.input_rows / elapsed_seconds
    )


def test_unrecorded_batches_are_reported_as_missed(spark, rig):
    for metrics_path in (None, None, rig.output):
        rig.send(("pump", 1))
        run_streams(spark, rig.settings(metrics=metrics_path))
    raw_writer_metrics_df = (
        metrics_table(rig.output).read(spark).filter(F.col("job_name") == RAW_WRITER)
    )
    assert_same_rows(
        raw_writer_metrics_df.select("batch_id", "missed_batches", "input_rate"),
        [(2, 2, None)],
    )

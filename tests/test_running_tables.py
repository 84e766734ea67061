"""Test tables maintained by streaming jobs. Batches are replayed to simulate crash recovery."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.operators.trimming import compute_trimmed_percentile
from fleetgauge.sources.archive import read_archive
from fleetgauge.streaming import alerts, running_tables
from fleetgauge.streaming.landing import start_raw_landing
from fleetgauge.streaming.lifecycle import await_streams
from fleetgauge.streaming.report_refresh import report_table, start_report_refresh
from tests.building import START, StreamHarness, at, body, make_reading, write_archive
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

TABLES_BY_JOB = {
    running_tables.start_corrected_minutes: running_tables.corrected_minutes_table,
    running_tables.start_latest_state: running_tables.latest_state_table,
    running_tables.start_running_p95: running_tables.running_p95_table,
    running_tables.start_input_rate: running_tables.input_rate_table,
    alerts.start_escalations: alerts.escalation_table,
    alerts.start_silence_alerts: None,
}


def run_with_crashes(
    rig: StreamHarness, job, *deliveries: list[tuple], **options
) -> None:
    for events in deliveries:
        rig.send(*events)
        rig.run(job, **options)
        rig.forget_last_commit()
        rig.run(job, **options)


def test_late_event_updates_its_minute_window(spark, rig):
    deliveries = [("pump", 1, 4), ("pump", 2, 6), (None, 3, 1), ("fan", 9000)], [
        ("pump", 59, 11),
        (None, 4, 3),
    ]
    for delivery, events in enumerate(deliveries, start=1):
        run_with_crashes(
            rig, running_tables.start_corrected_minutes, events, delivery=delivery
        )
    table_df = running_tables.corrected_minutes_table(rig.output).read(spark)
    assert_same_rows(
        table_df.select(
            "device_id",
            "avg_event_duration",
            "num_events",
            "first_delivery",
            "last_delivery",
        ),
        [("pump", 7.0, 3, 1, 2), (None, 2.0, 2, 1, 2), ("fan", 10.0, 1, 1, 1)],
    )


@pytest.mark.parametrize("job", TABLES_BY_JOB)
def test_out_of_order_micro_batches_match_single_batch(spark, rig, job):
    rng = random.Random(1)
    seconds = [*range(0, 400, 9), *range(86000, 93000, 170)]
    statuses = ["warning", "error"]
    events = [
        (rng.choice("abc"), second, second % 16, 25, rng.choice(statuses))
        for second in seconds
    ]
    rng.shuffle(events)
    for file_index in range(5):
        rig.send(*events[file_index::5])
    single_batch_path = str(rig.root / "at_once")
    rig.run(job, output=single_batch_path, checkpoint=f"{single_batch_path}_checkpoint")
    rig.topic = replace(rig.topic, options={"maxFilesPerTrigger": "1"})
    rig.run(job, fold_every=2)

    def read_rows(path: str) -> list[tuple]:
        table_df = (
            TABLES_BY_JOB[job](path).read(spark)
            if TABLES_BY_JOB[job]
            else alerts.read_silences(spark, path)
        )
        return collect_rows(table_df.drop("sketch", "time_window"))

    assert len(expected := read_rows(single_batch_path)) >= 3
    assert_same_rows(read_rows(rig.output), expected)


@pytest.mark.parametrize("job", TABLES_BY_JOB)
def test_single_event_batch_writes_one_row_regardless_of_fleet_size(rig, job):
    events = [(0, 10, 25, "warning"), (1, 10, 25, "error"), (200, 10, 25, "warning")]
    rig.send(*[(f"device_{index}", *event) for index in range(300) for event in events])
    rig.run(job)
    existing_files = set(rig.root.rglob("part-*.parquet"))
    rig.send(
        ("device_7", 205, 10, 25, "error" if job is alerts.start_escalations else "ok")
    )
    rig.run(job)
    rows_written = {
        file: pq.read_metadata(file).num_rows
        for file in set(rig.root.rglob("part-*.parquet")) - existing_files
    }
    assert (
        sum(
            num_rows
            for file, num_rows in rows_written.items()
            if file.is_relative_to(rig.output)
        )
        == 1
    )
    assert sum(rows_written.values()) <= 2


def test_table_recovers_from_interrupted_compaction(spark, rig):
    for second in range(4):
        rig.send(("pump", second))
        rig.run(running_tables.start_corrected_minutes, fold_every=2)
    [file] = Path(rig.output, "base").rglob("*.parquet")
    file.unlink()
    rig.forget_last_commit()
    rig.run(running_tables.start_corrected_minutes, fold_every=2)
    assert_same_rows(
        running_tables.corrected_minutes_table(rig.output)
        .read(spark)
        .select("num_events"),
        [(4,)],
    )


@pytest.mark.parametrize("changed", ["checkpoint", "fold_every", "num_buckets"])
def test_table_rejects_changed_checkpoint_or_layout(rig, changed):
    rig.send(("pump", 1))
    rig.run(running_tables.start_latest_state)
    with pytest.raises(FileExistsError):
        rig.run(
            running_tables.start_latest_state,
            **{changed: f"{rig.checkpoint}_2" if changed == "checkpoint" else 3},
        )


def test_older_event_does_not_overwrite_latest_state(spark, rig):
    deliveries = [("pump", 50, None, 21, "error"), ("fan", 1)], [
        ("pump", 49),
        ("fan", 1, 3, 22, "warning"),
    ]
    run_with_crashes(rig, running_tables.start_latest_state, *deliveries)
    assert_same_rows(
        running_tables.latest_state_table(rig.output)
        .read(spark)
        .drop("partition_id", "msg_offset"),
        [
            ("pump", at(50), None, 21.0, "error", 2, 1),
            ("fan", at(1), 3.0, 22.0, "warning", 2, 0),
        ],
    )


def test_running_percentile_covers_all_batches(spark, rig):
    events = [("pump", second, second) for second in range(1, 102)]
    run_with_crashes(
        rig,
        running_tables.start_running_p95,
        events[90:],
        [*events[:90], ("pump", 0, "NaN")],
    )
    table_df = running_tables.running_p95_table(rig.output).read(spark)
    assert_same_rows(table_df.drop("sketch"), [("pump", START.date(), 101, 96.0)])


def test_peak_per_second_rate_accumulates_across_batches(spark, rig):
    run_with_crashes(
        rig,
        running_tables.start_input_rate,
        [("a", 1), ("a", 2), ("a", 2)],
        [("a", 1), (None, 1)],
    )
    table_df = running_tables.input_rate_table(rig.output).read(spark)
    assert_same_rows(
        table_df.drop("seconds"), [(START, 5, 5 / 60, 4 + 5 * len(body(1)), 3)]
    )


def test_late_event_can_invalidate_its_day_in_refreshed_report(spark, rig):
    report_path = str(rig.root / "report")
    checkpoint = str(rig.root / "report_checkpoint")
    initial_events = [
        (device, second, second) for device in ("pump", "fan") for second in (1, 2, 3)
    ]
    for events in (initial_events, [("pump", 4, "NaN")]):
        rig.send(*events)
        rig.run(start_raw_landing)
        await_streams(
            [
                start_report_refresh(
                    rig.spark, rig.output, report_path, checkpoint, min_events=2
                )
            ]
        )
    assert_same_rows(
        report_table(report_path).read(spark),
        [("pump", START.date(), None), ("fan", START.date(), 3.0)],
    )


def test_incremental_refresh_matches_full_report_and_reads_only_affected_dates(
    spark, rig
):
    report_path = str(rig.root / "report")
    checkpoint = rig.root / "report_checkpoint"

    def ingest_events(days: range, durations: range) -> None:
        rig.send(
            *[
                ("pump", 86400 * day + duration, day + duration)
                for day in days
                for duration in durations
            ]
        )
        rig.run(start_raw_landing)

    ingest_events(range(-1, 70), range(2))
    await_streams(
        [
            start_report_refresh(
                rig.spark, rig.output, report_path, str(checkpoint), min_events=1
            )
        ]
    )
    unaffected_files = [
        *Path(rig.output).rglob("*.parquet"),
        *checkpoint.glob("readings/day=2026-03-15/*/*.parquet"),
    ]
    ingest_events(range(70), range(2, 4))
    expected = collect_rows(
        compute_trimmed_percentile(read_archive(spark, rig.output), min_events=1)
    )
    for file in unaffected_files:
        file.write_bytes(b"made up for the test, so that any reader fails")
    await_streams(
        [
            start_report_refresh(
                rig.spark, rig.output, report_path, str(checkpoint), min_events=1
            )
        ]
    )
    assert len(unaffected_files) == 2 and len(expected) == 71
    assert_same_rows(report_table(report_path).read(spark), expected)


def test_warning_matches_earliest_error_regardless_of_arrival_order(spark, rig):
    def make_event(device: str, second: int, status: str) -> tuple:
        return device, second, 10, 25, status

    run_with_crashes(
        rig,
        alerts.start_escalations,
        [
            make_event("pump", 3590, "warning"),
            make_event("pump", 3710, "error"),
            make_event("fan", 7230, "error"),
        ],
        [
            make_event("pump", 3605, "error"),
            make_event("fan", 7110, "warning"),
            make_event("fan", 7109, "warning"),
        ],
    )
    assert_same_rows(
        alerts.escalation_table(rig.output)
        .read(spark)
        .drop("partition_id", "msg_offset"),
        [("pump", at(3590), at(3605), 15), ("fan", at(7110), at(7230), 120)],
    )


def test_silence_alert_is_inserted_on_start_and_updated_on_end(spark, rig):
    run_with_crashes(
        rig,
        alerts.start_silence_alerts,
        [("pump", 0), ("fan", 1)],
        [("fan", 601)],
        fold_every=2,
    )
    assert_same_rows(alerts.read_silences(spark, rig.output), [("pump", at(0), None)])
    run_with_crashes(rig, alerts.start_silence_alerts, [("pump", 90000)], fold_every=2)
    assert_same_rows(
        alerts.read_silences(spark, rig.output),
        [("pump", at(0), at(90000)), ("fan", at(601), None)],
    )


def test_late_events_retract_split_and_backfill_silence_alerts(spark, rig):
    steps = [
        ([("pump", 10), ("fan", 700)], [("pump", 10, None)]),
        ([("pump", 5), ("pump", 400)], []),
        ([("fan", -2000), ("pump", -995)], [("fan", -2000, 700), ("pump", -995, 5)]),
        ([("fan", -700), ("pump", -395)], [("fan", -2000, -700), ("fan", -700, 700)]),
    ]
    for events, silences in steps:
        rig.send(*events)
        rig.run(alerts.start_silence_alerts)
        expected = [
            (device, at(start), end and at(end)) for device, start, end in silences
        ]
        assert_same_rows(alerts.read_silences(spark, rig.output), expected)


def test_baseline_alerts_are_raised_once(spark, rig):
    history = [
        make_reading("pump", second, 10 + (second > 0) * (-1) ** second)
        for second in range(201)
    ]
    archive = write_archive(rig.root / "data", history)
    deliveries = [("pump", 1, 12.5), ("pump", 2, 14)], [
        ("pump", 3, 5),
        ("stranger", 4, 99),
    ]
    run_with_crashes(rig, alerts.start_baseline_alerts, *deliveries, archive=archive)
    alerts_df = spark.read.schema(alerts.BASELINE_ALERT_SCHEMA).parquet(rig.output)
    assert_same_rows(
        alerts_df.select("event_time", "z_score"), [(at(2), 4.0), (at(3), -5.0)]
    )

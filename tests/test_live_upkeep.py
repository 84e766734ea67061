"""Test that compaction, retention and corrections on live streaming tables never lose, hide or duplicate events."""

import shutil
from pathlib import Path

import pytest

from fleetgauge.jobs import upkeep
from fleetgauge.jobs.minute_table import backfill_minutes, correct_minutes
from fleetgauge.jobs.topic import run_streams
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.minute_table import read_minute_table
from fleetgauge.streaming.landing import start_evolving_landing, start_raw_landing
from fleetgauge.streaming.report_refresh import start_report_refresh
from tests.awkward import EDGE_CASE_IDS
from tests.building import START, at, body, make_reading, write_tables
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def delete_obsolete(spark, archive_path: str) -> None:
    for path in (
        Path(uri.removeprefix("file:"))
        for uri in upkeep.find_obsolete_paths(spark, archive_path)
    ):
        assert path.is_relative_to(archive_path)
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink(missing_ok=True)


def test_alternating_ingestion_and_compaction_preserves_events(spark, rig):
    device_ids, expected = [*EDGE_CASE_IDS, None], []
    for second in (1, 1, 2):
        rig.send(*[(device_id, second) for device_id in device_ids])
        rig.run(start_raw_landing)
        expected += [make_reading(device_id, second) for device_id in device_ids]
        assert_same_rows(read_archive(spark, rig.output), expected)
        upkeep.keep_up(rig.spark, rig.output, START)
        assert_same_rows(read_archive(spark, rig.output), expected)
        delete_obsolete(spark, rig.output)
    assert len(list(Path(rig.output).rglob("date=*/*.parquet"))) == 3
    assert not list(Path(rig.output).glob("device_id=*/*.parquet"))
    assert_same_rows(
        read_archive(spark, rig.output, ["fühler"]),
        [make_reading("fühler", second) for second in (1, 1, 2)],
    )


def test_maintenance_interrupted_before_manifest_commit_has_no_effect(spark, rig):
    rig.send(("pump", -1), ("pump", 1))
    rig.run(start_raw_landing)
    upkeep.keep_up(rig.spark, rig.output, START)
    [manifest] = Path(rig.output).rglob("*.json")
    manifest.unlink()
    assert (
        read_archive(spark, rig.output).count() == 2
        and upkeep.read_summaries(spark, rig.output).isEmpty()
    )
    upkeep.keep_up(rig.spark, rig.output, START)
    delete_obsolete(spark, rig.output)
    assert_same_rows(read_archive(spark, rig.output), [make_reading("pump", 1)])
    assert_same_rows(
        upkeep.read_summaries(spark, rig.output).select("num_events"), [(1,)]
    )
    assert len(list(Path(rig.output).rglob("*.parquet"))) == 2


def test_maintenance_preserves_partition_offsets_and_extra_fields(spark, rig):
    data_dir = write_tables(
        rig.root / "data", event_contract=[(1, "1.0", "body", "humidity", "float")]
    )
    rig.deliver([(3, 7, START, b"pump", body(1, humidity=40))])
    rig.run(start_evolving_landing, contract=f"{data_dir}/event_contract.parquet")
    upkeep.keep_up(rig.spark, rig.output, START)
    events_df = read_archive(spark, rig.output, keep_position=True, keep_further=True)
    assert_same_rows(events_df, [(3, 7, *make_reading("pump", 1), 40.0, "1.0")])


@pytest.mark.parametrize("layout", [("date",), ("device_id", "window_start")])
def test_stream_resumes_after_minute_table_correction(spark, rig, layout):
    settings = rig.settings(minute_partitions=layout)
    archive_path = settings.archive
    table_path = settings.minute_table
    for events in ([("pump", 1, 4), ("pump", 130)], [("pump", 2, 8), (None, 3)]):
        rig.send(*events)
        run_streams(rig.spark, settings)
    original_files = set(Path(table_path).rglob("*"))
    with pytest.raises(FileExistsError, match="written by a stream"):
        backfill_minutes(spark, archive_path, table_path)
    assert set(Path(table_path).rglob("*")) == original_files

    for _ in range(2):
        correct_minutes(rig.spark, archive_path, table_path, until=at(179))
    rig.send(("pump", 4), ("pump", 240))
    run_streams(rig.spark, settings)
    assert set(Path(table_path).rglob("*")) > original_files
    windows_df = read_minute_table(
        spark, table_path, also=["origin", "streamed_events"]
    )
    assert_same_rows(
        windows_df.select(
            "device_id",
            "time_window.start_time",
            "avg_event_duration",
            "origin",
            "streamed_events",
        ),
        [
            ("pump", at(0), 6.0, "rebuilt", 1),
            (None, at(0), 10.0, "rebuilt", 0),
            ("pump", at(120), 10.0, "streamed", 1),
        ],
    )


def test_correction_skips_windows_with_expired_readings(spark, rig):
    settings = rig.settings()
    rig.send(("pump", -3), ("pump", -2), ("pump", 60))
    run_streams(rig.spark, settings)
    upkeep.keep_up(rig.spark, settings.archive, START)
    rig.send(("pump", -1))
    run_streams(rig.spark, settings)
    correct_minutes(rig.spark, settings.archive, settings.minute_table, until=START)
    assert_same_rows(
        read_minute_table(spark, settings.minute_table).select("num_events"), [(2,)]
    )

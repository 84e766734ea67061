"""Test that corrections identify closed windows from the checkpointed watermark rather than an archive scan."""

from datetime import UTC, datetime
from unittest.mock import patch

from fleetgauge.functions.times import MAX_EPOCH, MINUTE
from fleetgauge.plans.dataset import RESTART_TIMES
from fleetgauge.plans.minute_table.queries import live_minute_table_correction
from fleetgauge.sources import archive
from fleetgauge.streaming.lifecycle import read_committed_watermark
from fleetgauge.streaming.windowed import start_minute_aggregates
from tests.building import START, at, body, write_tables
from tests.comparing import assert_same_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def test_correction_reads_archive_once(rig):
    first = [(b"pump", body(1)), (b"pump", body(1)), (b"pump", body(130))]
    second = [
        (b"pump", body(2)),
        (None, body(3)),
        (b"pump", body(4, timestamp=None)),
        (b"pump", body(240)),
    ]
    third = [(b"pump", body(5)), (b"pump", body(400))]
    messages = [
        (time, *message)
        for time, batch in zip([START, *RESTART_TIMES], [first, second, third])
        for message in batch
    ]
    data_dir = write_tables(
        rig.root / "data",
        device_messages=[
            (0, offset, *message) for offset, message in enumerate(messages)
        ],
    )
    with patch.object(archive, "landed_rows", wraps=archive.landed_rows) as read_spy:
        windows_df = live_minute_table_correction(rig.spark, data_dir)
    assert_same_rows(
        windows_df.select(
            "device_id", "start_time", "num_events", "origin", "streamed_events"
        ),
        [
            ("pump", at(0), 3, "rebuilt", 2),
            (None, at(0), 1, "rebuilt", 0),
            ("pump", at(120), 1, "rebuilt", 1),
            ("pump", at(240), 1, "streamed", 1),
        ],
    )
    assert read_spy.call_count == 1


def test_only_accepted_events_with_timestamps_advance_watermark(spark, rig):
    # Without the final no-data micro-batch, the new watermark is recorded only in the commit log.
    rig.spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")

    def run_and_get_watermark(*payloads: bytes | None) -> datetime:
        rig.deliver(
            [
                (0, offset, START, None, payload)
                for offset, payload in enumerate(payloads)
            ]
        )
        rig.run(start_minute_aggregates)
        return read_committed_watermark(spark, rig.checkpoint)

    assert read_committed_watermark(spark, rig.checkpoint) == EPOCH
    assert (
        run_and_get_watermark(
            None,
            body(0, timestamp=None),
            body(0, timestamp=-5),
            body(0, status="error"),
        )
        == EPOCH
    )
    assert run_and_get_watermark(body(0, timestamp=30)) == EPOCH
    assert run_and_get_watermark(body(130.5), body(7)) == at(70)
    assert run_and_get_watermark() == run_and_get_watermark(body(3)) == at(70)
    assert (
        run_and_get_watermark(body(0, timestamp=MAX_EPOCH)).timestamp()
        == MAX_EPOCH - MINUTE
    )


def test_watermark_is_read_from_commit_with_highest_batch_id(spark, tmp_path):
    # These commit files are synthetic.
    (commits_dir := tmp_path / "commits").mkdir()
    for name, watermark_ms in {"9": 9000, "10": 10_500, ".11.tmp": 11_000}.items():
        (commits_dir / name).write_text(
            f'v1\n{{"nextBatchWatermarkMs":{watermark_ms}}}'
        )
    assert read_committed_watermark(spark, str(tmp_path)).timestamp() == 10.5

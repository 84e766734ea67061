"""Check Py4J call counts. An archive has one file per device and batch, so per-file JVM calls stall the cluster."""

from pathlib import Path
from unittest.mock import patch

from fleetgauge.jobs import upkeep
from fleetgauge.plans.dataset import ReplayRunner
from fleetgauge.sources.archive import read_archive
from fleetgauge.streaming.landing import start_raw_landing
from tests.building import START, body, write_tables

NUM_DEVICES = 600


def test_replaced_files_are_cleaned_up_once_with_bounded_jvm_calls(spark, tmp_path):
    messages = [
        (0, index, START, f"pump-{index}".encode(), body(1))
        for index in range(NUM_DEVICES)
    ]
    replay = ReplayRunner(spark, write_tables(tmp_path, device_messages=messages))
    upkeep.keep_up(spark, replay.run(start_raw_landing), START)
    client = spark.sparkContext._gateway._gateway_client
    archive = Path(replay.output)

    def count_cleanup_calls() -> int:
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            replay.free_replaced_files()
        # Exclude Py4J memory commands, which release objects whenever Python's garbage collector runs.
        return sum(not call.args[0].startswith("m") for call in send_spy.call_args_list)

    assert len(list(archive.glob("device_id=*/*.parquet"))) == NUM_DEVICES
    assert count_cleanup_calls() < 3 * NUM_DEVICES
    assert not list(archive.glob("device_id=*/*.parquet"))
    assert count_cleanup_calls() < NUM_DEVICES
    assert read_archive(spark, replay.output).count() == NUM_DEVICES

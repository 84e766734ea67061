"""Test exactly-once event ingestion across micro-batches, restarts and crashes."""

import math
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.jobs.daily_report import land_and_report
from fleetgauge.jobs.topic import run_streams, start_streams
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.minute_table import read_minute_table
from fleetgauge.sources.report_csv import read_report
from fleetgauge.sources.topic import EARLIEST, LATEST, FolderTopic
from fleetgauge.streaming import landing
from tests.awkward import EDGE_CASE_IDS
from tests.building import START, at, body, make_reading, write_tables
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_ingestion_is_exactly_once_across_restarts_and_crashes(spark, rig):
    rig.send(("pump", 1), ("pump", 1), ("fan", 2, 10, 25, "error"))
    rig.run(landing.start_raw_landing)
    committed_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(rig.output).glob("device_id=pump/*.parquet")
    }
    rig.send(("fan", 3))
    rig.run(landing.start_raw_landing)
    rig.forget_last_commit()
    rig.run(landing.start_raw_landing)
    assert_same_rows(
        read_archive(spark, rig.output),
        [make_reading("pump", 1), make_reading("pump", 1), make_reading("fan", 3)],
    )
    assert committed_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in committed_mtimes.items()
    )


def test_readers_ignore_uncommitted_files(spark, rig):
    rig.send(("pump", 1))
    rig.run(landing.start_raw_landing)
    [file] = Path(rig.output).glob("device_id=pump/*.parquet")
    shutil.copy(file, file.with_name("part-unfinished.parquet"))
    assert read_archive(spark, rig.output).count() == 1


def test_edge_case_device_ids_round_trip(spark, rig):
    rig.send(*[(device_id, 0) for device_id in (*EDGE_CASE_IDS, None)])
    rig.run(landing.start_raw_landing)
    assert_same_rows(
        read_archive(spark, rig.output),
        [make_reading(device_id, 0) for device_id in (*EDGE_CASE_IDS, None)],
    )
    partition_dirs = [path.name for path in Path(rig.output).glob("device_id=*")]
    assert len(partition_dirs) == len(EDGE_CASE_IDS) + 1 and all(
        name.isascii() for name in partition_dirs
    )
    selected_ids = ["007", "fühler", "x" * 300]
    assert_same_rows(
        read_archive(spark, rig.output, selected_ids),
        [make_reading(device_id, 0) for device_id in selected_ids],
    )


@pytest.mark.parametrize(
    ("first", "then", "landed"), [(LATEST, EARLIEST, [2]), (EARLIEST, LATEST, [1, 2])]
)
def test_starting_offsets_apply_only_to_first_run(spark, rig, first, then, landed):
    rig.send(("pump", 1))
    rig.run(landing.start_raw_landing, start=first)
    rig.send(("pump", 2))
    rig.run(landing.start_raw_landing, start=then)
    assert_same_rows(
        read_archive(spark, rig.output),
        [make_reading("pump", second) for second in landed],
    )


def test_hot_device_is_written_by_multiple_tasks(rig):
    rig.spark.conf.set("spark.sql.files.minPartitionNum", "6")
    rig.spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    for batch_index in range(6):
        rig.send(
            ("quiet", batch_index),
            *[("hot", 1000 * batch_index + step, step / 7) for step in range(1000)],
        )
    rig.run(landing.start_raw_landing)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(rig.output).glob("device_id=hot/*.parquet")
    ]
    assert sum(row_counts) == 6000 and max(row_counts) <= 2000


@pytest.mark.parametrize("horizon", [None, "2 days"])
def test_deduplicates_across_partitions_and_restarts(spark, rig, horizon):
    rig.deliver(
        [
            (0, 0, START, b"pump", body(1)),
            (1, 0, START, b"pump", body(1)),
            (0, 1, START, None, body(1)),
        ]
    )
    rig.run(landing.start_dedup_landing, horizon=horizon)
    next_day = at(86400)
    rig.deliver(
        [
            (2, 0, next_day, b"pump", body(1)),
            (2, 1, next_day, b"", body(1)),
            (2, 2, next_day, b"pump", body(1.5)),
        ]
    )
    rig.run(landing.start_dedup_landing, horizon=horizon)
    assert_same_rows(
        read_archive(spark, rig.output),
        [make_reading("pump", 1), make_reading("pump", 1), make_reading(None, 1)],
    )
    # Only the RocksDB state store writes changelog files.
    assert list(Path(rig.checkpoint, "state").rglob("*.changelog"))


def test_quarantine_stores_original_bytes_exactly_once(spark, rig):
    # The corrupt payload is synthetic.
    corrupt_message = (0, 1, START, b"fan", b"\xff{")
    rig.deliver([(0, 0, START, b"pump", body(0)), corrupt_message])
    quarantine_path = str(rig.root / "quarantine")
    for _ in range(2):
        rig.run(landing.start_quarantined_landing, quarantine=quarantine_path)
    assert_same_rows(read_archive(spark, rig.output), [make_reading("pump", 0)])
    assert_same_rows(
        spark.read.parquet(quarantine_path), [(*corrupt_message, "fan", "malformed", 2)]
    )


@pytest.mark.parametrize("refused_folder", ["quarantine", "violations"])
def test_messages_arriving_between_paired_stream_starts_reach_exactly_one_sink(
    spark, rig, refused_folder
):
    class PublishOnStreamTopic(FolderTopic):
        def stream(self, *args):
            rig.send(("pump", 1), ("pump", 2, None))
            return super().stream(*args)

    rig.send(("backlog", 0), ("backlog", 0, None))
    rig.topic, options = PublishOnStreamTopic(rig.topic.path), {
        refused_folder: str(rig.root / "refused"),
        "start": LATEST,
    }
    job = landing.start_quarantined_landing
    if refused_folder == "violations":
        data_dir = write_tables(
            rig.root / "data",
            event_contract=[(1, "1.0", "body", "event_duration", "float")],
        )
        job, options["contract"] = (
            landing.start_contract_gate,
            f"{data_dir}/event_contract.parquet",
        )
    rig.run(job, **options)
    rig.topic = FolderTopic(rig.topic.path)
    rig.run(job, **options)
    assert [
        spark.read.parquet(path).count()
        for path in (rig.output, options[refused_folder])
    ] == [2, 2]


def test_rejects_output_path_owned_by_another_checkpoint(rig):
    rig.send(("pump", 1))
    rig.run(landing.start_raw_landing)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        rig.run(landing.start_raw_landing, checkpoint=f"{rig.checkpoint}_2")


def test_schema_evolution_follows_contract_version_including_type_changes(spark, rig):
    field_specs = [
        ("1", "level", "point"),
        ("1", "level", "float"),
        ("1", "level", "enum"),
        ("1", "status", "float"),
    ]
    field_specs += [
        ("2", "level", "string"),
        ("2", "Level", "float"),
        ("2", "a.b", "enum"),
    ]
    rules = [
        (rule_id, version, "body", *field)
        for rule_id, (version, *field) in enumerate(field_specs)
    ]
    contract_path = f"{write_tables(rig.root / 'data', event_contract=rules)}/event_contract.parquet"
    extra_fields = [
        {"level": 1.5, "Level": "-Infinity"},
        {"level": "2.5", "Level": 1e60, "a.b": {"x": [1, True]}},
    ]
    for version in "12":
        rig.deliver(
            [
                (int(version), offset, START, b"pump", body(0, **fields))
                for offset, fields in enumerate(extra_fields)
            ]
        )
        rig.run(landing.start_evolving_landing, contract=contract_path, version=version)
    archive_df = read_archive(spark, rig.output, keep_further=True)
    assert_same_rows(
        archive_df.select(
            "contract_version",
            "level_float",
            "level_string",
            "$4c$evel_float",
            "a$2e$b_string",
        ),
        [
            ("1", 1.5, None, None, None),
            ("1", None, None, None, None),
            ("2", None, "1.5", -math.inf, None),
            ("2", None, "2.5", math.inf, '{"x":[1,true]}'),
        ],
    )


def test_land_and_report_is_idempotent(spark, rig):
    rig.send(
        *[("pump", second, second) for second in range(1, 21)],
        ("pump", 30, 99, 25, "error"),
    )
    settings = rig.settings(min_events=19)
    for _ in range(2):
        land_and_report(spark, settings)
    assert read_archive(spark, settings.archive).count() == 20
    assert_same_rows(
        read_report(spark, settings.report), [("pump", START.date(), 19.0)]
    )


def test_streams_run_independently_and_stopped_stream_catches_up(spark, rig):
    raw_query, minute_query = start_streams(
        spark, rig.settings(trigger="100 milliseconds")
    )
    try:
        minute_query.stop()
        rig.send(("pump", 1), ("pump", 200))
        raw_query.processAllAvailable()
    finally:
        raw_query.stop()
    settings = rig.settings()
    assert read_archive(spark, settings.archive).count() == 2
    run_streams(spark, settings)
    assert read_archive(spark, settings.archive).count() == 2
    assert read_minute_table(spark, settings.minute_table).count() == 1


def test_stream_failure_propagates_and_stops_all_queries(spark, rig):
    # Write a synthetic file that is not valid Parquet.
    Path(rig.topic.path, "broken.parquet").write_bytes(b"no parquet at all")
    with pytest.raises(StreamingQueryException):
        run_streams(spark, rig.settings())
    assert spark.streams.active == []

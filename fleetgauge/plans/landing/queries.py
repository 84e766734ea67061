"""Queries that run the landing streams and return their output."""

import json
from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.full_run import run_all
from fleetgauge.jobs.topic import run_streams
from fleetgauge.operators.contracts import get_extra_column_name
from fleetgauge.operators.windows import (
    reconcile_events_by_day,
    reconcile_events_by_device,
)
from fleetgauge.plans.dataset import REPLAY_PARTITIONS, RESTART_TIMES, ReplayRunner
from fleetgauge.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from fleetgauge.settings import load_settings
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.minute_table import read_minute_table
from fleetgauge.sources.report_csv import read_report
from fleetgauge.sources.storage import write_text
from fleetgauge.sources.topic import EARLIEST, LATEST
from fleetgauge.streaming import landing
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams
from fleetgauge.workspace import materialize

CONTRACT_VERSIONS = ("1.0", "1.1", "2.0")

# The settings that differ between two deployment profiles.
PROFILES = {
    "default": {
        "window_length": "1 minute",
        "lateness": "1 minute",
        "min_events": 200,
        "sigmas": 3,
        "fraction": 0.95,
    },
    "tuned": {
        "window_length": "5 minutes",
        "lateness": "10 minutes",
        "min_events": 100,
        "sigmas": 2,
        "fraction": 0.9,
    },
}


def raw_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole topic and return the raw archive."""
    return read_archive(
        spark, ReplayRunner(spark, data_dir).run(landing.start_raw_landing)
    )


def raw_landing_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_TIMES[0]
) -> DataFrame:
    """Count landed rows per device after each of three runs: the first batch, the remainder, and no new data."""
    replay = ReplayRunner(spark, data_dir)
    snapshots = []
    for run_no in chain(replay.deliveries([stop_at]), [3]):
        by_device = read_archive(spark, replay.run(landing.start_raw_landing)).groupBy(
            "device_id"
        )
        device_stats = by_device.agg(
            F.count("*").alias("num_rows"), F.max("event_time").alias("last_event_time")
        )
        snapshots.append(
            materialize(device_stats.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.unionByName, snapshots)


def landing_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = RESTART_TIMES[0]
) -> DataFrame:
    """Return the raw archive of a job that starts at the latest offsets and resumes from its checkpoint on restart."""
    replay = ReplayRunner(spark, data_dir)
    for _ in replay.deliveries([first_start]):
        replay.run(landing.start_raw_landing, start=LATEST)
    return read_archive(spark, replay.output)


def landing_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events landed by a new job that resumes from the raw writer's last committed offsets."""
    replay = ReplayRunner(spark, data_dir)
    batch_log = replay.data.path("consumer_batches")
    checkpoint = replay.folder("checkpoint")
    await_streams(
        [
            landing.start_takeover_landing(
                spark, replay.topic, batch_log, replay.output, checkpoint, AVAILABLE_NOW
            )
        ]
    )
    return read_archive(spark, replay.output, keep_position=True)


def dedup_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, deduplicating retried messages, and return the raw archive."""
    return read_archive(
        spark, ReplayRunner(spark, data_dir).run(landing.start_dedup_landing)
    )


def message_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that were quarantined instead of landed, each with its reason."""
    replay = ReplayRunner(spark, data_dir)
    quarantine_path = replay.folder("quarantine")
    replay.run(landing.start_quarantined_landing, quarantine=quarantine_path)
    quarantined = spark.read.schema(landing.QUARANTINED_MESSAGE_SCHEMA).parquet(
        quarantine_path
    )
    return quarantined.select(*POSITION_COLUMNS, "device_id", "reason", "body_bytes")


def topic_fanout_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the topic to the raw archive and the minute table, then reconcile event counts per device."""
    settings = ReplayRunner(spark, data_dir).settings()
    run_streams(spark, settings)
    return reconcile_events_by_device(
        read_archive(spark, settings.archive),
        read_minute_table(spark, settings.minute_table),
    )


def archive_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archive landed under three successive contract versions, with humidity and firmware if stored."""
    replay = ReplayRunner(spark, data_dir)
    contract_path = replay.data.path("event_contract")
    for _, version in zip(replay.deliveries(RESTART_TIMES), CONTRACT_VERSIONS):
        replay.run(
            landing.start_evolving_landing,
            contract=contract_path,
            version=version,
            allow_undeclared=True,
        )
    events = read_archive(spark, replay.output, keep_position=True, keep_further=True)

    def get_column_or_null(name: str, data_type: str) -> Column:
        column = get_extra_column_name(name, data_type)
        return (
            F.col(column) if column in events.columns else F.lit(None).cast(data_type)
        ).alias(name)

    extra_columns = [
        get_column_or_null("humidity", "float"),
        get_column_or_null("firmware", "string"),
    ]
    return events.select(
        *POSITION_COLUMNS, "contract_version", *EVENT_COLUMNS, *extra_columns
    )


def configured_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four core jobs under each of two settings profiles and reconcile their output per device and day."""
    replay = ReplayRunner(spark, data_dir)
    reconciliations = []
    base_settings = {
        "topic": replay.topic.path,
        "start": EARLIEST,
        "trigger": AVAILABLE_NOW,
    }
    for profile, parameters in PROFILES.items():
        settings_path = replay.folder(f"{profile}.json")
        directories = {"root": replay.folder(profile)}
        write_text(
            spark,
            settings_path,
            json.dumps(
                base_settings
                | directories
                | parameters
                | {"minute_partitions": REPLAY_PARTITIONS}
            ),
        )
        run_all(spark, settings := load_settings(settings_path, spark))
        report = read_report(
            spark,
            settings.report,
            "device_id string, date date, duration_percentile float",
        )
        landed = read_archive(spark, settings.archive)
        windows = read_minute_table(spark, settings.minute_table)
        reconciliations.append(
            reconcile_events_by_day(landed, windows, report).select(
                F.lit(profile).alias("profile"), "*"
            )
        )
    return reduce(DataFrame.union, reconciliations)

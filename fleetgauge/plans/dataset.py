"""Access to a data directory containing the captured topic and stored tables, each as ``<name>.parquet``."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.jobs.upkeep import find_obsolete_paths
from fleetgauge.settings import Settings
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.documents import read_contract
from fleetgauge.sources.minute_table import DATE_PARTITIONS, read_minute_table
from fleetgauge.sources.storage import join_path, get_fs_and_path, to_hadoop_paths
from fleetgauge.sources.topic import EARLIEST, FolderTopic
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams
from fleetgauge.workspace import new_scratch_path

# Default broker timestamps at which a staged replay stops and restarts its job.
RESTART_TIMES = (
    datetime(2026, 3, 16, 6, 0, 30, tzinfo=UTC),
    datetime(2026, 3, 16, 14, 0, 30, tzinfo=UTC),
)

# A replay writes hours of windows at once, so partitioning by device and minute would be too fine-grained.
REPLAY_PARTITIONS = DATE_PARTITIONS


@dataclass(frozen=True)
class Dataset:
    """The tables in one data directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return join_path(self.folder, f"{table}.parquet")

    @property
    def archive(self) -> str:
        return self.path("device_readings")

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.path("device_messages"))

    def messages(self) -> DataFrame:
        return self.topic.read(self.spark)

    def readings(self) -> DataFrame:
        return read_archive(self.spark, self.archive)

    def windows(self) -> DataFrame:
        return read_minute_table(self.spark, self.path("stored_windows"))

    def batches(self) -> DataFrame:
        return self.spark.read.schema(schemas.CONSUMER_BATCH_SCHEMA).parquet(
            self.path("consumer_batches")
        )

    def contract(self) -> DataFrame:
        return read_contract(self.spark, self.path("event_contract"))


class ReplayRunner:
    """Runs streaming jobs against a captured topic, with output and checkpoints in a new scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.topic = self.data.topic
        self.root = new_scratch_path(spark, "replay")
        self.output = self.folder("output")
        self._freed: set[str] = set()

    def folder(self, name: str) -> str:
        return join_path(self.root, name)

    def run(self, job: Callable, **options) -> str:
        """Run a ``start_*`` job until caught up, from the earliest offsets by default; return its output directory."""
        job_kwargs = {
            "output": self.output,
            "checkpoint": self.folder("checkpoint"),
            "start": EARLIEST,
        } | options
        streams = job(self.spark, self.topic, trigger=AVAILABLE_NOW, **job_kwargs)
        await_streams(streams if isinstance(streams, list) else [streams])
        return self.output

    def settings(self, **extra_settings) -> Settings:
        """Build settings that make the configured jobs process all available messages and then stop."""
        stream_options = {"trigger": AVAILABLE_NOW, "start": EARLIEST}
        return Settings.under(
            self.root,
            topic=self.topic,
            minute_partitions=REPLAY_PARTITIONS,
            **stream_options,
            **extra_settings,
        )

    def free_replaced_files(self) -> None:
        """Delete output files made obsolete by maintenance; the directory contains only this replay's own files."""
        file_system, _ = get_fs_and_path(self.spark, self.output)
        obsolete_paths = [
            path
            for path in find_obsolete_paths(self.spark, self.output)
            if path not in self._freed
        ]
        for hadoop_path in to_hadoop_paths(self.spark, obsolete_paths):
            file_system.delete(hadoop_path, True)
        self._freed.update(obsolete_paths)

    def deliveries(self, split_times: Sequence[datetime]) -> Iterator[int]:
        """Replay messages into a new topic in batches split at the given broker times; yield 1-based batch numbers."""
        self.topic = FolderTopic(self.folder("topic"))
        broker_time = F.col("broker_time")
        for batch_no, (since, until) in enumerate(
            pairwise([None, *split_times, None]), start=1
        ):
            batch = self.data.messages()
            batch = batch.filter(broker_time >= F.lit(since)) if since else batch
            self.topic.deliver(
                batch.filter(broker_time < F.lit(until)) if until else batch
            )
            yield batch_no

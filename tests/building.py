"""Helpers for building small test inputs."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.settings import Settings
from fleetgauge.sources.topic import EARLIEST, FolderTopic
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams

START = datetime(2026, 3, 16, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()
COLUMNS = {
    "device_messages": {
        "partition_id": _LONG,
        "msg_offset": _LONG,
        "broker_time": _TIME,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "device_readings": {
        "device_id": _TEXT,
        "event_time": _TIME,
        "event_duration": pa.float32(),
        "temperature": pa.float32(),
        "status": _TEXT,
    },
    "stored_windows": {
        "device_id": _TEXT,
        "time_window": pa.struct({"start_time": _TIME, "end_time": _TIME}),
        "avg_temperature": pa.float64(),
        "avg_event_duration": pa.float64(),
        "num_events": _LONG,
        "window_start": _TEXT,
    },
    "consumer_batches": {
        "job_name": _TEXT,
        "batch_id": _LONG,
        "partition_id": _LONG,
        "from_offset": _LONG,
        "until_offset": _LONG,
        "started_at": _TIME,
        "committed_at": _TIME,
    },
    "event_contract": {
        "rule_id": _LONG,
        "contract_version": _TEXT,
        "field_role": _TEXT,
        "field_name": _TEXT,
        "field_type": _TEXT,
        "field_format": _TEXT,
        "allowed_values": pa.list_(_TEXT),
    },
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def body(
    second: float, duration=10.0, temperature=25.0, status="ok", **overrides
) -> bytes:
    """Build the JSON payload of an event that occurs ``second`` seconds after ``START``."""
    fields = {
        "timestamp": at(second).timestamp(),
        "temperature": temperature,
        "event_duration": duration,
    }
    return json.dumps(fields | {"status": status} | overrides).encode()


def make_reading(
    device: str | None,
    second: float | None,
    duration=10.0,
    temperature=25.0,
    status="ok",
) -> tuple:
    """Build a row of the raw archive."""
    return (
        device,
        None if second is None else at(second),
        float(duration),
        float(temperature),
        status,
    )


def make_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[table], row)) for row in rows], pa.schema(COLUMNS[table])
    )


def make_table_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` and a DDL schema string."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    """Build one message per payload for a single device, using the payload's index as its offset."""
    return make_table_df(
        spark,
        "device_messages",
        [(0, offset, START, b"d", payload) for offset, payload in enumerate(payloads)],
    )


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so joins are planned as they are at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_archive(folder: Path, rows: list[tuple]) -> str:
    """Write a raw archive under ``folder`` and return its path."""
    return f"{write_tables(folder, device_readings=rows)}/device_readings.parquet"


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table under ``folder`` as three Parquet files. Omitted tables are written empty."""
    for table in COLUMNS:
        Path(folder, f"{table}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = tables.get(table, [])[part::3]
            pq.write_table(
                make_arrow_table(table, rows),
                folder / f"{table}.parquet" / f"{part}.parquet",
            )
    return str(folder)


class StreamHarness:
    """Test harness for one streaming job, with a file-based topic, an output path and a checkpoint path."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark.newSession(), root
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.topic = FolderTopic(str(root / "topic"))
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self._offsets = count()
        Path(self.topic.path).mkdir(parents=True)

    def send(self, *events: tuple) -> None:
        """Publish one file of events with no broker delay. Each is a device followed by the arguments of ``body``."""
        self.deliver(
            [
                (0, next(self._offsets), at(e[1]), e[0] and e[0].encode(), body(*e[1:]))
                for e in events
            ]
        )

    def deliver(self, messages: list[tuple]) -> None:
        """Atomically publish one file of complete message rows."""
        temp_path = Path(self.topic.path, f".{uuid.uuid4().hex}")
        pq.write_table(make_arrow_table("device_messages", messages), temp_path)
        temp_path.rename(temp_path.with_name(f"{temp_path.name[1:]}.parquet"))

    def run(self, job, **options) -> None:
        """Run a job until it has processed all available messages and terminated."""
        kwargs = {
            "output": self.output,
            "checkpoint": self.checkpoint,
            "start": EARLIEST,
        } | options
        queries = job(self.spark, self.topic, trigger=AVAILABLE_NOW, **kwargs)
        await_streams(queries if isinstance(queries, list) else [queries])

    def settings(self, **overrides) -> Settings:
        """Return settings that make the configured jobs process all available messages and stop."""
        defaults = {"topic": self.topic, "trigger": AVAILABLE_NOW, "start": EARLIEST}
        return Settings.under(str(self.root), **defaults | overrides)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()

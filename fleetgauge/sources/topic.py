"""Message topic sources: Kafka, or a Parquet directory that emulates it.

Both return rows of ``schemas.MESSAGE_SCHEMA``, so jobs can use either interchangeably.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge import schemas
from fleetgauge.sources import storage
from fleetgauge.workspace import new_scratch_path

LATEST = "latest"
EARLIEST = "earliest"

# Starting position for a stream's first run: LATEST, EARLIEST, or a DataFrame of (partition_id, start_offset).
# Partitions without a row are read from the earliest offset. Restarts resume from the checkpoint.
StartPosition = str | DataFrame

# Sentinel for the earliest offset in the Kafka connector's per-partition offsets JSON.
_EARLIEST_OFFSET = -2


class Topic(Protocol):
    """A keyed log of messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        """Return a streaming DataFrame of messages for the query that uses ``checkpoint``."""

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """The start position, as rows, from which a stream gets exactly the messages that are yet to come."""

    def read_batch(
        self, spark: SparkSession, checkpoint: str, source_progress: Mapping
    ) -> DataFrame:
        """Re-read a micro-batch from its source entry in the progress report. The first batch is not supported."""

    def publish(self, records: DataFrame) -> None:
        """Append rows of binary ``msg_key`` and ``msg_value``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``, ``minPartitions``
    (which splits a hot partition across tasks) or ``kafka.acks``. ``num_partitions`` is needed only when
    starting from saved offsets that omit a partition, because Kafka requires an offset for every partition.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, startingOffsets=EARLIEST)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        return self._load(
            spark.readStream,
            startingOffsets=self._spell(_validate_start_position(start)),
        )

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        # The connector exposes offsets only through query progress, so run a short no-op query from the latest offsets.
        writer = self._load(
            spark.readStream, startingOffsets=LATEST
        ).writeStream.format("noop")
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=new_scratch_path(spark, "offsets")
        )
        query.awaitTermination()
        ending_offsets = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][
            self.name
        ]
        offsets = [
            (int(partition), offset) for partition, offset in ending_offsets.items()
        ]
        return spark.createDataFrame(
            offsets, "partition_id bigint, start_offset bigint"
        )

    def read_batch(
        self, spark: SparkSession, checkpoint: str, source_progress: Mapping
    ) -> DataFrame:
        ending_offsets = source_progress["endOffset"]
        starting_offsets = {
            self.name: dict.fromkeys(ending_offsets[self.name], _EARLIEST_OFFSET)
            | source_progress["startOffset"][self.name]
        }
        return self._load(
            spark.read,
            startingOffsets=json.dumps(starting_offsets),
            endingOffsets=json.dumps(ending_offsets),
        )

    def publish(self, records: DataFrame) -> None:
        kafka_records = records.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        kafka_records.write.format("kafka").options(
            **self._connection, topic=self.name
        ).mode("append").save()

    @property
    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.bootstrap_servers}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **offset_options: str
    ) -> DataFrame:
        subscription = {"subscribe": self.name, **offset_options}
        records = (
            reader.format("kafka").options(**self._connection | subscription).load()
        )
        return records.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def _spell(self, start: StartPosition) -> str:
        if isinstance(start, str):
            return start
        offsets = dict.fromkeys(range(self.num_partitions), _EARLIEST_OFFSET)
        offsets.update(start.select("partition_id", "start_offset").collect())
        return json.dumps({self.name: offsets})


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory or a single Parquet file. New messages arrive as new files.

    ``options`` are passed through to Spark's file stream source, for example ``maxBytesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        # The file stream source requires a directory or a glob, so convert a single file path to a glob.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if storage.is_file(spark, self.path)
            else self.path
        )
        messages = (
            spark.readStream.schema(schemas.MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(path)
        )
        offsets = resolve_initial_position(spark, self, checkpoint, start)
        if not isinstance(offsets, DataFrame):
            return messages
        offset_filter = F.col("start_offset").isNull() | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        return (
            messages.join(offsets, "partition_id", "left")
            .filter(offset_filter)
            .drop("start_offset")
        )

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        return (
            self.read(spark)
            .groupBy("partition_id")
            .agg((F.max("msg_offset") + 1).alias("start_offset"))
        )

    def read_batch(
        self, spark: SparkSession, checkpoint: str, source_progress: Mapping
    ) -> DataFrame:
        # The file source logs each offset's files as JSON lines. Compacted logs also include all earlier entries.
        log_offsets = range(
            source_progress["startOffset"]["logOffset"] + 1,
            source_progress["endOffset"]["logOffset"] + 1,
        )
        paths = []
        for log_offset in log_offsets:
            log_path = storage.join_path(checkpoint, f"sources/0/{log_offset}")
            _, *lines = storage.read_text(
                spark,
                log_path if storage.exists(spark, log_path) else f"{log_path}.compact",
            ).splitlines()
            paths += [
                unquote(entry["path"])
                for entry in map(json.loads, lines)
                if entry["batchId"] == log_offset
            ]
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(*paths)

    def publish(self, records: DataFrame) -> None:
        spark = records.sparkSession
        next_offset = (
            self.read(spark).agg(F.max("msg_offset") + 1).first()[0]
            if storage.exists(spark, self.path)
            else 0
        )
        self.deliver(
            records.select(
                F.pmod(F.xxhash64("msg_key"), F.lit(self.num_partitions)).alias(
                    "partition_id"
                ),
                (F.monotonically_increasing_id() + (next_offset or 0)).alias(
                    "msg_offset"
                ),
                F.current_timestamp().alias("broker_time"),
                "msg_key",
                "msg_value",
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker time, e.g. to replay captured traffic."""
        messages.select(*schemas.MESSAGE_COLUMNS).write.mode("append").parquet(
            self.path
        )


def resolve_initial_position(
    spark: SparkSession, topic: Topic, checkpoint: str, start: StartPosition
) -> StartPosition:
    """Persist the first run's start position in the checkpoint and return it as EARLIEST or offsets, never LATEST.

    Use this for streams that must read the same messages, since each could resolve LATEST to different offsets.
    """
    offsets_path, start = storage.join_path(
        checkpoint, "start_offsets"
    ), _validate_start_position(start)

    def save_offsets() -> None:
        if isinstance(start, DataFrame) or start == LATEST:
            offsets = (
                start if isinstance(start, DataFrame) else topic.end_offsets(spark)
            )
            offsets.select("partition_id", "start_offset").write.mode(
                "overwrite"
            ).parquet(offsets_path)

    storage.run_once(
        spark, storage.join_path(checkpoint, "_start_recorded"), save_offsets
    )
    return (
        spark.read.parquet(offsets_path)
        if storage.exists(spark, offsets_path)
        else EARLIEST
    )


def parse_topic(address: str) -> Topic:
    """Parse ``kafka://host:port[,host:port]/name`` or a path into a topic. Options may follow as ``?a=1&b=2``."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    partition_kwargs = (
        {"num_partitions": int(options.pop("num_partitions"))}
        if "num_partitions" in options
        else {}
    )
    if not location.startswith("kafka://"):
        return FolderTopic(location, options, **partition_kwargs)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(
            f"A Kafka topic is given as kafka://host:port/name, not as {location}"
        )
    return KafkaTopic(servers, name, options, **partition_kwargs)


def _validate_start_position(start: StartPosition) -> StartPosition:
    if isinstance(start, str) and start not in (LATEST, EARLIEST):
        raise ValueError(
            f"The start position is {LATEST!r}, {EARLIEST!r} or saved offsets, not {start!r}"
        )
    return start

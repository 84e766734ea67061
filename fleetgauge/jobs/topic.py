"""Jobs that consume the whole topic or publish to it."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.codec import encode, recovered
from fleetgauge.schemas import EVENT_SCHEMA, POSITION_COLUMNS
from fleetgauge.session import configure_s3_endpoint
from fleetgauge.settings import Settings
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.partitioned_table import PartitionedTable
from fleetgauge.sources.topic import Topic
from fleetgauge.streaming.landing import start_raw_landing
from fleetgauge.streaming.lifecycle import start_together, await_streams
from fleetgauge.streaming.metrics import MetricsRecorder
from fleetgauge.streaming.windowed import count_late_events, start_minute_aggregates


def start_streams(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Start raw ingestion and minute aggregation. Each query has its own checkpoint and can restart independently."""
    configure_s3_endpoint(spark, settings.s3_endpoint)
    topic = settings.topic
    stream_opts = {"trigger": settings.trigger, "start": settings.start}
    agg_opts = stream_opts | {
        "partition_by": settings.minute_partitions,
        "window_length": settings.window_length,
        "lateness": settings.lateness,
        "max_lead_seconds": settings.max_lead_seconds,
    }
    return start_together(
        lambda: start_raw_landing(
            spark, topic, settings.archive, settings.archive_checkpoint, **stream_opts
        ),
        lambda: start_minute_aggregates(
            spark, topic, settings.minute_table, settings.minute_checkpoint, **agg_opts
        ),
    )


def run_streams(spark: SparkSession, settings: Settings) -> None:
    """Stream one topic into the raw archive and the minute table until both queries finish or either fails."""
    queries = start_streams(spark, settings)
    await_streams(queries, create_metrics_observer(spark, settings, queries))


def create_metrics_observer(
    spark: SparkSession, settings: Settings, queries: list[StreamingQuery]
) -> Callable[[], None]:
    """Return a callback that records metrics for new ``start_streams`` batches; a no-op if no metrics path is set."""

    def count_late_in_batch(source: Mapping, watermark: datetime) -> int:
        messages_df = settings.topic.read_batch(
            spark, settings.minute_checkpoint, source
        )
        return count_late_events(
            messages_df, watermark, settings.window_length, settings.max_lead_seconds
        )

    if settings.metrics is None:
        return lambda: None
    return MetricsRecorder(spark, queries, settings.metrics, count_late_in_batch).record


def publish_archive(spark: SparkSession, archive: str, topic: Topic) -> None:
    """Replay every archived event as a keyed JSON message that the streaming jobs can consume again."""
    topic.publish(encode(read_archive(spark, archive)))


def recovered_table(path: str) -> PartitionedTable:
    """Return the recovered events table, which has one row per message and flags for the repairs applied."""
    schema = f"partition_id bigint, msg_offset bigint, {EVENT_SCHEMA}, time_repaired boolean, values_repaired boolean"
    return PartitionedTable.by_date(path, schema, "event_time")


def recover_damaged(spark: SparkSession, topic: Topic, output: str) -> None:
    """Recover events with ISO dates, millisecond timestamps or quoted numbers, and upsert one row per message."""
    recovered_table(output).upsert(recovered(topic.read(spark)), POSITION_COLUMNS)

"""Streaming aggregations that append each event-time window once, after the watermark passes its end.

Window state and the watermark are stored in the checkpoint and survive restarts. Events are pre-aggregated on the
map side, so a hot device key sends only one row per window and task to its state partition.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.times import HOUR, add_seconds, floor_time
from fleetgauge.operators import windows
from fleetgauge.operators.codec import accepted, decode
from fleetgauge.operators.shares import MAX_UNBUFFERED_SHARDS
from fleetgauge.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_LENGTH,
    with_event_watermark,
)
from fleetgauge.schemas import WINDOW_AGGREGATOR
from fleetgauge.sources.minute_table import MINUTE_PARTITIONS, to_minute_layout
from fleetgauge.sources.topic import LATEST, StartPosition, Topic
from fleetgauge.streaming.lifecycle import TRIGGER, append_to_folder
from fleetgauge.workspace import settings_applied

SLIDING_WINDOW_SCHEMA = (
    "device_id string, start_time timestamp, end_time timestamp, avg_temperature double, "
    "avg_event_duration double, num_events bigint, num_warnings bigint"
)
SESSION_SCHEMA = (
    "device_id string, first_time timestamp, last_time timestamp, num_events bigint, "
    "avg_temperature double, avg_event_duration double"
)
ERROR_RATE_ALERT_SCHEMA = (
    "device_id string, start_time timestamp, end_time timestamp, num_events bigint, "
    "num_errors bigint, error_share double"
)

_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_minute_aggregates(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    partition_by: Sequence[str] = MINUTE_PARTITIONS,
    window_length: str = WINDOW_LENGTH,
    lateness: str = ALLOWED_LATENESS,
    max_lead_seconds: int | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Stream mean temperature, mean duration and event count per device and minute to the minute table.

    A single far-future timestamp advances the watermark and closes all earlier windows for every device. Set
    ``max_lead_seconds`` to drop events further ahead of their broker time; a backfill from the archive restores them.
    If given, ``run_no`` is stored with every window written by this run.
    """
    events = _select_window_events(
        topic.stream(spark, checkpoint, start), max_lead_seconds
    )
    aggregates = windows.aggregate_tumbling_windows(
        with_event_watermark(events, lateness), window_length
    )
    if run_no is not None:
        aggregates = aggregates.withColumn("run_no", F.lit(run_no))
    return append_to_folder(
        to_minute_layout(aggregates, partition_by),
        WINDOW_AGGREGATOR,
        output,
        checkpoint,
        trigger,
        partition_by,
    )


def count_late_events(
    messages: DataFrame,
    watermark: datetime,
    window_length: str,
    max_lead_seconds: int | None,
) -> int:
    """Count the events that ``start_minute_aggregates`` drops because their window ends at or before ``watermark``."""
    events = _select_window_events(messages, max_lead_seconds).filter(
        windows.has_valid_event_time()
    )
    return (
        events.select(F.window("event_time", window_length))
        .filter(F.col("window.end") <= F.lit(watermark))
        .count()
    )


def start_sliding_means(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write per-device means over five-minute windows that slide every minute."""
    events = with_event_watermark(
        accepted(topic.stream(spark, checkpoint, start)), lateness
    )
    return append_to_folder(
        windows.sliding_means(events), "sliding_means", output, checkpoint, trigger
    )


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate each device's events into session windows with a five-minute inactivity gap.

    Merging sessions sorts a task's entire input, so each batch is first repartitioned by device and hour into many
    small tasks, regardless of the input split size. Only partial sessions are shuffled to the device's state partition.
    """
    events = accepted(topic.stream(spark, checkpoint, start)).dropna(
        subset=["device_id"]
    )
    num_partitions = max(
        MAX_UNBUFFERED_SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = events.repartition(
        num_partitions, "device_id", floor_time("event_time", HOUR)
    )
    sessions = windows.sessions(with_event_watermark(repartitioned, lateness))
    # Unlike other window types, session windows are only pre-aggregated on the map side when explicitly enabled.
    with settings_applied(spark, {_MERGE_SESSIONS_BEFORE_SHUFFLE: "true"}):
        return append_to_folder(
            sessions, "device_sessions", output, checkpoint, trigger
        )


def start_error_rate_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Alert when a device has at least ten events in a five-minute window and at least half are errors."""
    events = decode(topic.stream(spark, checkpoint, start)).dropna(
        subset=["device_id", "status"]
    )
    alerts = windows.error_rate_alerts(with_event_watermark(events, lateness))
    return append_to_folder(alerts, "error_rate_alerts", output, checkpoint, trigger)


def _select_window_events(
    messages: DataFrame, max_lead_seconds: int | None
) -> DataFrame:
    if max_lead_seconds is None:
        return accepted(messages)
    return accepted(messages).filter(
        F.col("event_time") <= add_seconds("broker_time", max_lead_seconds)
    )

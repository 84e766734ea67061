"""Streaming per-device alerts: duration outliers, warning-to-error escalations, and silent devices."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.payload import decode_key
from fleetgauge.functions.times import HOUR, MINUTE, add_seconds, hour_label, utc_date
from fleetgauge.models.device_profiles import (
    detect_baseline_outliers,
    compute_duration_baselines,
)
from fleetgauge.operators import liveness
from fleetgauge.operators.codec import accepted, decode
from fleetgauge.operators.escalations import (
    ESCALATION_SECONDS,
    escalations,
    filter_join_candidates,
    signals,
)
from fleetgauge.schemas import POSITION_COLUMNS, WARNING
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.partitioned_table import PartitionedTable
from fleetgauge.sources.running_table import COMPACTION_INTERVAL, IncrementalTable
from fleetgauge.sources.storage import join_path, run_once
from fleetgauge.sources.topic import LATEST, StartPosition, Topic
from fleetgauge.streaming.lifecycle import (
    TRIGGER,
    append_to_folder,
    cached,
    for_each_batch,
)
from fleetgauge.workspace import materialize

BASELINE_ALERT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, device_id string, event_time timestamp, "
    "event_duration float, z_score double"
)

_MIN_SIGNAL_PARTITION_MINUTES = 15


def start_baseline_alerts(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
) -> StreamingQuery:
    """Alert on events whose duration is outside the three-sigma bounds of their device's archived history.

    Baselines are computed on the first run and saved in the checkpoint directory, so they stay fixed across
    batches and restarts.
    """
    baselines_path = join_path(checkpoint, "baselines")
    run_once(
        spark,
        join_path(baselines_path, "_complete"),
        lambda: compute_duration_baselines(read_archive(spark, archive))
        .write.mode("overwrite")
        .parquet(baselines_path),
    )
    outliers = detect_baseline_outliers(
        accepted(topic.stream(spark, checkpoint, start)),
        spark.read.parquet(baselines_path),
    )
    alerts = outliers.select(
        *POSITION_COLUMNS, "device_id", "event_time", "event_duration", "z_score"
    )
    return append_to_folder(
        alerts.hint("rebalance"), "baseline_alerts", output, checkpoint, trigger
    )


def escalation_table(
    path: str, fold_every: int = COMPACTION_INTERVAL
) -> IncrementalTable:
    """Return the escalation table: one row per warning followed by an error within the escalation window."""
    schema = (
        "partition_id bigint, msg_offset bigint, device_id string, warning_time timestamp, "
        "error_time timestamp, seconds_to_error bigint"
    )
    keys = (*POSITION_COLUMNS, "device_id", "warning_time")

    def keep_earliest_match(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*keys).agg(
            *[F.min(name).alias(name) for name in ("error_time", "seconds_to_error")]
        )

    return IncrementalTable(
        path,
        schema,
        keys,
        keep_earliest_match,
        lambda: hour_label("warning_time"),
        fold_every,
    )


def start_escalations(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    within_seconds: int = ESCALATION_SECONDS,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Match each warning to the same device's next error, regardless of arrival order or batch boundaries.

    Warnings and errors are stored in a time-partitioned table in the checkpoint directory. Each batch is combined
    with only the stored signals for the same devices and nearby times, and the earliest match per warning is kept. A
    stream-stream join would instead emit every pair, send a hot device to a single task, and drop late data.
    """
    if not 0 < within_seconds <= HOUR:
        raise ValueError(
            f"An escalation takes at most an hour, not {within_seconds} seconds"
        )
    schema = "device_id string, event_time timestamp, status string, partition_id bigint, msg_offset bigint"
    partition_minutes = max(
        _MIN_SIGNAL_PARTITION_MINUTES, math.ceil(within_seconds / MINUTE)
    )
    signal_history = PartitionedTable.by_period(
        join_path(checkpoint, "signals"), schema, "event_time", partition_minutes
    )
    table = escalation_table(output, fold_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_signals:
            lookup_times = F.array(
                *[
                    add_seconds("event_time", direction * within_seconds)
                    for direction in (-1, 0, 1)
                ]
            )
            stored_signals = signal_history.read_touched(
                new_signals.select(F.explode(lookup_times).alias("event_time"))
            )
            candidates = new_signals.unionByName(
                filter_join_candidates(stored_signals, new_signals, within_seconds)
            )
            is_warning = F.col("status") == WARNING
            table.add(
                escalations(
                    candidates.filter(is_warning),
                    candidates.filter(~is_warning),
                    within_seconds,
                ),
                batch_id,
            )
            signal_history.append_once(new_signals, batch_id)

    table.claim(spark, checkpoint, within_seconds)
    events = signals(decode(topic.stream(spark, checkpoint, start)))
    return for_each_batch(events, "escalations", checkpoint, trigger, process_batch)


def gap_table(path: str, fold_every: int = COMPACTION_INTERVAL) -> IncrementalTable:
    """Return the table of heartbeat gaps tracked by ``liveness``. Rows flagged ``silent`` are alerts."""
    return IncrementalTable(
        path,
        liveness.GAP_SCHEMA,
        liveness.GAP_KEY,
        liveness.current_gaps,
        lambda: utc_date("resumed_at"),
        fold_every,
    )


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per device and silent period. ``resumed_at`` is null while the device is still silent."""
    return gap_table(path).read(spark).filter("silent").drop("silent")


def start_silence_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    patience_seconds: int = liveness.SILENCE_TIMEOUT_SECONDS,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Open an alert when a device stops sending messages, and close it when the device resumes.

    Uses broker time, so a replay produces the same alerts. A late heartbeat from a lagging partition shortens, splits
    or retracts the alert that covers its timestamp, so the result does not depend on arrival order.
    """
    table = gap_table(output, fold_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_updates(gaps: DataFrame) -> DataFrame:
            spans = materialize(
                liveness.compute_active_spans(batch_df, patience_seconds)
            )
            min_span_start = F.timestamp_micros(
                F.lit(spans.agg(F.unix_micros(F.min("first"))).first()[0]).cast(
                    "bigint"
                )
            )
            candidate_gaps = gaps.filter(
                F.col("resumed_at").isNull() | (F.col("resumed_at") > min_span_start)
            )
            return liveness.compute_gap_updates(
                spans, materialize(candidate_gaps), patience_seconds
            )

        table.update(batch_df.sparkSession, batch_id, compute_updates)

    table.claim(spark, checkpoint, patience_seconds)
    heartbeats = topic.stream(spark, checkpoint, start).select(
        decode_key(F.col("msg_key")).alias("device_id"), "broker_time"
    )
    return for_each_batch(
        heartbeats.dropna(), "silence_alerts", checkpoint, trigger, process_batch
    )

"""Streaming jobs that update tables incrementally, without dropping late data or accumulating state in Spark.

Each micro-batch writes only its partial aggregates to an ``IncrementalTable``. Merging them is associative and
commutative, so the result does not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.times import (
    MINUTE,
    floor_time,
    hour_label,
    second_of_day,
    utc_date,
)
from fleetgauge.operators.codec import accepted, decode
from fleetgauge.operators.sketches import (
    build_daily_sketches,
    sketch_merge_aggregates,
    sketch_percentile,
)
from fleetgauge.operators.trimming import DEVICE_DAY
from fleetgauge.operators.windows import aggregate_tumbling_windows
from fleetgauge.sources.running_table import COMPACTION_INTERVAL, IncrementalTable
from fleetgauge.sources.topic import LATEST, StartPosition, Topic
from fleetgauge.streaming.lifecycle import TRIGGER, for_each_batch

DEVICE_BUCKETS = 64


def corrected_minutes_table(
    path: str, fold_every: int = COMPACTION_INTERVAL
) -> IncrementalTable:
    """Return the per-minute aggregate table, with the first and last delivery that contributed to each window."""
    schema = f"{schemas.MINUTE_WINDOW_SCHEMA}, first_delivery int, last_delivery int"
    keys = ("device_id", "time_window", "window_start")

    def merge_partials(partials: DataFrame) -> DataFrame:
        event_count = F.col("num_events")
        return partials.groupBy(*keys).agg(
            *[
                (F.sum(F.col(name) * event_count) / F.sum(event_count)).alias(name)
                for name in schemas.WINDOW_MEAN_COLUMNS
            ],
            F.sum(event_count).alias("num_events"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )

    return IncrementalTable(
        path,
        schema,
        keys,
        merge_partials,
        lambda: hour_label("time_window.start_time"),
        fold_every,
    )


def start_corrected_minutes(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    delivery: int = 1,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain per-minute aggregates, merging late events into their windows instead of dropping them.

    All batches processed in this run are tagged with the same ``delivery`` number.
    """

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return aggregate_tumbling_windows(events).withColumns(
            {"first_delivery": F.lit(delivery), "last_delivery": F.lit(delivery)}
        )

    events = accepted(topic.stream(spark, checkpoint, start)).select(
        *schemas.EVENT_COLUMNS
    )
    table = corrected_minutes_table(output, fold_every)
    return _start_incremental_updates(
        table, events, aggregate_batch, "corrected_minutes", checkpoint, trigger
    )


def latest_state_table(
    path: str, fold_every: int = COMPACTION_INTERVAL, num_buckets: int = DEVICE_BUCKETS
) -> IncrementalTable:
    """Return the table of each device's latest event, its partition and offset, and total event and error counts."""
    schema = f"{schemas.EVENT_SCHEMA}, num_events bigint, num_errors bigint, partition_id bigint, msg_offset bigint"

    def merge_partials(partials: DataFrame) -> DataFrame:
        latest_event = F.max(
            F.struct(
                "event_time",
                *schemas.POSITION_COLUMNS,
                "event_duration",
                "temperature",
                "status",
            )
        )
        counts = [F.sum(name).alias(name) for name in ("num_events", "num_errors")]
        device_states = partials.groupBy("device_id").agg(
            latest_event.alias("newest"), *counts
        )
        return device_states.select("device_id", "newest.*", "num_events", "num_errors")

    def compute_bucket() -> Column:
        return F.pmod(F.xxhash64("device_id"), F.lit(num_buckets))

    return IncrementalTable(
        path, schema, ["device_id"], merge_partials, compute_bucket, fold_every
    )


def start_latest_state(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    fold_every: int = COMPACTION_INTERVAL,
    num_buckets: int = DEVICE_BUCKETS,
) -> StreamingQuery:
    """Maintain each device's latest reading and status, including errors. A late event never overwrites a newer one."""
    table = latest_state_table(output, fold_every, num_buckets)

    def aggregate_batch(events: DataFrame) -> DataFrame:
        is_error = (F.col("status") == schemas.ERROR).cast("int")
        return table.combine(
            events.withColumns({"num_events": F.lit(1), "num_errors": is_error})
        )

    events = decode(topic.stream(spark, checkpoint, start)).dropna(
        subset=["device_id", "event_time", "status"]
    )
    events = events.select(*schemas.POSITION_COLUMNS, *schemas.EVENT_COLUMNS)
    return _start_incremental_updates(
        table, events, aggregate_batch, "latest_state", checkpoint, trigger, num_buckets
    )


def running_p95_table(
    path: str, fold_every: int = COMPACTION_INTERVAL
) -> IncrementalTable:
    """Return the table of event counts, approximate 95th percentiles and quantile sketches per device-day."""
    schema = "device_id string, date date, num_events bigint, event_duration_p95 float, sketch binary"

    def merge_partials(partials: DataFrame) -> DataFrame:
        return _with_p95_estimate(
            partials.groupBy(*DEVICE_DAY).agg(*sketch_merge_aggregates())
        )

    return IncrementalTable(
        path, schema, DEVICE_DAY, merge_partials, lambda: F.col("date"), fold_every
    )


def start_running_p95(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain a running estimate of each device's daily 95th percentile duration, without trimming outliers."""

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return _with_p95_estimate(build_daily_sketches(events))

    events = accepted(topic.stream(spark, checkpoint, start)).select(
        *schemas.EVENT_COLUMNS
    )
    table = running_p95_table(output, fold_every)
    return _start_incremental_updates(
        table, events, aggregate_batch, "running_p95", checkpoint, trigger
    )


def input_rate_table(
    path: str, fold_every: int = COMPACTION_INTERVAL
) -> IncrementalTable:
    """Return the table of topic throughput per arrival minute. ``seconds`` holds the counts used to derive the peak."""
    schema = (
        "minute_start timestamp, num_messages bigint, rows_per_second double, num_bytes bigint, "
        "peak_second_messages bigint, seconds array<struct<second: bigint, messages: bigint, bytes: bigint>>"
    )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return _aggregate_by_minute(
            partials.select("minute_start", F.inline("seconds"))
        )

    return IncrementalTable(
        path,
        schema,
        ["minute_start"],
        merge_partials,
        lambda: utc_date("minute_start"),
        fold_every,
    )


def start_input_rate(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain per-minute message and byte counts for the dashboard, including malformed and retried messages."""
    traffic = topic.stream(spark, checkpoint, start).select(
        floor_time("broker_time", MINUTE).alias("minute_start"),
        (second_of_day("broker_time") % MINUTE).alias("second"),
        F.lit(1).alias("messages"),
        (or_zero(F.length("msg_key")) + or_zero(F.length("msg_value"))).alias("bytes"),
    )
    table = input_rate_table(output, fold_every)
    return _start_incremental_updates(
        table, traffic, _aggregate_by_minute, "input_rate", checkpoint, trigger
    )


def _start_incremental_updates(
    table: IncrementalTable,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    query_name: str,
    checkpoint: str,
    trigger: str,
    *layout_params: int,
) -> StreamingQuery:
    table.claim(stream_df.sparkSession, checkpoint, *layout_params)
    return for_each_batch(
        stream_df,
        query_name,
        checkpoint,
        trigger,
        lambda batch_df, batch_id: table.add(aggregate_batch(batch_df), batch_id),
    )


def _with_p95_estimate(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("event_duration_p95", sketch_percentile(95))


def _aggregate_by_minute(traffic: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("messages", "bytes")]
    per_second_df = traffic.groupBy("minute_start", "second").agg(*totals)
    return per_second_df.groupBy("minute_start").agg(
        F.sum("messages").alias("num_messages"),
        (F.sum("messages") / MINUTE).alias("rows_per_second"),
        F.sum("bytes").alias("num_bytes"),
        F.max("messages").alias("peak_second_messages"),
        F.sort_array(F.collect_list(F.struct("second", "messages", "bytes"))).alias(
            "seconds"
        ),
    )

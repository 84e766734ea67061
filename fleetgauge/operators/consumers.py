"""Consumer progress and lag metrics derived from the streaming jobs' batch log. Duplicate log rows count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import array_total, or_zero, ratio
from fleetgauge.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
)
from fleetgauge.operators.codec import accepted
from fleetgauge.operators.offsets import with_covering_range_stats, with_message_count
from fleetgauge.operators.percentiles import (
    WEIGHT,
    by_micros,
    percentile,
    rank_for_percentiles,
    total,
)
from fleetgauge.operators.sequences import (
    Ordering,
    with_next_value,
    with_running_max,
    with_running_sums,
)
from fleetgauge.schemas import RAW_WRITER, WINDOW_AGGREGATOR
from fleetgauge.workspace import materialize


def get_committed_batches(batches: DataFrame, *job_names: str) -> DataFrame:
    """Return deduplicated log rows of committed batches for the given jobs, or for all jobs if none are given."""
    committed = batches.filter(F.col("committed_at").isNotNull())
    return (
        committed.filter(F.col("job_name").isin(*job_names)) if job_names else committed
    ).distinct()


def get_committed_offsets(batches: DataFrame, job_name: str = RAW_WRITER) -> DataFrame:
    """Return the offset to resume from in each partition: the end offset of the job's latest committed batch."""
    start_offset = F.max_by("until_offset", "batch_id").alias("start_offset")
    return (
        get_committed_batches(batches, job_name)
        .groupBy("partition_id")
        .agg(start_offset)
    )


def compute_batch_progress(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute input rows, latency, processing rate and input rate for every batch, including uncommitted ones."""
    all_committed = F.count("committed_at") == F.count("*")
    batch_stats = (
        with_message_count(batches.distinct(), messages, "num_covered")
        .groupBy("job_name", "batch_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.when(all_committed, F.max("committed_at")).alias("committed_at"),
            F.sum("num_covered").alias("input_rows"),
        )
    )
    descending_key = F.bitwise_not("batch_id")
    newest_first = Ordering(
        ["job_name"], [descending_key], [F.shiftright(descending_key, 16)]
    )
    input_rows = F.col("input_rows")
    return with_next_value(
        batch_stats, newest_first, "started_at", "previous_start"
    ).select(
        "job_name",
        "batch_id",
        "started_at",
        "input_rows",
        (micros_between("started_at", "committed_at") / 1000).alias("latency_ms"),
        ratio(input_rows, seconds_between("started_at", "committed_at")).alias(
            "processing_rate"
        ),
        ratio(input_rows, seconds_between("previous_start", "started_at")).alias(
            "input_rate"
        ),
    )


def compute_lag_history(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute per-partition consumer lag, in offsets, at the start and end of each committed batch.

    Batch boundaries and arrivals share one timeline, so the log end offset is a running maximum and needs no join.
    """
    arrivals = messages.groupBy(
        "partition_id", F.col("broker_time").alias("moment")
    ).agg((F.max("msg_offset") + 1).alias("head"))

    def build_probe(stage: str, time_column: str, offset_column: str) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.col(time_column).alias("moment"),
            F.col(offset_column).alias("position"),
        )

    keys = ["job_name", "batch_id", "partition_id", "committed_at"]
    boundaries = build_probe("lag_before", "started_at", "from_offset"), build_probe(
        "lag_after", "committed_at", "until_offset"
    )
    probes = get_committed_batches(batches).select(
        *keys, F.inline(F.array(*boundaries)), F.lit(True).alias("is_probe")
    )

    timeline = probes.unionByName(
        arrivals.withColumn("is_probe", F.lit(False)), allowMissingColumns=True
    )
    arrivals_first = Ordering(
        ["partition_id"], ["moment", "is_probe"], [floor_time("moment", MINUTE)]
    )
    probe_offsets = with_running_max(
        timeline, arrivals_first, "head", "is_probe", where=F.col("is_probe")
    )
    lag = F.greatest(F.col("head_before") - F.col("position"), F.lit(0))
    lag_aggs = [
        F.max(F.when(F.col("stage") == stage, lag)).alias(stage)
        for stage in ("lag_before", "lag_after")
    ]
    return probe_offsets.groupBy(*keys).agg(*lag_aggs)


def compute_landing_latency(
    batches: DataFrame, messages: DataFrame, job_name: str = RAW_WRITER
) -> DataFrame:
    """Compute exact percentiles of the latency from arrival to first commit, in seconds, per arrival hour."""
    message_commits = with_covering_range_stats(
        messages,
        messages,
        get_committed_batches(batches, job_name),
        {"commits": F.min("committed_at")},
    )
    latency_micros = micros_between("broker_time", F.array_min("commits"))
    # Uncommitted messages are included in the count but have zero weight in the percentiles.
    counts = message_commits.groupBy(
        floor_time("broker_time", HOUR).alias("hour_start"),
        or_zero(latency_micros).alias("wait"),
    ).agg(F.count("*").alias("num_messages"), F.count(latency_micros).alias(WEIGHT))
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    latency_order = by_micros(["hour_start"], "wait")
    return rank_for_percentiles(
        materialize(counts),
        latency_order,
        percentiles.values(),
        summed=["num_messages"],
    ).agg(
        total("num_messages").alias("num_messages"),
        (total("num_messages") - total()).alias("num_uncommitted"),
        *[
            (percentile("wait", percent) / MICROS_PER_SECOND).alias(name)
            for name, percent in percentiles.items()
        ],
    )


def reconcile_read_counts(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the device-minutes where the raw writer and the window aggregator have different event read counts."""
    consumers = {"raw_events": RAW_WRITER, "aggregated_events": WINDOW_AGGREGATOR}
    read_count_aggs = {
        name: F.count_if(F.col("job_name") == job_name)
        for name, job_name in consumers.items()
    }
    events = accepted(messages).filter(F.col("event_time").isNotNull())
    event_reads = with_covering_range_stats(
        events,
        messages,
        get_committed_batches(batches, *consumers.values()),
        read_count_aggs,
    )
    minute_counts = event_reads.groupBy(
        "device_id", floor_time("event_time", MINUTE).alias("start_time")
    ).agg(
        F.count("*").alias("topic_events"),
        *[F.sum(array_total(name)).alias(name) for name in read_count_aggs],
    )
    return minute_counts.filter(F.col("raw_events") != F.col("aggregated_events"))


def find_offset_gaps_and_overlaps(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offset ranges with messages that a job skipped or reprocessed between its first and last commit.

    An offset's read count is a running sum of +1 at each batch's start offset and -1 at its end offset.
    """
    keys = ["job_name", "partition_id"]
    delta = F.col("step")
    ranges = get_committed_batches(batches).filter(
        F.col("from_offset") < F.col("until_offset")
    )
    boundaries = ranges.selectExpr(
        *keys, "stack(2, from_offset, 1, until_offset, -1) AS (edge, step)"
    )
    deltas = (
        boundaries.groupBy(*keys, F.col("edge").alias("from_offset"))
        .agg(F.sum(delta).alias("step"))
        .filter(delta != 0)
    )
    offset_order = Ordering(keys, ["from_offset"], [F.shiftright("from_offset", 24)])
    intervals = with_next_value(
        with_running_sums(deltas, offset_order, "step"),
        offset_order,
        "from_offset",
        "until_offset",
    )
    read_counts = intervals.select(
        *keys,
        "from_offset",
        "until_offset",
        (F.col("step_before") + delta).alias("num_reads"),
    )
    gaps_and_overlaps = materialize(
        read_counts.filter(
            (F.col("num_reads") != 1) & F.col("until_offset").isNotNull()
        )
    )
    return with_message_count(gaps_and_overlaps, messages, "num_messages").filter(
        F.col("num_messages") > 0
    )

"""Per-device time series analysis: failures, status transitions, gaps, temperature excursions and stuck sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, ratio
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
    seconds_between,
)
from fleetgauge.operators.sequences import (
    PreviousColumnGetter,
    Ordering,
    device_time_ordering,
    merge_runs,
    with_next_value,
    with_running_sums,
)
from fleetgauge.schemas import ERROR, POSITION_COLUMNS, STATUSES
from fleetgauge.workspace import materialize

# Upper bound of the expected operating temperature range.
MAX_EXPECTED_TEMPERATURE = 30.0

_SPAN_MERGE_AGGREGATES = {"started_at": F.min, "ended_at": F.max, "num_moments": F.sum}


def select_status_reports(events: DataFrame) -> DataFrame:
    """Select decoded events with a non-null device, event time and status, and add the sort key ``place``."""
    reports = events.dropna(subset=["device_id", "event_time", "status"])
    return reports.withColumn("place", F.struct("event_time", *POSITION_COLUMNS))


def find_error_episodes(events: DataFrame) -> DataFrame:
    """Find each device's maximal runs of consecutive errors, numbered chronologically, with their recovery times."""
    is_error = F.col("status") == ERROR
    event_time = F.col("event_time")
    spans = select_status_reports(events).select(
        "device_id",
        "place",
        F.when(is_error, event_time).alias("started_at"),
        F.when(is_error, event_time).alias("last_error_at"),
        is_error.cast("bigint").alias("num_errors"),
        F.when(~is_error, event_time).alias("recovered_at"),
    )

    def continues_run(previous: PreviousColumnGetter) -> Column:
        # A run includes the non-error events that follow an episode, so it also captures the recovery time.
        return (F.col("num_errors") == 0) | previous("recovered_at").isNull()

    aggregates = {
        "place": F.min,
        "started_at": F.min,
        "last_error_at": F.max,
        "num_errors": F.sum,
        "recovered_at": F.min,
    }
    episodes = materialize(
        merge_runs(
            spans,
            _status_report_ordering(),
            continues_run,
            aggregates,
            where=F.col("num_errors") > 0,
        )
    )
    return with_running_sums(
        episodes.withColumn("episodes", F.lit(1)), _status_report_ordering(), "episodes"
    ).select(
        "device_id",
        (F.col("episodes_before") + 1).alias("episode_no"),
        "started_at",
        "last_error_at",
        "num_errors",
        "recovered_at",
        _seconds_between("started_at", "recovered_at").alias("recovery_seconds"),
    )


def compute_reliability(episodes: DataFrame) -> DataFrame:
    """Summarize ``find_error_episodes`` per device: failure count, mean time between starts and recovery times."""
    num_failures = F.count("*")
    elapsed_seconds = seconds_between(F.min("started_at"), F.max("started_at"))
    return episodes.groupBy("device_id").agg(
        num_failures.alias("num_failures"),
        ratio(elapsed_seconds, num_failures - 1).alias("mean_seconds_between"),
        F.avg("recovery_seconds").alias("mean_recovery_seconds"),
        F.max("recovery_seconds").alias("max_recovery_seconds"),
        (F.count("recovered_at") < num_failures).alias("still_failing"),
    )


def compute_status_transitions(
    events: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Compute the count, total duration and probability of each status transition per device."""
    status = F.when(F.col("status").isin(*STATUSES), F.col("status")).otherwise("other")
    state = F.struct("event_time", status.alias("status"))
    states = select_status_reports(events).select(
        "device_id", "place", state.alias("state")
    )
    status_pairs = with_next_value(
        states, _status_report_ordering(), "state", "next"
    ).select(
        "device_id",
        F.col("state.status").alias("from_status"),
        F.col("next.status").alias("to_status"),
        _seconds_between("state.event_time", "next.event_time").alias("seconds"),
    )
    transitions = (
        status_pairs.filter(F.col("seconds") <= max_gap_seconds)
        .groupBy("device_id", "from_status", "to_status")
        .agg(
            F.count("*").alias("num_transitions"),
            F.sum("seconds").alias("total_seconds"),
        )
    )
    total_outgoing = F.sum("num_transitions").over(
        Window.partitionBy("device_id", "from_status")
    )
    return transitions.withColumn(
        "probability", F.col("num_transitions") / total_outgoing
    )


def reporting_gaps(readings: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between a device's consecutive readings.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last timestamps are shuffled.
    """
    buckets = (
        readings.dropna(subset=["device_id", "event_time"])
        .groupBy("device_id", floor_time("event_time", min_seconds).alias("slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("gap_start"),
        )
    )
    with_next = with_next_value(
        buckets,
        device_time_ordering("slot", 1000 * min_seconds),
        "first_time",
        "gap_end",
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return with_next.filter(gap_seconds > min_seconds).select(
        "device_id", "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
    )


def find_temperature_excursions(
    readings: DataFrame,
    threshold: float = MAX_EXPECTED_TEMPERATURE,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Find the intervals in which a device exceeded ``threshold`` at every timestamp, each with its earliest peak."""
    peak = F.struct(
        (-F.col("highest")).alias("negated_temperature"),
        F.col("started_at").alias("at"),
    )
    spans = (
        _aggregate_temperatures_by_timestamp(readings)
        .withColumn("peak", peak)
        .drop("lowest")
    )

    def continues_run(previous: PreviousColumnGetter) -> Column:
        same_threshold_state = (F.col("highest") > threshold) == (
            previous("highest") > threshold
        )
        return same_threshold_state & (
            seconds_between(previous("ended_at"), "started_at") <= max_gap_seconds
        )

    aggregates = {**_SPAN_MERGE_AGGREGATES, "highest": F.max, "peak": F.min}
    excursions = merge_runs(
        spans,
        _timestamp_ordering("started_at"),
        continues_run,
        aggregates,
        where=F.col("highest") > threshold,
    )
    return excursions.select(
        "device_id",
        "started_at",
        "ended_at",
        "num_moments",
        F.col("highest").alias("peak_temperature"),
        F.col("peak.at").alias("peak_at"),
    )


def find_stuck_runs(readings: DataFrame, min_run_length: int = 20) -> DataFrame:
    """Find runs of at least ``min_run_length`` consecutive timestamps at which a device read the same temperature."""
    constant_temperature = F.when(F.col("lowest") == F.col("highest"), F.col("highest"))
    spans = (
        _aggregate_temperatures_by_timestamp(readings)
        .withColumn("temperature", constant_temperature)
        .drop("lowest", "highest")
    )
    return merge_runs(
        spans,
        _timestamp_ordering("started_at"),
        lambda previous: F.col("temperature") == previous("temperature"),
        {**_SPAN_MERGE_AGGREGATES, "temperature": F.max},
        where=F.col("temperature").isNotNull()
        & (F.col("num_moments") >= min_run_length),
    )


def compute_time_weighted_temperature(
    readings: DataFrame, max_hold_seconds: int = 60
) -> DataFrame:
    """Compute hourly time-weighted mean temperatures, so that bursts and retries do not bias the result."""
    deduplicated = _select_valid_temperatures(readings).distinct()
    timestamp_means = deduplicated.groupBy("device_id", "event_time").agg(
        F.avg("temperature").alias("level")
    )
    spans = with_next_value(
        timestamp_means, _timestamp_ordering("event_time"), "event_time", "next_time"
    )
    spans = spans.withColumn(
        "until", F.least("next_time", add_seconds("event_time", max_hold_seconds))
    )
    hours = F.sequence(
        *[
            F.floor(F.unix_seconds(time_col) / HOUR)
            for time_col in ("event_time", "until")
        ]
    )
    segments = spans.withColumn("hour_no", F.explode(hours))
    segments = segments.withColumn(
        "hour_start", F.timestamp_seconds(F.col("hour_no") * HOUR)
    )
    segment_start = F.greatest("event_time", "hour_start")
    segment_end = F.least("until", add_seconds("hour_start", HOUR))
    with_duration = segments.withColumn(
        "micros", micros_between(segment_start, segment_end)
    )
    micros = F.col("micros")
    return (
        with_duration.filter(micros > 0)
        .groupBy("device_id", "hour_start")
        .agg(
            (F.sum(micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(F.col("level") * micros) / F.sum(micros)).alias("avg_temperature"),
        )
    )


def _status_report_ordering() -> Ordering:
    """Order status reports by time. A stuck clock can put any number in one second, so also chunk by offset."""
    sort_key = F.col("place")
    offset_chunk = F.struct(
        sort_key["event_time"],
        sort_key["partition_id"],
        F.shiftright(sort_key["msg_offset"], 18),
    )
    return Ordering(
        ["device_id"],
        ["place"],
        [offset_chunk, floor_time(sort_key["event_time"], HOUR)],
    )


def _timestamp_ordering(time_col: str) -> Ordering:
    """Order each device's distinct timestamps in minute chunks, since sub-second data can make hourly ones too large."""
    return Ordering(
        ["device_id"],
        [time_col],
        [floor_time(time_col, MINUTE), floor_time(time_col, DAY)],
    )


def _select_valid_temperatures(readings: DataFrame) -> DataFrame:
    return (
        readings.select("device_id", "event_time", "temperature")
        .dropna()
        .filter(is_finite("temperature"))
    )


def _aggregate_temperatures_by_timestamp(readings: DataFrame) -> DataFrame:
    """Return one span per device and distinct timestamp, with its minimum and maximum temperature."""
    per_timestamp = _select_valid_temperatures(readings).groupBy(
        "device_id", F.col("event_time").alias("started_at")
    )
    extremes = per_timestamp.agg(
        F.min("temperature").alias("lowest"), F.max("temperature").alias("highest")
    )
    return extremes.withColumns(
        {"ended_at": F.col("started_at"), "num_moments": F.lit(1).cast("bigint")}
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return F.unix_seconds(end_col) - F.unix_seconds(start_col)

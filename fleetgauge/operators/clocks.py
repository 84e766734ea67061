"""Event time versus broker time: late events, clock skew and timestamp precision loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero, ratio
from fleetgauge.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
    seconds_between,
    utc_date,
)
from fleetgauge.operators.codec import accepted, decode
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.percentiles import (
    WEIGHT,
    by_micros,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.sequences import Ordering, with_running_max
from fleetgauge.operators.windows import has_valid_event_time
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.workspace import materialize

CANDIDATE_DELAYS = (0, 60, 120, 300, 600, 3600, 86400)


def late_drops(messages: DataFrame, delay_seconds: int = MINUTE) -> DataFrame:
    """Return the late events the minute-window stream would drop, assuming one micro-batch per minute of broker time.

    A batch's watermark is the maximum event time across all devices in earlier batches, minus the delay.
    An event is dropped if its window ends at or before the watermark.
    """
    events = materialize(
        _assign_event_batches(messages).select(
            *POSITION_COLUMNS, "device_id", "event_time", "batch"
        )
    )
    dropped = _with_prior_max_timestamp(events).filter(
        _seconds_past_window_end("newest_before") >= delay_seconds
    )
    watermark = add_seconds("newest_before", -delay_seconds).alias("watermark")
    return dropped.select(*POSITION_COLUMNS, "device_id", "event_time", watermark)


def sweep_watermark_delays(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count dropped events, affected windows and fully dropped windows for each delay, as in ``late_drops``."""
    event_count = F.col("size")
    lateness = _seconds_past_window_end("newest_before")
    drop_counts = [
        or_zero(F.sum(F.when(lateness >= delay, event_count))).alias(f"lost{delay}")
        for delay in delays
    ]
    arrivals = _with_prior_max_timestamp(_aggregate_window_arrivals(messages))
    windows = arrivals.groupBy("device_id", "window_start").agg(
        F.sum(event_count).alias("size"), *drop_counts
    )

    def summarise_drops(delay: int) -> Column:
        drop_count = F.col(f"lost{delay}")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            or_zero(F.sum(event_count)).alias("num_events"),
            or_zero(F.sum(drop_count)).alias("num_dropped"),
            ratio(F.sum(drop_count), F.sum(event_count)).alias("dropped_share"),
            F.count_if(drop_count > 0).alias("windows_affected"),
            F.count_if(drop_count == event_count).alias("windows_lost"),
        )

    return windows.agg(F.array(*map(summarise_drops, delays)).alias("outcomes")).select(
        F.inline("outcomes")
    )


def attribute_drops_to_fast_clocks(
    messages: DataFrame, delay_seconds: int = MINUTE
) -> DataFrame:
    """Attribute ``late_drops`` to the device whose clock advanced the watermark.

    Only events that a broker-time watermark would have kept are counted. If several devices share the maximum
    event time, the tie goes to the greatest device ID.
    """
    arrivals = _with_prior_max_timestamp(
        _aggregate_window_arrivals(messages), F.struct("event_time", "device_id")
    )
    is_dropped = _seconds_past_window_end("newest_before.event_time") >= delay_seconds
    is_on_time = _seconds_past_window_end("batch") < delay_seconds
    drops_by_source = arrivals.filter(is_dropped & is_on_time).groupBy(
        F.col("newest_before.device_id").alias("culprit")
    )
    return drops_by_source.agg(
        F.sum("size").alias("num_dropped"),
        F.count_distinct("device_id").alias("devices_affected"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    ).withColumnRenamed("culprit", "device_id")


def compute_clock_skew(
    messages: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Summarise each device's lag (broker time minus event time) and classify its clock as ahead, behind or ok."""
    events = decode(messages).dropna(subset=["device_id", "event_time"])
    lags = events.withColumn("lag", micros_between("event_time", "broker_time"))
    counts = value_counts(lags, ["device_id"], "lag", messages.count())
    lag = F.col("lag")
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    skew_flags = {
        "num_ahead": lag < -tolerance_micros,
        "num_late": lag > tolerance_micros,
    }
    counts = counts.withColumns(
        {name: flag.cast("int") * F.col(WEIGHT) for name, flag in skew_flags.items()}
    )
    percents = {"min_lag": 0, "median_lag": 50, "p95_lag": 95, "max_lag": 100}
    lag_stats = rank_for_percentiles(
        counts,
        by_micros(["device_id"], "lag"),
        percents.values(),
        summed=list(skew_flags),
    ).agg(
        total().alias("num_events"),
        *[
            (percentile("lag", percent) / MICROS_PER_SECOND).alias(name)
            for name, percent in percents.items()
        ],
        *[total(name).alias(name) for name in skew_flags],
    )
    median = F.col("median_lag")
    state = (
        F.when(median < -tolerance_seconds, "ahead")
        .when(median > tolerance_seconds, "behind")
        .otherwise("ok")
    )
    return lag_stats.withColumn("clock_state", state)


def measure_float_epoch_error(messages: DataFrame) -> DataFrame:
    """Measure the timestamp error per device and date from reading epochs as 32-bit floats, as legacy jobs did."""
    exact_epoch = F.unix_seconds("event_time")
    rounded_epoch = F.col("epoch").cast("float").cast("bigint")

    def count_bucket_mismatches(bucket_seconds: int) -> Column:
        return F.count_if(
            F.floor(exact_epoch / bucket_seconds)
            != F.floor(rounded_epoch / bucket_seconds)
        )

    events = accepted(messages).filter(F.col("event_time").isNotNull())
    return events.groupBy("device_id", utc_date("event_time").alias("date")).agg(
        F.count("*").alias("num_events"),
        count_bucket_mismatches(MINUTE).alias("moved_minute"),
        count_bucket_mismatches(DAY).alias("moved_date"),
        F.max(F.abs(exact_epoch - rounded_epoch)).alias("max_shift_seconds"),
    )


def _assign_event_batches(messages: DataFrame) -> DataFrame:
    return (
        accepted(messages)
        .filter(has_valid_event_time())
        .withColumn("batch", floor_time("broker_time", MINUTE))
    )


def _aggregate_window_arrivals(messages: DataFrame) -> DataFrame:
    """Materialize the event count (``size``) and maximum event time per device, window and batch."""
    events = _assign_event_batches(messages).withColumn(
        "window_start", floor_time("event_time", MINUTE)
    )
    arrivals = events.groupBy("device_id", "window_start", "batch")
    return materialize(
        arrivals.agg(
            F.count("*").alias("size"), F.max("event_time").alias("event_time")
        )
    )


def _with_prior_max_timestamp(
    events: DataFrame, time_col: Column | str = "event_time"
) -> DataFrame:
    """Add ``newest_before``, the maximum of ``time_col`` over all earlier batches."""
    batches = events.groupBy("batch").agg(
        F.max(time_col).alias("newest"), F.count("*").alias("num_rows")
    )
    running_max = with_running_max(
        materialize(batches),
        Ordering([], ["batch"], [floor_time("batch", DAY)]),
        "newest",
    )
    return join_summaries(
        events,
        materialize(running_max.select("batch", "num_rows", "newest_before")),
        ["batch"],
    )


def _seconds_past_window_end(time_col: str) -> Column:
    """Return the seconds from the end of the event's window to ``time_col``."""
    return seconds_between(floor_time("event_time", MINUTE), time_col) - MINUTE

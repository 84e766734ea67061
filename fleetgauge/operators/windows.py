"""Event-time window aggregations per device, for batches and, after ``with_event_watermark``, for streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.times import (
    MINUTE,
    add_seconds,
    floor_time,
    minute_label,
    utc_date,
)
from fleetgauge.schemas import ERROR, WARNING

# The minute table's window length and watermark delay.
WINDOW_LENGTH = "1 minute"
ALLOWED_LATENESS = "1 minute"


def has_valid_event_time() -> Column:
    """Check that the event time is non-null and not before the Unix epoch, as watermarking requires."""
    return F.col("event_time") >= F.timestamp_seconds(F.lit(0))


def with_event_watermark(
    events: DataFrame, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Drop events without a valid event time and set a watermark with a delay of ``lateness``."""
    return events.filter(has_valid_event_time()).withWatermark("event_time", lateness)


def aggregate_tumbling_windows(
    events: DataFrame, length: str = WINDOW_LENGTH
) -> DataFrame:
    """Compute mean temperature, mean duration and event count per device and window, as minute table rows."""
    windows = events.groupBy("device_id", F.window("event_time", length)).agg(
        *_mean_aggregates(), _num_events()
    )
    return to_minute_rows(windows, F.col("window.start"), F.col("window.end"))


def to_minute_rows(windows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Convert windows to the minute table schema, with a struct of the bounds and a formatted start time."""
    return windows.select(
        "device_id",
        F.struct(start.alias("start_time"), end.alias("end_time")).alias("time_window"),
        "avg_temperature",
        "avg_event_duration",
        "num_events",
        minute_label(start).alias("window_start"),
    )


def with_flat_bounds(minute_rows: DataFrame) -> DataFrame:
    """Flatten the ``time_window`` struct into top-level ``start_time`` and ``end_time`` columns."""
    other_columns = minute_rows.drop("device_id", "time_window", "window_start").columns
    return minute_rows.select(
        "device_id", "time_window.*", "window_start", *other_columns
    )


def reconcile_events_by_device(
    landed: DataFrame, minute_rows: DataFrame, lateness_seconds: int = MINUTE
) -> DataFrame:
    """Reconcile each device's landed events with those in written windows, in open windows, or without a valid time."""
    watermark = landed.agg(add_seconds(F.max("event_time"), -lateness_seconds)).scalar()
    has_valid_time = has_valid_event_time().eqNullSafe(True)
    in_open_window = has_valid_time & (
        add_seconds(floor_time("event_time", MINUTE), MINUTE) > watermark
    )
    events = landed.select(
        "device_id", has_valid_time.alias("timed"), in_open_window.alias("still_open")
    )
    combined = events.unionByName(
        minute_rows.select("device_id", "num_events"), allowMissingColumns=True
    )
    return combined.groupBy("device_id").agg(
        F.count("timed").alias("landed_events"),
        F.count("num_events").alias("num_windows"),
        or_zero(F.sum("num_events")).alias("aggregated_events"),
        F.count_if(~F.col("timed")).alias("untimed_events"),
        F.count_if("still_open").alias("open_events"),
    )


def reconcile_events_by_day(
    landed: DataFrame, minute_rows: DataFrame, report: DataFrame
) -> DataFrame:
    """Count landed events, written windows and aggregated events per device-day, alongside the report's columns."""
    events = landed.select(
        "device_id", utc_date("event_time").alias("date"), F.lit(True).alias("landed")
    )
    windows = minute_rows.select(
        "device_id", utc_date("time_window.start_time").alias("date"), "num_events"
    )
    combined = events.unionByName(windows, allowMissingColumns=True).unionByName(
        report, allowMissingColumns=True
    )
    return combined.groupBy("device_id", "date").agg(
        F.count("landed").alias("landed_events"),
        F.count("num_events").alias("num_windows"),
        or_zero(F.sum("num_events")).alias("aggregated_events"),
        *[F.max(name).alias(name) for name in report.drop("device_id", "date").columns],
    )


def sliding_means(
    events: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Compute moving averages, event counts and warning counts per device and sliding window."""
    num_warnings = F.count_if(F.col("status") == WARNING).alias("num_warnings")
    grouped = events.groupBy("device_id", F.window("event_time", length, slide))
    return _with_bounds(grouped.agg(*_mean_aggregates(), _num_events(), num_warnings))


def sessions(events: DataFrame, gap: str = "300 seconds") -> DataFrame:
    """Aggregate each device's events into session windows; inactivity longer than ``gap`` starts a new session."""
    session_bounds = [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ]
    grouped = events.groupBy("device_id", F.session_window("event_time", gap))
    return grouped.agg(*session_bounds, _num_events(), *_mean_aggregates()).drop(
        "session_window"
    )


def error_rate_alerts(
    events: DataFrame,
    length: str = "5 minutes",
    min_events: int = 10,
    min_error_rate: float = 0.5,
) -> DataFrame:
    """Return device windows with at least ``min_events`` events and an error rate of at least ``min_error_rate``."""
    num_errors = F.count_if(F.col("status") == ERROR).alias("num_errors")
    windows = events.groupBy("device_id", F.window("event_time", length)).agg(
        _num_events(), num_errors
    )
    error_rates = _with_bounds(windows).withColumn(
        "error_share", F.col("num_errors") / F.col("num_events")
    )
    return error_rates.filter(
        (F.col("num_events") >= min_events) & (F.col("error_share") >= min_error_rate)
    )


def _mean_aggregates() -> list[Column]:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("event_duration").alias("avg_event_duration"),
    ]


def _num_events() -> Column:
    return F.count("event_time").alias("num_events")


def _with_bounds(windows: DataFrame) -> DataFrame:
    bounds = [
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
    ]
    return windows.select(
        "device_id", *bounds, *windows.drop("device_id", "window").columns
    )
